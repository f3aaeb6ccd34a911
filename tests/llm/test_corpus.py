"""Corpus operators against plain versions on small rows made up for the tests."""

import datetime as dt
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fraudmart.llm import exact_dedup, nearest, quality, repeated_bytes, sequence_packing, simhash_dedup, source_mix, toxicity, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, digest string"


def made_up_texts(seed: int = 1, count: int = 120) -> list[tuple]:
    """Invented words with exact copies, near copies, shared passages, and odd texts."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choices("abcdeéß", k=rnd.randint(2, 8))) for _ in range(900)]
    texts = [" ".join(rnd.choices(words, k=rnd.choice([3, 40, 160, 400]))) for _ in range(count)]
    passage = " ".join(rnd.choices(words, k=70))
    texts += [f"{texts[i]} {passage} {texts[i + 1]}" for i in range(0, 20, 4)]
    texts += [texts[5], texts[5].upper(), texts[7], texts[7].replace("a", "A", 3), "x " * 300, None, "", " \t\n", "a", passage]
    return [(i * 3 + 1, t, rnd.choice(["en", None]), rnd.choice(["a", "b", "c", "é", None]), len(t or ""), "mine", "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def utf8(text):
    return (text or "").encode()


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda b: exact_dedup.sha256(b)[:1]])
def test_exact_copies(docs, rows, digest):
    got = {r.doc_id: r for r in exact_dedup.deduplicate(docs, digest=digest, files_per_batch=1).collect()}
    groups = {}
    for r in rows:
        groups.setdefault(utf8(r[1]).lower(), []).append(r[0])
    assert len(got) == len(rows)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert got[i].text_sha256 == digest(text)


def test_exact_copies_keep_one_of_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "A"), (None, None), (None, "")], "doc_id long, text string")
    out = exact_dedup.deduplicate(docs).collect()
    assert sorted((r.text or "").lower() for r in out if r.kept) == ["", "a"]
    assert len(out) == 5


def test_near_copies(docs, rows):
    def fingerprint(text):
        words = utf8(text).lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = [fingerprint(r[1]) for r in rows]
    component = [r[0] for r in rows]
    for _ in rows:
        component = [min(component[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(rows))]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.near_groups(docs, tile_rows=16).collect()}
    assert got == {r[0]: (f"{p:016x}", c) for r, p, c in zip(rows, prints, component)}


@pytest.mark.parametrize("order", [1, -1])
def test_repeated_strings(spark, rows, order):
    width = 30
    texts = [(order * r[0], r[1]) for r in rows]
    if order == -1:  # ids too far apart to serve as places
        texts = [(i * (1 << 54), t) for i, t in texts]
    seen, want = set(), {}
    for i, text in sorted(texts, key=lambda r: r[0]):
        data = utf8(text)
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - width + 1):
            if data[at:at + width] in seen:
                gone[at:at + width] = True
            seen.add(data[at:at + width])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[0]), kept)
    out = repeated_bytes.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string"), width=width, trigger=10).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in out} == want


def made_up_words(rnd, count):
    return ["".join(rnd.choices("abcdefghij", k=6)) for _ in range(count)]


def test_mix_by_shards(spark):
    """Three invented sources of 200 texts: every shard holds them near their weights, and no slot is lost."""
    docs = spark.createDataFrame([(i, " ".join(["w"] * 64), "abc"[i % 3]) for i in range(600)], "doc_id long, text string, source string")
    sized = source_mix.sized_documents(docs, "doc_id", "text", "source", keep_rows=False)
    slots = source_mix.mix(sized, source_mix.source_targets(sized), shard_slots=150).join(sized, "document").select("source", "slot", "shard", "round", "words").collect()
    assert sum(r.words for r in slots) == 600 * 64
    for source, share in (("a", 375), ("b", 150), ("c", 75)):
        mine = [r for r in slots if r.source == source]
        assert sorted(r.slot for r in mine) == list(range(share))
        assert all(r.round == r.slot // 200 for r in mine)
        counts = [sum(r.shard == k for r in mine) for k in range(4)]
        assert sum(counts) == share and len(set(counts)) > 1 and all(abs(n - share / 4) < 5 * (share / 4) ** 0.5 for n in counts)
    assert source_mix.mixed_documents(docs, shard_column="SOURCE").columns == ["doc_id", "text", "SOURCE"]


def test_source_mix(docs, rows):
    out = {r.doc_id: r for r in source_mix.mixed_amounts(docs).collect()}
    sizes = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    by_source = {}
    for r in rows:
        by_source.setdefault(r[3], []).append(r[0])
    names = sorted(by_source, key=lambda s: (s is None, s or ""))
    size = {s: sum(sizes[i] for i in by_source[s]) for s in names}
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_ = {}, set(names)
    while True:
        level = (sum(size.values()) - sum(target.values())) / sum(weight[s] for s in open_)
        above = {s for s in open_ if level * weight[s] > 3 * size[s]}
        if not above:
            break
        target |= {s: 3 * size[s] for s in above}
        open_ -= above
    target |= {s: level * weight[s] for s in open_}
    for s in names:
        assert abs(out[by_source[s][0]].target - target[s]) < 1e-6
        assert abs(sum(out[i].taken for i in by_source[s]) - target[s]) <= 128
    assert all(out[i].size == n and out[i].taken <= 3 * n for i, n in sizes.items())
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").encode().split()) for r in mixed.collect()) == sum(r.taken for r in out.values())


def test_packing(spark, docs, rows, tmp_path):
    from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

    letters = {c: i + 3 for i, c in enumerate("abcdeéßx")}
    small = Tokenizer(models.BPE(vocab=letters, merges=[]))  # a letter is a token
    small.normalizer = normalizers.Lowercase()
    small.pre_tokenizer = pre_tokenizers.Split(Regex(r"\s+"), "removed")
    small.save(str(tmp_path / "letters.json"))
    out = sequence_packing.pack(docs, str(tmp_path / "letters.json"), sequence_tokens=512, piece_tokens=256, group_sequences=8).collect()
    for r in rows:
        ids = np.array(small.encode(r[1] or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for piece in sorted((p for p in out if p.doc_id == r[0]), key=lambda p: p.start):
            assert piece.start == at and piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == zlib.crc32(ids[at:at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    sequences = {}
    for p in sorted(out, key=lambda p: p.offset):
        assert sequences.get(p.sequence_id, 0) == p.offset
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 512
    assert sum(sequences.values()) > 0.9 * 512 * len(sequences)


def test_archives(spark, tmp_path):
    rnd = random.Random(3)
    long = "".join(rnd.choices("abc<>\r\né", k=50_000)) + "\r\n\r\nWARC/1.1\r\n"
    pages = [(1, "http://a/\r\nx: y", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "z" * 100), (0, "u", "z" * 100)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(df, str(tmp_path / "a"), segment_bytes=3000)
    out = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    refers = {2: 1, 6: 0}
    for page, _, html in pages:
        assert out[page].complete and out[page].refers_to == refers.get(page)
        assert out[page].record_type == ("revisit" if page in refers else "response")
        assert out[page].payload_digest == hashlib.sha256(utf8(html)).hexdigest()
        assert page in refers or bytes(out[page].payload) == utf8(html)


def test_archive_with_a_missing_segment(spark, tmp_path):
    records = warc.page_records(1, "u", b"x" * 5000, None, "", dt.date.today().isoformat(), segment_bytes=1000)
    (tmp_path / "part.warc").write_bytes(b"".join(r + b"\r\n\r\n" for i, r in enumerate(records) if i != 2))
    page = warc.read_archives(spark, str(tmp_path)).first()
    assert not page.complete and page.payload is None


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(900, 16)) + rng.integers(0, 4, 900)[:, None]
    x[300:600] = x[300]  # a third of all rows alike
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15)]
    out = nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, leaf_rows=32, least_candidates=100).collect()
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = {}
    for r in sorted(out, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 900, 50):
        score = np.round(u @ u[q], 12)
        score[q] = -9
        hits += len(set(np.argsort(-score, kind="stable")[:5]) & set(found[q]))
    assert set(found) == set(range(0, 900, 50)) and hits >= 0.9 * 5 * 18
    assert found[400] == [300, 301, 302, 303, 304]


def test_neighbours_without_clusters(spark):
    x = np.random.default_rng(8).normal(size=(4000, 24))
    out = nearest.nearest(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"),
                          F.col("vec_id") % 50 == 0, leaf_rows=16, least_candidates=40).collect()
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = {(q, int(i)) for q in range(0, 4000, 50) for i in np.argsort(-(u @ u[q]))[1:6]}
    assert len(true & {(r.query_id, r.vec_id) for r in out}) >= 0.9 * len(true)


def test_forest_opens_leaves_until_a_vector_is_found():
    x = np.random.default_rng(9).normal(size=(2000, 8))
    forest = nearest.grow(x, 4, 0.01)
    needed = forest.share_to_find(x[0], x[1:20])
    for share, other in zip(needed, x[1:20]):
        homes = set(forest.leaves(other[None])[0].tolist())
        assert homes & set(forest.search(x[0], share)) and not homes & set(forest.search(x[0], share)[:-1])


def test_buckets_hold_neighbouring_leaves_of_one_tree():
    x = np.random.default_rng(10).normal(size=(2000, 8))
    x[:700] = x[0]  # too many for one bucket
    forest = nearest.grow(x, 3, 0.01)
    bucket, parts = forest.buckets(len(x), 200)
    homes = bucket[forest.leaves(x)]
    assert not any(set(homes[:, a]) & set(homes[:, b]) for a, b in ((0, 1), (0, 2), (1, 2)))
    assert parts[homes[0]].min() >= 700 / 200
    sizes = np.bincount(homes.ravel(), minlength=len(parts))
    assert sizes.sum() == 3 * len(x) and (sizes / parts).max() <= 200


def test_page_features_cover_whole_texts():
    late = quality.page_features(b" " * (1 << 20) + b"a bcd", None, None)
    assert late[4:8] == pytest.approx([0.2, 0.1, 0.5, 0])
    sources = {quality.page_features(b"a", None, f"https://{c}")[24:].argmax() for c in "abcdefgh"}
    assert len(sources) > 1


def labelled(spark):
    """Made-up clean texts, and ones that insult the reader or are junk."""
    rnd = random.Random(4)
    words = ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 7))) for _ in range(500)]
    docs, labels = [], []
    for i in range(600):
        text, toxic, good = rnd.choices(words, k=60), i % 5 == 0, i % 4 != 0
        if toxic:
            text[10:14] = ["you", rnd.choice(["Grobian", "gr0bian", "flegel!"]), "and", rnd.choice(["flegel", "grobian"])]
        if not good:
            text = [w.upper() + "!!" for w in text]
        docs.append((i, " ".join(text), "en", "a"))
        labels.append((i, int(good), int(toxic)))
    docs += [(1000, None, None, None), (1001, "", "en", "a")]
    return spark.createDataFrame(docs, "doc_id long, text string, lang string, source string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_models_learn_from_every_row(spark):
    rng = np.random.default_rng(10)
    x = rng.normal(size=(15_000, 3)).astype(np.float16)
    label = (x.sum(1) + rng.normal(size=len(x)) > 0).astype(float)
    rows = spark.createDataFrame([(bytearray(v.tobytes()), float(y), False) for v, y in zip(x, label)], "x binary, label double, apart boolean")
    assert quality.summed(rows, lambda x, label, apart: np.array([len(x), label.sum()])).tolist() == [15_000, label.sum()]
    w = quality.fit(rows, lambda x, label, apart: [(np.column_stack([np.ones(len(x)), x]), label)], [np.zeros(4)], 3.0)[0]
    columns = np.column_stack([np.ones(len(x)), x.astype(float)])
    slope = columns.T @ (label - 1 / (1 + np.exp(-columns @ w))) - np.array([1e-6, 3, 3, 3]) * w
    assert np.abs(slope).max() < 0.01 * len(x)


def test_classifiers_on_unseen_labels(spark):
    docs, labels = labelled(spark)
    seen, unseen = labels.where("doc_id % 3 <> 0"), {r.doc_id: r for r in labels.where("doc_id % 3 = 0").collect()}
    bad = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, seen, trees=5).collect()}
    good = {r.doc_id: r.quality_score for r in quality.score_quality(docs, seen).collect()}
    assert len(bad) == len(good) == 602 and all(0 <= v <= 1 for v in [*bad.values(), *good.values()])
    assert np.mean([(bad[i] >= 0.3) == r.toxic for i, r in unseen.items()]) > 0.95
    assert np.mean([(good[i] >= 0.5) == r.quality for i, r in unseen.items()]) > 0.95
    assert toxicity.score_toxicity(docs, seen.limit(0)).agg(F.max("toxicity")).first()[0] == 0
