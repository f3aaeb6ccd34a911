"""Resampling, whitening and language identification against plain versions, on rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from fraudmart.llm import language, resampling, whitening

ODD_TEXTS = [None, "", " \t\n", "123 456", "É" * 30, "a", "same text " * 9, "same text " * 9, "word " * 60_000 + "end"]


def made_up_texts(seed, count, letters):
    rnd = random.Random(seed)
    words = ["".join(rnd.choices(letters, k=rnd.randint(1, 8))) for _ in range(300)]
    return [rnd.choice([" ", ", ", "_", "\n"]).join(rnd.choices(words, k=rnd.choice([5, 19, 20, 21, 200]))) for _ in range(count)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling(spark, monkeypatch, longest):
    monkeypatch.setattr(resampling, "SLICE_BYTES", 1000)
    texts = made_up_texts(1, 150, "abCdé1") + ODD_TEXTS
    target = made_up_texts(2, 20, "abcé1") + [None, ""]
    word = re.compile(resampling.WORD_PATTERN)

    def runs(text):
        words = [w.decode() for w in map(str.encode, word.findall((text or "").encode().lower().decode()))]
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 500 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    found = [runs(t) for t in texts]
    corpus, wanted = Counter(b for _, r in found for b in r), Counter(b for t in target for b in runs(t)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    want, may = {}, []
    for i, (words, r) in enumerate(found):
        gain = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + 500) / ((corpus[b] + 1) * (t + 500)))) for b in r)
        weight = gain // len(r) if r else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(r), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        may += [i] if words >= 20 else []
    for place, i in enumerate(sorted(may, key=lambda i: (-want[i][2], i))[:30 * len(may) // 100]):
        want[i][3] = place + 1
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, rank int, `Buckets` string").repartition(5)
    out = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest, buckets=500, percent=30, seed=7)
    assert out.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r.doc_id: list(r)[1:] for r in out.collect()} == want


def test_resampling_ranks_repeated_and_missing_ids(spark):
    text = "one two " * 20
    docs = spark.createDataFrame([(1, text)] * 6 + [(None, text)] * 4, "doc_id long, text string")
    out = resampling.resample(docs, docs.limit(0), percent=50).collect()
    assert sorted((r.doc_id, r["rank"]) for r in out if r["rank"]) == [(1, 1), (1, 2), (1, 3)] and len(out) == 10


@pytest.mark.parametrize("kind", ["plain", "mostly one vector", "flat and equal entries", "fewer vectors than entries"])
def test_whitening(spark, kind):
    rng = np.random.default_rng(3)
    c = rng.normal(size=(5 if kind.startswith("fewer") else 400, 12)) * np.linspace(0.2, 3, 12)
    if kind.startswith("mostly"):
        c[100:] = c[0]
    if kind.startswith("flat"):
        c[:, 2], c[:, 3] = 0.5, c[:, 4]
    odd = [None, [], [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [1.0] * 5]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(c)] + [(-1 - i, v, 1) for i, v in enumerate(odd)]
    out = {r.vec_id: r for r in whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int").repartition(11)).collect()}
    assert sorted(out) == list(range(len(c)))
    x = np.floor(64 * c).astype(np.int64) + 1_000_000
    n, apart = len(x), len(x) * x - x.sum(0)
    assert all(out[i].n == n and out[i].deviation == int((apart[i]**2).sum()) for i in out)
    values, vectors = np.linalg.eigh((apart / n).T @ (apart / n) / n)
    used = [k for k in range(11, -1, -1) if values[k] > 1e-9 * values[-1]]
    want = apart / n @ vectors[:, used] / np.sqrt(values[used])
    got = np.array([out[i].whitened for i in range(n)])
    assert got.shape == want.shape
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-7
    assert np.allclose(out[0].explained, values[used] / values.sum()) and out[0].identity_error < 1e-9


def test_spectra_of_parts_combine():
    rng = np.random.default_rng(4)
    x = rng.integers(0, 900, (300, 9)) * np.arange(9)
    whole, parts = whitening.Spectrum.empty(9), [whitening.Spectrum.empty(9) for _ in range(4)]
    for i, row in enumerate(x):
        whole.add(row)
        parts[i % 3].add(row)  # the last part stays empty
    for part in parts[1:]:
        parts[0].merge(whitening.Spectrum.from_bytes(part.to_bytes(), 9))
    scatter = (x - x.mean(0)).T @ (x - x.mean(0))
    for s in (whole, parts[0]):
        assert s.n == 300 and (s.sums == x.sum(0)).all()
        assert np.allclose(s.basis * s.values @ s.basis.T, scatter, atol=1e-9 * s.values[-1])
        assert np.allclose(s.basis.T @ s.basis, np.eye(9), atol=1e-12)


def matched_bits(data, at, counts, depth):
    """Bits of one byte, found step by step: the longest known context first, then shorter ones after each escape."""
    bits, excluded = 0.0, set()
    for length in range(depth, -1, -1):
        context = int.from_bytes(data[at - length:at], "big")
        seen = {b: n for (k, c, b), n in counts.items() if (k, c) == (length, context)}
        left = {b: n for b, n in seen.items() if b not in excluded}
        total = sum(left.values()) + len(left)
        if data[at] in left:
            return bits + math.log2(total / left[data[at]])
        if left:
            bits += math.log2(total / len(left))
        excluded |= seen.keys()
    return bits + math.log2(256 - len(excluded))


def test_code_lengths():
    depth, counts = 3, Counter()
    text = b"\0" * depth + b"abracadabra, abraham and barbara sat at a bar"
    for at in range(depth, len(text)):
        for length in range(depth + 1):
            counts[length, int.from_bytes(text[at - length:at], "big"), text[at]] += 1
    tree = language.ContextTree(counts, depth)
    other = b"\0" * depth + "abrasive bars, Árbol".encode()
    want = [matched_bits(other, at, counts, depth) for at in range(depth, len(other))]
    assert np.allclose(tree.code_bits(np.frombuffer(other, np.uint8)), want, rtol=1e-5)
    # The code spends all of its space: probabilities of the 256 bytes after a context add up to one.
    chances = [2.0**-matched_bits(b"abr" + bytes([b]), 3, counts, depth) for b in range(256)]
    assert sum(chances) == pytest.approx(1)


def test_long_texts_cost_the_sum_of_their_bytes(monkeypatch):
    counts = Counter({(0, 0, 97): 5, (0, 0, 98): 3, (1, 97, 98): 3})
    tree = language.ContextTree(counts, 2)
    text = b"abba" * 50
    whole = language.text_bits([text, b"", b"ab"], [tree])
    monkeypatch.setattr(language, "PIECE_BYTES", 7)
    assert np.allclose(whole, language.text_bits([text, b"", b"ab"], [tree])) and whole[1, 0] == 0


def test_languages_of_unseen_texts(spark):
    rnd, rows = random.Random(8), []
    for i in range(400):
        name, endings = rnd.choice([("aa", ["tion", "ing", "the"]), ("bb", ["eux", "ment", "é"]), ("cc", ["ung", "sch", "ß"])])
        rows.append((i, " ".join("".join(rnd.choices("abcdefgh", k=2)) + rnd.choice(endings) for _ in range(30)), name, 1))
    odd = [(1000 + i, t, None, 1) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, `Language` int")
    out = {r.doc_id: r for r in language.predict_language(docs.drop("lang"), docs.where("doc_id % 4 <> 2"), labelled_rows=60).collect()}
    assert len(out) == len(rows) + len(odd)
    assert np.mean([out[i].language == name for i, _, name, _ in rows if i % 4 == 2]) > 0.97
    assert all(0 <= r.language_score <= 1 for r in out.values())
    assert [out[1000 + i].language == "und" for i in range(len(ODD_TEXTS))] == [t is None or not re.search(r"[^\W\d_]", t) for t in ODD_TEXTS]
    unknown = language.predict_language(docs.drop("lang"), docs.limit(0)).select("language", "language_score").distinct().collect()
    assert [tuple(r) for r in unknown] == [("und", 0.0)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert resampling.resample(docs, docs).collect() == []
    assert language.predict_language(docs, docs).collect() == []
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
