"""All stages of the corpus pipeline, one after another, on documents made up for the test."""

import random

import pytest
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(spark, tmp_path, monkeypatch):
    """Tables with good and bad texts, copies, near copies, and rows that share an id or have none."""
    rnd = random.Random(11)
    words = ["".join(rnd.choices("abcdefgh", k=rnd.randint(3, 7))) for _ in range(600)]
    docs, labels = [], []
    for i in range(300):
        text = " ".join(rnd.choices(words, k=2000 if i == 1 else 120))
        if i % 3 == 0:
            text = text.upper().replace(" ", "!! ")
        docs.append((i, text, "en", "ab"[i % 2]))
        labels.append((i, int(i % 3 > 0), 0))
    good = docs[1][1]
    clean = [(1, " ".join(rnd.choices(words, k=120)), "en", "a"), (None, " ".join(rnd.choices(words, k=120)), None, None)]
    near = [(i, good + f" {w}", "en", "a") for i, w in ((400, "one"), (None, "two"), (1, "three"))]
    docs += clean + near + [(401, good, "en", "a"), (None, good.replace("a", "A"), "en", "a"), (402, None, None, None), (403, "", "en", None)]
    rows = [(*d, len(d[1] or "")) for d in docs]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    small = Tokenizer(models.BPE(vocab={c: i + 3 for i, c in enumerate("abcdefghnotwr!")}, merges=[]))
    small.normalizer, small.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.Split(Regex(r"\s+"), "removed")
    small.save(str(tmp_path / "word_bpe_49k.json"))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    return str(tmp_path), [c[1] for c in clean], good


def test_stages(spark, folder):
    path, clean, good = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, left = docs.columns, {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, path)
        out.write.parquet(f"{path}/stage-{number}")
        docs = spark.read.parquet(f"{path}/stage-{number}")
        if number < 4:
            assert docs.columns == columns
            left[name] = [r.text for r in docs.collect()]
    kept = left["quality"]
    assert not any("!!" in (t or "") for t in kept) and sum(t is not None and t in clean for t in kept) == 2
    lowered = [(t or "").lower() for t in left["exact copies"]]
    assert len(lowered) == len(set(lowered)) and set(lowered) == {(t or "").lower() for t in kept}
    last = left["near copies"]
    assert sum((t or "").lower().startswith(good) for t in last) == 1
    assert all(t in last for t in clean)  # though one shares its id with a near copy and one has none
    assert len(last) == len(lowered) - 3
    assert docs.count() and docs.agg({"length": "sum"}).first()[0] > 0
