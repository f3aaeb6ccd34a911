"""Toxicity scores from boosted trees over a few dense features of a text.

The lexicon of insulting words and word beginnings is learned from labelled documents. Per document the
features tell how dense such words are, how often they stand near "you", and how much is in capitals, is
punctuation or looks disguised. An isotonic fit turns the trees' margin into a probability.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, functions as F

from fraudmart.llm.tables import stored, with_columns
from fraudmart.llm.text import SLICE_BYTES, word_slices
from fraudmart.session import ship_by_value

LABELLED_ROWS = 20_000
LEXICON_SIZE = 400
NEAR_WORDS = 5
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split())
# Characters that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$", "oieastas")
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
INSIDE = re.compile(r"[\W_]+")
FEATURES = ["lexicon", "lexicon_words", "lexicon_kinds", "near_second_person", "second_person", "disguised",
            "capitals", "shouted", "punctuation", "exclamations", "words"]
STEM_LENGTHS = (4, 5, 6)

HIT, YOU, DISGUISED, SHOUTED = 1, 2, 4, 8


def stems(word: str) -> list[str]:
    """A word and its beginnings; a beginning ends in a hyphen."""
    return [word, *(word[:n] + "-" for n in STEM_LENGTHS if len(word) > n)]


def plain_word(raw: bytes) -> tuple[str, bool]:
    """The word in lower case without signs around it, read as letters throughout; whether that changed it."""
    word = EDGES.sub("", raw.decode("utf-8", "replace")).lower()
    if word.isalpha() or not any(c.isalpha() for c in word):
        return word, False
    return INSIDE.sub("", word.translate(DISGUISES)), True


class WordKinds(dict):
    """What is known of each word met so far, as bits."""

    def __init__(self, lexicon: frozenset[str]) -> None:
        self.lexicon = lexicon

    def __missing__(self, raw: bytes) -> int:
        word, changed = plain_word(raw)
        kind = 0
        if any(s in self.lexicon for s in stems(word)):
            kind |= HIT | (DISGUISED if changed else 0)
        if word in SECOND_PERSON:
            kind |= YOU
        if len(word) > 2 and (letters := EDGES.sub("", raw.decode("utf-8", "replace"))).isupper() and letters.isalpha():
            kind |= SHOUTED
        if len(self) > 1_000_000:
            self.clear()
        self[raw] = kind
        return kind


def text_features(text: bytes | None, kinds: WordKinds) -> list[float]:
    """The features of one whole text, in the order of FEATURES."""
    text = text or b""
    words = hits = near = you = disguised = shouted = 0
    found: set[bytes] = set()
    for some in word_slices(text):
        kind = np.fromiter(map(kinds.__getitem__, some), np.uint8, len(some))
        hit, second = np.nonzero(kind & HIT)[0], np.nonzero(kind & YOU)[0]
        words += len(some)
        hits += len(hit)
        you += len(second)
        disguised += int((kind & DISGUISED > 0).sum())
        shouted += int((kind & SHOUTED > 0).sum())
        found.update(some[i].lower() for i in hit)
        if len(second):
            at = np.searchsorted(second, hit)
            gap = np.minimum(np.abs(second[np.minimum(at, len(second) - 1)] - hit), np.abs(second[np.maximum(at - 1, 0)] - hit))
            near += int((gap <= NEAR_WORDS).sum())
    counts = np.zeros(256, np.int64)
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data), SLICE_BYTES):
        counts += np.bincount(data[at:at + SLICE_BYTES], minlength=256)
    signs = counts[33:48].sum() + counts[58:65].sum()
    n, size = max(1, words), max(1, len(data))
    return [hits / n, math.log1p(hits), float(len(found)), near / n, you / n, disguised / n, counts[65:91].sum() / size,
            shouted / n, signs / size, counts[33] / size, math.log1p(words)]


def learn_lexicon(labelled: DataFrame, size: int = LEXICON_SIZE) -> frozenset[str]:
    """Words and word beginnings that documents labelled 1 hold far more often than chance explains.

    `labelled` has text (binary) and label. Counts are summed per partition before they are shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                words = {w for some in word_slices(text.as_py() or b"") for w in some}
                seen[label].update({s for w in words if (p := plain_word(w)[0]) for s in stems(p)})
        for both in batched(seen[0].keys() | seen[1].keys(), 50_000):
            yield pa.RecordBatch.from_arrays([pa.array(both), pa.array([seen[1][s] for s in both], pa.int64()),
                                              pa.array([seen[0][s] for s in both], pa.int64())], ["stem", "bad", "good"])

    total = labelled.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    if not total[0] or not total[1]:
        return frozenset()
    rate = float(total[0]) / float(total[0] + total[1])
    stem = labelled.mapInArrow(count, "stem string, bad long, good long").groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    share = (F.col("bad") + 0.01) / (F.col("bad") + F.col("good") + 0.02)
    # Log-likelihood ratio of the stem's share of bad documents against the share overall.
    surprise = F.col("bad") * F.log(share / rate) + F.col("good") * F.log((1 - share) / (1 - rate))
    rows = (stem.withColumn("surprise", surprise).where(share > min(0.9, 0.5 + rate / 2)).where("surprise > 10")
            .orderBy(F.desc("surprise"), "stem").limit(size).collect())
    return frozenset(r["stem"] for r in rows)


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", labelled_rows: int = LABELLED_ROWS, trees: int = 20, depth: int = 3) -> DataFrame:
    """Every document with `toxicity`, the probability that it would be labelled 1.

    The model is fitted on at most `labelled_rows` labelled documents, picked by a hash of the id; every whole
    text is scored, and nothing but the text counts. Null and empty texts are scored too. Without labels of
    both kinds every document gets the share of labels 1, or 0.
    """
    text = docs[f"`{text_column}`"].cast("string").cast("binary")
    known = (labels.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("label"))
             .where("id is not null and label in (0, 1)").dropDuplicates(["id"])
             .withColumn("order", F.xxhash64("id", F.lit(5))).orderBy("order", "id").limit(labelled_rows))
    labelled = stored(docs.select(docs[f"`{id_column}`"].cast("long").alias("id"), text.alias("text"))
                      .join(F.broadcast(known), "id"), "labelled")  # bounded by labelled_rows
    bad, rows = labelled.agg(F.sum("label"), F.count("*")).first()
    if not rows or bad in (0, rows):
        return with_columns(docs, toxicity=F.lit(float(bad or 0) / max(1, rows)))
    lexicon = learn_lexicon(labelled.where("pmod(order, 4) <> 0").select("text", "label"))

    @F.pandas_udf("array<double>")
    def features(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kinds = WordKinds(lexicon)
        for some in texts:
            yield pd.Series([text_features(t, kinds) for t in some], dtype=object)

    assembler = VectorAssembler(inputCols=FEATURES, outputCol="__features", handleInvalid="keep")
    spread = [F.get("__x", F.lit(i)).alias(name) for i, name in enumerate(FEATURES)]
    train = stored(labelled.select("label", "order", features("text").alias("__x")).select("label", "order", *spread)
                   .repartition(4), "features")
    trees_model = GBTClassifier(featuresCol="__features", labelCol="label", maxIter=trees, maxDepth=depth, stepSize=0.2, minInstancesPerNode=5,
                                seed=1).fit(assembler.transform(train.where("pmod(order, 4) <> 0")))
    margin = vector_to_array("rawPrediction")[1]
    apart = trees_model.transform(assembler.transform(train.where("pmod(order, 4) = 0"))).select("label", margin.alias("__margin"))
    if apart.agg(F.countDistinct("label")).first()[0] < 2:  # too few rows to set some apart
        apart = trees_model.transform(assembler.transform(train)).select("label", margin.alias("__margin"))
    level = IsotonicRegression(featuresCol="__margin", labelCol="label", predictionCol="__toxicity").fit(apart)
    scored = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("__row"), features(text).alias("__x"))
    scored = level.transform(trees_model.transform(assembler.transform(scored.select("__row", *spread))).select("__row", margin.alias("__margin")))
    return with_columns(scored.select("__row.*", "__toxicity"), toxicity=F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("__toxicity")))).drop("__toxicity")


ship_by_value(sys.modules[__name__])
