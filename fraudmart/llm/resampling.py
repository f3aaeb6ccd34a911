"""Resample documents towards a target distribution by importance weights of hashed word runs.

An untrained splitter finds the words of a text with their offsets. Pairs of offsets cut out every run of
consecutive words, whose checksum names its bucket. A document weighs more the more its buckets are worth, that
is, the more often they occur among the target texts than in the corpus. Documents are then drawn without
replacement: weights are logarithms, and each gets noise of its own from a hash of the document's id.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from tokenizers import PreTokenizedString, Regex, pre_tokenizers

from fraudmart.llm.tables import stored
from fraudmart.llm.text import SLICE_BYTES
from fraudmart.session import ship_by_value

# A word is a run of digits, lower-case letters a-z and anything beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BREAK = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def splitter() -> pre_tokenizers.PreTokenizer:
    return pre_tokenizers.Split(Regex(WORD_PATTERN), "removed", invert=True)


def word_runs(text: bytes, split: pre_tokenizers.PreTokenizer, shortest: int = 1, longest: int = 1) -> Iterator[tuple[int, list[bytes]]]:
    """Slice by slice of a text, the number of new words and all runs of `shortest` to `longest` words that end in one.

    Words are those of the text in lower case (A-Z only); in a run they are joined by one space.
    """
    text = text.lower()
    carried: list[bytes] = []
    at = 0
    while at < len(text):
        cut = BREAK.search(text, at + SLICE_BYTES)
        end = cut.start() if cut else len(text)
        part = text[at:end].decode("utf-8", "replace")
        found = PreTokenizedString(part)
        split.pre_tokenize(found)
        whole = part.encode()
        words = carried + [whole[a:b] for _, (a, b), _ in found.get_splits("original", "byte")]
        line = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words], dtype=np.int64) - 1
        starts = (ends - [len(w) for w in words]).astype(np.int64).tolist()
        ends = ends.tolist()
        runs = []
        for n in range(shortest, longest + 1):
            first = max(0, len(carried) - n + 1)
            runs += [line[a:b] for a, b in zip(starts[first:], ends[first + n - 1:])]
        yield len(words) - len(carried), runs
        carried = words[len(words) - longest + 1:] if longest > 1 else []
        at = end


def hashed_runs(texts: DataFrame, text_column: str, buckets: int, shortest: int, longest: int, id_column: str | None = None) -> DataFrame:
    """Number of words and the bucket of every word run of each text: id, words, buckets. Null texts have none."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = splitter()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                words, found = [], []
                for text in batch.column(1).slice(at, 256):
                    count, places = 0, []
                    for new, runs in word_runs(text.as_py() or b"", split, shortest, longest):
                        count += new
                        places.append(np.fromiter((crc32(r) % buckets for r in runs), np.int32, len(runs)))
                    words.append(count)
                    found.append(np.concatenate(places) if places else np.zeros(0, np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, 256), pa.array(words, pa.int64()), pa.array(found, pa.list_(pa.int32()))],
                                                 ["id", "words", "buckets"])

    key = texts[f"`{id_column}`"].cast("long") if id_column else F.lit(None).cast("long")
    rows = texts.select(key.alias("id"), texts[f"`{text_column}`"].cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(hashed, "id long, words long, buckets array<int>")


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    counts = np.zeros(buckets)
    for bucket, n in hashed.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():  # a row per bucket
        counts[bucket] = n
    return counts


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Per bucket 1000 times the logarithm of how much more frequent it is in the target; all buckets start at one."""
    size = len(target)
    return np.floor(1000 * np.log((target + 1) * (corpus.sum() + size) / ((corpus + 1) * (target.sum() + size)))).astype(np.int64)


def drawing_noise(id_column: str, seed: int) -> Column:
    """Noise that makes the highest sums of weight and noise a draw without replacement (Gumbel), fixed by the id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")).cast("binary"), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def resample(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text", target_column: str = "text",
             shortest: int = 1, longest: int = 1, buckets: int = 10_000, least_words: int = 20, percent: int = 10, seed: int = 2024) -> DataFrame:
    """For every document its id, n_features, weight, score and its rank if it is drawn, else null.

    `percent` of the documents with at least `least_words` words are drawn, rounded down, by highest score, ties
    to smaller ids. A document's weight is the mean gain of its word runs, rounded down; without any it is 0.
    Null texts have no words. Documents without an id have no score and are never drawn. Rows with the same id
    are ranked one by one; other columns play no part. An empty target weighs documents against even buckets.
    """
    hashed = stored(hashed_runs(docs, text_column, buckets, shortest, longest, id_column), "word-runs")
    gain = gains(bucket_counts(hashed_runs(target, target_column, buckets, shortest, longest), buckets), bucket_counts(hashed, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(2)
            ends = np.asarray(found.offsets)
            total = np.concatenate([[0], np.cumsum(gain[np.asarray(found.flatten())])])
            n = np.diff(ends).astype(np.int64)
            first = ends - ends[0]
            weight = (total[first[1:]] - total[first[:-1]]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n), pa.array(weight.astype(np.int64))],
                                             ["id", "words", "n_features", "weight"])

    scored = hashed.mapInArrow(weigh, "id long, words long, n_features long, weight long").withColumn("score", F.col("weight") + drawing_noise("id", seed))
    may_be_drawn = (F.col("words") >= least_words) & F.col("score").isNotNull()
    # Highest scores first, and last what can't be drawn; the row's number in this order gives its rank.
    scored = stored(scored.withColumn("order", F.when(may_be_drawn, -F.col("score"))), "scores")
    order = [F.asc_nulls_last("order"), F.asc("id"), F.asc("n_features"), F.asc("weight")]
    sorted_rows = stored(scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id()), "ranks")
    part = F.shiftright("number", 33).cast("int")
    sizes = sorted_rows.groupBy(part.alias("part")).agg(F.count("*"), F.count("order")).orderBy("part").collect()  # a row per partition
    drawn = sum(s[2] for s in sizes) * percent // 100
    before = np.zeros(sizes[-1][0] + 2 if sizes else 1, np.int64)
    for s in sizes:
        before[s[0] + 1] = s[1]
    rank = F.get(F.array(*[F.lit(int(b)) for b in before.cumsum()]), part) + F.col("number").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return sorted_rows.select(F.col("id").alias(id_column), "n_features", "weight", "score", F.when(rank <= drawn, rank).cast("long").alias("rank"))


ship_by_value(sys.modules[__name__])
