"""The language of each document, by prediction by partial matching.

Per language a tree of byte contexts tells how often each byte followed the bytes before it. Its statistics are
frozen after learning, so the exact length of the code that a tree gives to a text is a sum over its bytes. A byte
that a context never saw costs an escape to the context one byte shorter, where the bytes that the longer one
knew no longer count. The language whose tree codes a text in the fewest bits is its language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from fraudmart.llm.tables import stored, with_columns
from fraudmart.session import ship_by_value

UNKNOWN = "und"
LABELLED_ROWS = 2_000
CONTEXTS = 8_192
DEPTH = 4
PIECE_BYTES = 1 << 20


class ContextTree:
    """The bits each byte costs after each known context of one language.

    `counts` maps (length, context, byte) to how often the byte followed the context. A context is the number that
    its bytes form, the latest lowest. With each context the next shorter one must be there too.
    """

    def __init__(self, counts: dict[tuple[int, int, int], int], depth: int = DEPTH) -> None:
        self.depth = depth
        contexts = sorted({(length, context) for length, context, _ in counts} | {(0, 0)})
        # Node 0 is no context at all, node 1 the empty one; longer contexts have higher numbers.
        number = {c: i + 1 for i, c in enumerate(contexts)}
        known = sorted({byte for _, _, byte in counts} | {c & 255 for length, c in contexts if length})
        self.symbols = np.zeros(256, np.int32)  # bytes never seen share symbol 0
        self.symbols[known] = np.arange(1, len(known) + 1)
        self.width = len(known) + 1
        seen = np.zeros((len(contexts) + 1, self.width))
        for (length, context, byte), n in counts.items():
            seen[number[length, context], self.symbols[byte]] = n
        self.longer = np.zeros((len(contexts) + 1, self.width), np.int32)
        shorter = np.zeros(len(contexts) + 1, np.int64)
        for length, context in contexts:
            if length:
                me, rest = number[length, context], number[length - 1, context & ((1 << 8 * (length - 1)) - 1)]
                self.longer[rest, self.symbols[context >> 8 * (length - 1)]] = me
                shorter[me] = rest
        self.bits = self._code_lengths(seen, shorter, [length for length, _ in contexts]).astype(np.float32).ravel()
        self.longer = self.longer.ravel()

    def _code_lengths(self, seen: np.ndarray, shorter: np.ndarray, lengths: list[int]) -> np.ndarray:
        level = np.array([-1, *lengths])
        bits, after_escape = np.zeros_like(seen), np.zeros_like(seen)
        # Below the empty context all bytes that it never saw are equally likely.
        after_escape[1] = np.log2(max(1, 256 - np.count_nonzero(seen[1])))
        for length in range(max(lengths) + 1):
            me = np.flatnonzero(level == length)
            if length:
                after_escape[me] = self._lengths(seen[shorter[me]] * (seen[me] == 0), after_escape[shorter[me]])
            bits[me] = self._lengths(seen[me], after_escape[me])
        return bits

    @staticmethod
    def _lengths(counts: np.ndarray, unseen: np.ndarray) -> np.ndarray:
        """Bits of each byte: by its count, or an escape, as likely as there are kinds of bytes, and what follows."""
        kinds = np.count_nonzero(counts, axis=1)[:, None]
        total = counts.sum(1)[:, None] + kinds
        escape = np.where(kinds > 0, np.log2(np.maximum(total, 1) / np.maximum(kinds, 1)), 0)
        return np.where(counts > 0, np.log2(np.maximum(total, 1) / np.maximum(counts, 1)), escape + unseen)

    def code_bits(self, data: np.ndarray) -> np.ndarray:
        """The bits of every byte of `data` but the first `depth`, which only serve as context."""
        data = self.symbols.take(data)
        n = len(data) - self.depth
        node = step = np.ones(n, np.int32)
        for back in range(1, self.depth + 1):
            step = self.longer.take(step * self.width + data[self.depth - back:self.depth - back + n])
            node = np.maximum(node, step)
        return self.bits.take(node * self.width + data[self.depth:])


def text_bits(texts: Sequence[bytes], trees: Sequence[ContextTree]) -> np.ndarray:
    """The bits each text costs by each tree: one row per text. Long texts go piece by piece."""
    depth = trees[0].depth
    bits = np.zeros((len(texts), len(trees)))
    pieces: list[bytes] = []
    owners: list[int] = []

    def add_up() -> None:
        data = np.frombuffer(b"".join(pieces), np.uint8)
        starts = np.cumsum([0, *map(len, pieces[:-1])])
        for k, tree in enumerate(trees):
            cost = np.concatenate([np.zeros(depth, np.float32), tree.code_bits(data)])
            for i in range(depth):  # the context before a piece costs nothing
                cost[starts + i] = 0
            np.add.at(bits[:, k], owners, np.add.reduceat(cost, starts, dtype=np.float64))
        pieces.clear()
        owners.clear()

    waiting = 0
    for i, text in enumerate(texts):
        for at in range(0, len(text), PIECE_BYTES):
            before = text[max(0, at - depth):at].rjust(depth, b"\0")
            pieces.append(before + text[at:at + PIECE_BYTES])
            owners.append(i)
            waiting += len(pieces[-1])
            if waiting >= PIECE_BYTES:
                add_up()
                waiting = 0
    if pieces:
        add_up()
    return bits


def learn_trees(labelled: DataFrame, contexts: int = CONTEXTS, depth: int = DEPTH) -> dict[str, ContextTree]:
    """A context tree for each language of `labelled` (columns language, text as bytes).

    Each tree keeps the `contexts` that occur most; ties go to shorter ones.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[bytes]] = {}
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                by_language.setdefault(language, []).append(text.as_py())
            for language, texts in by_language.items():
                # A text starts after zero bytes; runs that reach from one text into the next are left out.
                data = np.frombuffer(b"".join(b"\0" * depth + t for t in texts), np.uint8).astype(np.int64)
                ends = np.cumsum([depth + len(t) for t in texts])
                inside = np.ones(len(data), bool)
                for i in range(depth):
                    inside[ends - [depth + len(t) for t in texts] + i] = False
                runs = np.zeros(len(data) - depth, np.int64)
                for back in range(depth + 1):
                    runs += data[depth - back:len(data) - back] << 8 * back
                run, n = np.unique(runs[inside[depth:]], return_counts=True)
                for at in range(0, len(run), 100_000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(run[at:at + 100_000])), pa.array(run[at:at + 100_000]), pa.array(n[at:at + 100_000])],
                        ["language", "run", "n"])

    runs = stored(labelled.select("language", "text").mapInArrow(count, "language string, run long, n long")
                  .groupBy("language", "run").agg(F.sum("n").alias("n")), "byte-runs")
    length = F.explode(F.sequence(F.lit(0), F.lit(depth)))
    followed = (runs.withColumn("length", length)
                .withColumn("context", F.shiftright("run", 8).bitwiseAND(F.expr("shiftleft(1L, 8 * length) - 1")))
                .groupBy("language", "length", "context", F.col("run").bitwiseAND(F.lit(255)).cast("int").alias("byte")).agg(F.sum("n").alias("n")))
    followed = stored(followed, "contexts")
    most = Window.partitionBy("language").orderBy(F.desc("total"), "length", "context")
    kept = (followed.groupBy("language", "length", "context").agg(F.sum("n").alias("total"))
            .withColumn("place", F.row_number().over(most)).where(F.col("place") <= contexts).drop("total", "place"))
    counts: dict[str, dict[tuple[int, int, int], int]] = {}
    for r in followed.join(kept, ["language", "length", "context"]).toLocalIterator():  # bounded by contexts and languages
        counts.setdefault(r["language"], {})[r["length"], r["context"], r["byte"]] = r["n"]
    return {language: ContextTree(counts[language], depth) for language in sorted(counts)}


def predict_language(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     language_column: str = "lang", labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Every document with `language` and `language_score`, its probability if all languages are equally likely.

    The trees learn from about `labelled_rows` documents of each language in `labelled`, picked by a hash; every
    whole text is scored, and nothing but the text counts. Null texts and texts without a letter are "und" with
    score 0, and so is everything where no language is known. Equal code lengths go to the first name.
    """
    has_letters = F.coalesce(docs[f"`{text_column}`"].cast("string").rlike(r"\p{L}"), F.lit(False))
    known = labelled.select(labelled[f"`{language_column}`"].cast("string").alias("language"), labelled[f"`{text_column}`"].cast("string").alias("text"),
                            F.pmod(F.xxhash64(labelled[f"`{id_column}`"], labelled[f"`{text_column}`"]), F.lit(1 << 40)).alias("order"))
    known = known.where("language is not null and text is not null")
    share = known.groupBy("language").agg((F.lit(labelled_rows) / F.count("*")).alias("share"))
    sample = known.join(F.broadcast(share), "language").where(F.col("order") < F.col("share") * float(1 << 40))  # a row per language
    trees = learn_trees(stored(sample.select("language", F.col("text").cast("binary").alias("text")), "labelled"))
    if not trees:
        return with_columns(docs, language=F.lit(UNKNOWN), language_score=F.lit(0.0))
    names = np.array(list(trees), dtype=object)

    @F.pandas_udf("language string, score double")
    def best(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for some in texts:
            bits = text_bits([b"" if t is None else bytes(t) for t in some], list(trees.values()))
            first = bits.argmin(1)
            weight = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000))
            yield pd.DataFrame({"language": names[first], "score": 1 / weight.sum(1)})

    found = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("__row"), has_letters.alias("__letters"),
                        best(docs[f"`{text_column}`"].cast("string").cast("binary")).alias("__best"))
    return with_columns(found.select("__row.*", "__letters", "__best"),
                        language=F.when(F.col("__letters"), F.col("__best.language")).otherwise(UNKNOWN),
                        language_score=F.when(F.col("__letters"), F.col("__best.score")).otherwise(0.0)).drop("__letters", "__best")


ship_by_value(sys.modules[__name__])
