"""Remove byte strings that repeat anywhere in a corpus, by prefix-free parsing.

Rolling hashes choose triggers in every text: each stretch of `width` bytes has one, and equal stretches have
it at the same place. The starts that share a trigger, and the bytes they reach, form a phrase. A trigger whose
surroundings occur once rules out repeats. Of the other phrases, the dictionary keeps each distinct one at its
first place in corpus order, and a later one repeats it whole. Suffixes themselves are only compared within
dictionary phrases that share a trigger: by their first `width` bytes, keeping the first place of each.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fraudmart.llm.tables import in_corpus_order, stored
from fraudmart.llm.text import mixed, rolling_hashes
from fraudmart.session import ship_by_value

WIDTH = 100
TRIGGER_BYTES = 52
BLOCK = 1 << 15
LENGTH_BITS = 16  # phrases are shorter than a block
PHRASES_AT_ONCE = 4096
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def triggers(data: np.ndarray, width: int, trigger: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and place of each trigger, with the first start that has it and the first that no longer does."""
    starts = len(data) - width + 1
    key = rolling_hashes(data, trigger, MULTIPLIERS[0])
    low = np.uint64((1 << 20) - 1)  # blocks are shorter than this, so hash and place share one number
    least = (key & ~low) | np.arange(len(key), dtype=np.uint64)
    span, reach = 1, width - trigger + 1
    while span * 2 <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < reach:
        least = np.minimum(least[:span - reach], least[reach - span:])
    place = (least & low).astype(np.int64)[:starts]
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return key[place[first]], place[first], first, np.append(first[1:], starts)


def blocks(text: bytes, width: int, trigger: int) -> Iterator[tuple]:
    """Triggers block by block: offset of the block, its bytes, and what `triggers` finds."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, max(0, len(data) - width + 1), BLOCK):
        part = data[at:at + BLOCK + width - 1]
        yield at, part, *triggers(part, width, trigger)


def phrase_keys(part: np.ndarray, first: np.ndarray, end: np.ndarray, width: int) -> np.ndarray:
    """A hash of each phrase: its first and last stretch together hold all of its bytes."""
    h = rolling_hashes(part, width, MULTIPLIERS[0] + 2)
    return mixed(h[first] * np.uint64(MULTIPLIERS[0]) + h[end - 1] + (end - first).astype(np.uint64))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WIDTH,
                   trigger: int = TRIGGER_BYTES) -> DataFrame:
    """For every document its id, kept_bytes and n_bytes, n_removed, n_spans: what is left once repeats are gone.

    A byte is removed if a string of `width` bytes that also starts earlier covers it; earlier means in a
    document with a smaller id, or further ahead in the same one. Strings are judged on the input and never
    cross documents. Null text counts as empty. Null ids come first; rows that repeat an id follow each other.
    Other columns play no part.
    """
    base, bits = in_corpus_order(docs.select(docs[f"`{id_column}`"].cast("long").alias("id"),
                                             F.coalesce(docs[f"`{text_column}`"].cast("string"), F.lit("")).cast("binary").alias("text")))

    @F.pandas_udf("binary")
    def squeezed(text: pd.Series) -> pd.Series:
        return text.map(lambda t: pa.compress(bytes(t), "zstd", asbytes=True))

    # Texts are shuffled compressed.
    texts = base.select("doc", "id", F.octet_length("text").alias("size"), squeezed("text").alias("text"))

    def emit(rows: DataFrame, make: Callable[..., Iterator[list[np.ndarray]]], names: list[str]) -> DataFrame:
        """Rows that `make` finds in each text, which comes after its place in the corpus and its size."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out, size = [], 0
                for i in range(batch.num_rows):
                    doc, size_, text, *marks = (c[i] for c in batch.columns)
                    for found in make(doc.as_py() << bits, plain(text.as_py(), size_.as_py()), *map(places, marks)):
                        out.append(found)
                        size += len(found[0])
                        if size > 200_000:
                            yield packed(out, names)
                            out, size = [], 0
                if out:
                    yield packed(out, names)
        return rows.mapInArrow(run, ", ".join(f"{n} long" for n in names))

    def by_doc(found: DataFrame, name: str, value: Column | None = None) -> DataFrame:
        """Places in each document, or a value for each."""
        inside = F.col("place").bitwiseAND((1 << bits) - 1).cast("int") if value is None else value
        return found.groupBy(F.shiftright("place", bits).alias("doc")).agg(F.collect_list(inside).alias(name))

    def grams(base_place: int, text: bytes) -> Iterator[list[np.ndarray]]:
        for at, part, key, place, first, end in blocks(text, width, trigger):
            yield [key, place + (base_place + at)]

    once = emit(base.select("doc", F.lit(None).cast("long"), "text"), grams, ["key", "place"])
    once = once.groupBy("key").agg(F.count("*").alias("n"), F.min("place").alias("place")).where("n = 1")
    single = stored(by_doc(once, "single"), "single-triggers")

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                doc, size, text, single = (c[i] for c in batch.columns)
                single, found = flags(places(single), size.as_py()), []
                for at, part, key, place, first, end in blocks(plain(text.as_py(), size.as_py()), width, trigger):
                    shared = ~single[place + at]
                    if shared.any():
                        first, end = first[shared], end[shared]
                        found.append([first + at, end - first, key[shared], phrase_keys(part, first, end, width)])
                if found:
                    columns = [np.concatenate(c) for c in zip(*found)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc.as_py()]), *(pa.array([c.astype(t)]) for c, t in zip(columns, (np.int32, np.int32, np.int64, np.int64)))],
                        ["doc", "first", "length", "key", "phrase"])

    # The phrases of each text whose trigger occurs again somewhere.
    open_ = stored(texts.join(single, "doc", "left").select("doc", "size", "text", "single")
                   .mapInArrow(phrases, "doc long, first array<int>, length array<int>, key array<long>, phrase array<long>"), "phrases")
    distinct = (open_.select("doc", F.explode(F.arrays_zip("first", "length", "key", "phrase")).alias("p"))
                .groupBy("p.key", "p.phrase").agg(F.min(F.shiftleft("doc", bits) + F.col("p.first")).alias("place"), F.max("p.length").alias("length")))
    # The only phrase of its trigger has no suffix in common with another phrase.
    lone = distinct.groupBy("key").agg(F.count("*").alias("n"), F.min("place").alias("place")).where("n = 1")
    lone = stored(by_doc(lone, "lone"), "lone-phrases")
    inside = F.col("place").bitwiseAND((1 << bits) - 1)
    dictionary = by_doc(distinct, "dictionary", F.shiftleft(inside, LENGTH_BITS) + F.col("length"))

    def suffixes(base_place: int, text: bytes, dictionary: np.ndarray, lone: np.ndarray) -> Iterator[list[np.ndarray]]:
        data = np.frombuffer(text, np.uint8)
        dictionary = np.sort(dictionary)
        first = dictionary >> LENGTH_BITS
        mine = ~flags(lone, len(data))[first]
        first, end = first[mine], first[mine] + (dictionary[mine] & (1 << LENGTH_BITS) - 1)
        for i in range(0, len(first), PHRASES_AT_ONCE):
            start, (one, other) = stretch_hashes(data, first[i:i + PHRASES_AT_ONCE], end[i:i + PHRASES_AT_ONCE], width)
            # 96 bits tell suffixes apart.
            yield [one, other >> np.uint64(32), start + base_place]

    compared = texts.join(dictionary.join(lone, "doc", "left"), "doc").select("doc", "size", "text", "dictionary", "lone")
    new = stored(by_doc(emit(compared, suffixes, ["key", "key2", "place"]).groupBy("key", "key2").agg(F.min("place").alias("place")), "new"), "new-suffixes")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, kept, counts = [], [], []
            for i in range(batch.num_rows):
                id_, size, text, *marks = (c[i] for c in batch.columns)
                text = plain(text.as_py(), size.as_py())
                first, length, lone, new = map(places, marks)
                repeated, new = ~flags(lone, len(text))[first], flags(new, len(text))
                edge = np.zeros(len(text) + 1, np.int32)
                for at in range(0, len(first), PHRASES_AT_ONCE):
                    some = slice(at, at + PHRASES_AT_ONCE)
                    start = ranges(first[some][repeated[some]], (first[some] + length[some])[repeated[some]])
                    again = start[~new[start]]
                    edge[again] += 1
                    edge[again + width] -= 1
                gone = np.cumsum(edge[:-1]) > 0
                ids.append(id_.as_py())
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
                counts.append((len(text), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in zip(*counts))],
                                             ["id", "kept_bytes", "n_bytes", "n_removed", "n_spans"])

    marks = open_.select("doc", "first", "length").join(lone, "doc", "left").join(new, "doc", "left")
    left = (texts.join(marks, "doc", "left").select("id", "size", "text", "first", "length", "lone", "new")
            .mapInArrow(cut, "id long, kept_bytes binary, n_bytes long, n_removed long, n_spans long"))
    return left.withColumnRenamed("id", id_column)


def stretch_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """All starts in the phrases, and two hashes of the `width` bytes from each; only what the phrases reach is hashed."""
    reach = end + (width - 1)
    apart = first[1:] > reach[:-1]
    covered = ranges(first[np.append(True, apart)], reach[np.append(apart, True)])
    start = ranges(first, end)
    at = np.searchsorted(covered, start)
    part = data[covered]
    return start, [rolling_hashes(part, width, m + 4)[at] for m in MULTIPLIERS]


def plain(text: bytes, size: int | None) -> bytes:
    """A text that may be compressed; its size is given if it is."""
    return text if size is None else pa.decompress(text, size, "zstd", asbytes=True)


def places(value: pa.Scalar) -> np.ndarray:
    return np.asarray(value.values) if value.is_valid else np.zeros(0, np.int64)


def flags(at: np.ndarray, size: int) -> np.ndarray:
    """For each byte of a text, whether it is among the places given."""
    out = np.zeros(size, bool)
    out[at] = True
    return out


def ranges(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers from each first up to its end."""
    size = end - first
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def packed(out: list[list[np.ndarray]], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)], names)


ship_by_value(sys.modules[__name__])
