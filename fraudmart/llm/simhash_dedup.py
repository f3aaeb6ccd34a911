"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Equal fingerprints meet first, so each is compared once. The distinct fingerprints are cut into tiles of
equal bit count, and tiles are compared exactly, two at a time, with numpy. Two fingerprints whose bit counts
differ by more than the radius are further apart than it, so such tiles never meet. A comparison returns a
spanning forest of its links instead of all of them, which keeps dense groups linear in size.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from fraudmart.llm.graph import connected_components
from fraudmart.llm.tables import stored
from fraudmart.llm.text import word_slices
from fraudmart.session import ship_by_value

SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """The 64 majority bits of the XXH64 hashes of a text's word shingles; 0 for a text without words."""
    counts, total, tail = np.zeros(64, np.int64), 0, []
    for words in word_slices((text or b"").lower()):
        words = tail + words
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        h = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
        for at in range(0, len(h), 4096):
            counts += np.unpackbits(h[at:at + 4096, None].view(np.uint8), axis=1, bitorder="little").sum(0, np.int64)
        total += len(h)
        tail = words[-(shingle_words - 1):] if shingle_words > 1 else []
    if not total:
        if not tail:
            return 0
        return xxhash.xxh64_intdigest(b" ".join(tail), SEED)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.uint64)[0])


def near_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4,
                max_bits: int = 4, tile_rows: int = 16384) -> DataFrame:
    """For every document its id, fingerprint and component_id: the smallest id that links of at most `max_bits` reach.

    Words are split at ASCII white space after lower-casing A-Z. Null, empty and blank texts have fingerprint
    zero and are linked like any other. Rows without an id get the component of their text's group. Other
    columns play no part.
    """
    @F.pandas_udf("long")
    def fingerprints(text: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(None if t is None else bytes(t), shingle_words) for t in text],
                         dtype=np.uint64).astype(np.int64)

    base = docs.select(docs[f"`{id_column}`"].cast("long").alias("id"),
                       fingerprints(docs[f"`{text_column}`"].cast("string").cast("binary")).alias("print"))
    base = stored(base, "fingerprints")
    classes = stored(base.groupBy("print").agg(F.min("id").alias("first_id")), "classes")
    links = _links(classes.select("print"), max_bits, tile_rows)
    member = connected_components(links)
    found = classes.join(member, classes["print"] == member["node"], "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component"))
    named = found.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = stored(found.join(named, "component").select("print", "component_id"), "components")
    return base.join(by_print, "print").select(F.col("id").alias(id_column), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def _links(prints: DataFrame, max_bits: int, tile_rows: int) -> DataFrame:
    """Edges a, b that connect distinct fingerprints as all links within `max_bits` do."""
    ones = F.bit_count("print")
    counts = {r[0]: r[1] for r in prints.groupBy(ones).count().collect()}  # 65 rows at most
    parts = F.array(*[F.lit(-(-counts.get(n, 0) // tile_rows)) for n in range(65)])
    tiles = (prints.withColumn("ones", ones.cast("int"))
             .withColumn("part", F.pmod(F.xxhash64("print"), F.get(parts, F.col("ones"))).cast("int"))
             .groupBy("ones", "part").agg(F.collect_list("print").alias("prints")))
    tiles = stored(tiles, "tiles")
    partners = (tiles.select("ones", "part")
                .withColumn("ones2", F.explode(F.sequence("ones", F.least(F.col("ones") + max_bits, F.lit(64)))))
                .where(F.get(parts, F.col("ones2")) > 0)
                .withColumn("part2", F.explode(F.sequence(F.lit(0), (F.get(parts, F.col("ones2")) - 1).cast("int"))))
                .where("ones < ones2 or part <= part2"))
    other = tiles.select(F.col("ones").alias("ones2"), F.col("part").alias("part2"), F.col("prints").alias("prints2"))
    work = (partners.join(tiles, ["ones", "part"]).join(other, ["ones2", "part2"])
            .select("prints", "prints2", ((F.col("ones") == F.col("ones2")) & (F.col("part") == F.col("part2"))).alias("same"),
                    F.xxhash64("ones", "part", "ones2", "part2").alias("pair")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                a, b = (np.asarray(batch.column(k)[i].values).view(np.uint64) for k in (0, 1))
                x, y = forest(a, a if batch.column(2)[i].as_py() else b, max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)), pa.array(y.view(np.int64))], ["a", "b"])

    width = max(1, sum(counts.values()) // tile_rows) * 8
    cores = max(width, prints.sparkSession.sparkContext.defaultParallelism * 4)
    return work.repartition(min(cores, 20_000), "pair").drop("pair").mapInArrow(compare, "a long, b long")


def forest(a: np.ndarray, b: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that join the fingerprints of two tiles as all links of at most `max_bits` bits do.

    Pass the same array twice to compare a tile with itself.
    """
    alone = a is b
    values = a if alone else np.concatenate([a, b])
    root = np.arange(len(values))
    shift = 0 if alone else len(a)
    rows, columns = 64, 4096
    for i in range(0, len(a), rows):
        for j in range(i // columns * columns if alone else 0, len(b), columns):
            near = np.bitwise_count(a[i:i + rows, None] ^ b[None, j:j + columns]) <= max_bits
            x, y = np.nonzero(near)
            x, y = root[x + i], root[y + (j + shift)]
            if not (x != y).any():
                continue
            parent: dict[int, int] = {}
            for u, v in set(zip(x.tolist(), y.tolist())):
                while u in parent:
                    u = parent[u]
                while v in parent:
                    v = parent[v]
                if u != v:
                    parent[max(u, v)] = min(u, v)
            step = np.arange(len(values))
            for u in sorted(parent):
                step[u] = step[parent[u]]
            root = step[root]
    joined = np.nonzero(root != np.arange(len(values)))[0]
    return values[joined], values[root[joined]]


ship_by_value(sys.modules[__name__])
