"""Approximate nearest neighbours by cosine, through a forest of random-projection trees.

Trees are fitted on a bounded sample and every vector is filed in one leaf of each. A query walks all trees
at once: one priority queue holds the branches of the whole forest, and the most promising is opened next
until enough candidates lie in the opened leaves. How many are enough is measured: some queries are compared
with every vector, and leaves are opened until these queries find nearly all of their true neighbours.
Neighbouring leaves share a bucket, which one task reads; there a query meets the vectors of the leaves that
it opened, and cosines are computed exactly.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from fraudmart.llm.tables import stored
from fraudmart.session import ship_by_value

SAMPLE_ROWS = 50_000
LEAF_ROWS = 64
TREES = 4
LEAST_CANDIDATES = 1000
PROBES = 200
LEAST_RECALL = 0.95
BUCKET_ROWS = 8192
FOREST_BYTES = 64 << 20  # the forest travels with every task


@dataclass
class Forest:
    """Nodes of all trees in one numbering; children of leaves are -1. `share` is a leaf's part of the sample."""

    roots: np.ndarray
    normals: np.ndarray
    cuts: np.ndarray
    near: np.ndarray
    far: np.ndarray
    share: np.ndarray

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """For each row and tree, the leaf it belongs to."""
        at = np.repeat(self.roots[None, :], len(x), 0)
        while True:
            row, tree = np.nonzero(self.near[at] >= 0)
            if not len(row):
                return at
            node = at[row, tree]
            side = np.einsum("ij,ij->i", x[row], self.normals[node]) >= self.cuts[node]
            at[row, tree] = np.where(side, self.near[node], self.far[node])

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, the most promising first."""
        side = self.normals @ query - self.cuts
        queue = [(-np.inf, int(root)) for root in self.roots]
        heapq.heapify(queue)
        while queue:
            worst, node = heapq.heappop(queue)
            if self.near[node] < 0:
                yield node
                continue
            s = float(side[node])
            heapq.heappush(queue, (max(worst, -s), int(self.near[node])))
            heapq.heappush(queue, (max(worst, s), int(self.far[node])))

    def search(self, query: np.ndarray, share: float) -> list[int]:
        """The leaves to look in, best first, until they hold `share` of the sample."""
        found, covered = [], 0.0
        for leaf in self.walk(query):
            found.append(leaf)
            covered += self.share[leaf]
            if covered >= share:
                break
        return found

    def share_to_find(self, query: np.ndarray, others: np.ndarray) -> np.ndarray:
        """For each of `others`, the share of the sample in the leaves opened until it is found."""
        missing: dict[int, list[int]] = {}
        for i, homes in enumerate(self.leaves(others)):
            for leaf in homes:
                missing.setdefault(int(leaf), []).append(i)
        out, covered, left = np.full(len(others), np.inf), 0.0, len(others)
        for leaf in self.walk(query):
            covered += self.share[leaf]
            for i in missing.get(leaf, ()):
                if np.isinf(out[i]):
                    out[i], left = covered, left - 1
            if not left:
                break
        return out

    def buckets(self, rows: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """For each leaf its bucket of about `most` of `rows` vectors, and for each bucket into how many parts it is dealt.

        Leaves are numbered so that neighbours follow each other. Only a leaf that is too large by itself has parts.
        """
        bucket, sizes, last = np.zeros(len(self.share), np.int64), [], -1
        leaves = np.nonzero(self.near < 0)[0]
        for leaf, tree in zip(leaves, np.searchsorted(self.roots, leaves, "right")):
            size = self.share[leaf] * rows
            if tree != last or sizes[-1] + size > most:  # trees share no bucket, so a vector is in it once
                sizes.append(0.0)
            sizes[-1] += size
            last = tree
            bucket[leaf] = len(sizes) - 1
        return bucket, np.maximum(1, np.ceil(np.array(sizes) / most)).astype(np.int64)


def grow(sample: np.ndarray, trees: int, leaf_share: float, seed: int = 1) -> Forest:
    """Split the sample at the median along the line between two random members until leaves are small."""
    rng = np.random.default_rng(seed)
    normals, cuts, near, far, share, roots = [], [], [], [], [], []
    least = max(2, leaf_share * len(sample))
    for _ in range(trees):
        roots.append(len(cuts))
        todo = [(np.arange(len(sample)), -1, False)]
        while todo:
            rows, parent, right = todo.pop()
            node = len(cuts)
            if parent >= 0:
                (near if right else far)[parent] = node
            direction, cut, upper = np.zeros(sample.shape[1]), 0.0, None
            for _ in range(5 if len(rows) > least else 0):
                a, b = sample[rng.choice(rows, 2, replace=False)]
                if (norm := np.linalg.norm(a - b)) > 1e-9:
                    direction = (a - b) / norm
                    along = sample[rows] @ direction
                    upper = along >= np.median(along) - 1e-9
                    if 0.1 < upper.mean() < 0.9:  # cut between points, so that rounding moves no group of equal ones
                        cut = float(along[upper].min() + along[~upper].max()) / 2
                        break
                    upper = None
            normals.append(direction)
            cuts.append(cut)
            near.append(-1)
            far.append(-1)
            share.append(len(rows) / max(1, len(sample)))
            if upper is not None:
                todo += [(rows[upper], node, True), (rows[~upper], node, False)]
    return Forest(np.array(roots), np.array(normals), np.array(cuts), np.array(near), np.array(far), np.array(share))


def unit(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as a matrix of doubles, and the same at length one."""
    x = np.asarray(rows.flatten(), np.float64).reshape(len(rows), -1)
    return x, x / np.linalg.norm(x, axis=1, keepdims=True)


def true_neighbours(kept: DataFrame, probes: pa.Table, k: int) -> DataFrame:
    """For each probe (id, v) its k nearest other vectors among all of `kept`: probe, id, score, v."""
    asking, (_, queries) = probes.column("id").to_numpy(), unit(probes.column("v").combine_chunks())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            cosine = np.where(asking[:, None] == ids, -np.inf, queries @ unit(batch.column(1))[1].T)
            best = np.argsort(-cosine, axis=1)[:, :k]
            row = np.repeat(np.arange(len(asking)), best.shape[1])
            best = best.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(ids[best]), pa.array(cosine[row, best]), batch.column(1).take(pa.array(best))],
                                             ["probe", "id", "score", "v"])

    best = Window.partitionBy("probe").orderBy(F.desc("score"), "id")
    return (kept.select("id", "v").mapInArrow(compare, f"probe long, id long, score double, v {kept.schema['v'].dataType.simpleString()}").where("score >= -2")
            .withColumn("n", F.row_number().over(best)).where(F.col("n") <= k).drop("n"))


def share_needed(forest: Forest, kept: DataFrame, probes: pa.Table, k: int, recall: float) -> float:
    """The share of the sample to open per query so that the probes find `recall` of their true neighbours."""
    asking = unit(probes.column("v").combine_chunks())[1]

    def walk(true: pa.Table) -> pa.Table:
        return pa.table({"share": forest.share_to_find(asking[true.column("probe")[0].as_py()], unit(true.column("v").combine_chunks())[1])})

    found = true_neighbours(kept, probes, k).groupBy("probe").applyInArrow(walk, "share double").toArrow()  # k rows for each probe
    needed = np.sort(found.column("share").to_numpy())
    return float(needed[int(np.ceil(recall * len(needed))) - 1]) if len(needed) else 0.0


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
            trees: int = TREES, sample_rows: int = SAMPLE_ROWS, leaf_rows: int = LEAF_ROWS, least_candidates: int = LEAST_CANDIDATES) -> DataFrame:
    """For each row that `is_query` selects, its k nearest other rows: query_id, rank, vec_id, score.

    Ties go to the smaller id; fewer than k rows come back only if there are no more. Vectors that are null,
    empty, zero or hold null or non-finite components take no part, nor do those of another length than most.
    Of equal vectors only the k + 1 with the smallest ids can be an answer, so the others are searched for but
    not searched through. Rows should have distinct ids.
    """
    v = vectors[f"`{vector_column}`"]
    kind = "array<float>" if vectors.schema[vector_column].dataType.simpleString() == "array<float>" else "array<double>"
    v = v.cast(kind)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(vectors[f"`{id_column}`"].cast("long").alias("id"), v.alias("v"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.col("v").isNotNull()).where(~F.coalesce(bad, F.lit(False)) & F.exists("v", lambda x: x != 0))
    sizes = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = stored(rows.where(F.size("v") == (sizes["size"] if sizes else 0)), "vectors")
    twins = Window.partitionBy("v").orderBy("id")
    kept = stored(rows.select("id", "v").withColumn("n", F.row_number().over(twins)).where(F.col("n") <= k + 1).drop("n"), "candidates")
    total = kept.count()
    sample = kept.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    points = unit(sample.column("v").combine_chunks())[1] if total else np.zeros((0, 1))
    node_bytes = 8 * points.shape[1] + 40
    forest = grow(points, trees, max(leaf_rows / max(1, total), 4 * trees * node_bytes / FOREST_BYTES))
    queries = rows.where("asks").select("id", "v")
    asked = queries.groupBy("v").agg(F.min("id").alias("id")).select("id", "v")
    probes = asked.orderBy(F.xxhash64("id", F.lit(5)), "id").limit(PROBES).toArrow()
    share = trees * least_candidates / max(1, total)
    if probes.num_rows:
        share = max(share, share_needed(forest, kept, probes, k, LEAST_RECALL))
    bucket, parts = forest.buckets(total, BUCKET_ROWS)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                some = batch.slice(at, 2048)
                ids, leaf = some.column(0).to_numpy(), forest.leaves(unit(some.column(1))[1])
                row = np.repeat(np.arange(len(ids)), trees)
                leaf = leaf.ravel()
                home = bucket[leaf]
                yield pa.RecordBatch.from_arrays([pa.array(home), pa.array(ids[row] % parts[home]), pa.array(leaf), some.column(0).take(pa.array(row)),
                                                  some.column(1).take(pa.array(row))], ["bucket", "part", "leaf", "id", "v"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                visits = []
                for i, q in enumerate(unit(some.column(1))[1]):
                    leaves = np.sort(forest.search(q, share))
                    home = bucket[leaves]  # rises with the leaves
                    for opened in np.split(leaves, np.nonzero(np.diff(home))[0] + 1):
                        visits += [(bucket[opened[0]], part, opened, i) for part in range(parts[bucket[opened[0]]])]
                home, part, opened, row = zip(*visits)
                yield pa.RecordBatch.from_arrays([pa.array(home), pa.array(part), pa.array(opened, pa.list_(pa.int64())), some.column(0).take(pa.array(row)),
                                                  some.column(1).take(pa.array(row))], ["bucket", "part", "leaves", "id", "v"])

    def rerank(asked: pa.Table, filed: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if asked.num_rows and filed.num_rows:
            filed = filed.sort_by([("leaf", "ascending"), ("id", "ascending")])
            c, uc = unit(filed.column("v").combine_chunks())
            ids, leaf = filed.column("id").to_numpy(), filed.column("leaf").to_numpy()
            held, first = np.unique(leaf, return_index=True)
            ends = [*first[1:], len(leaf)]
            for at in range(0, asked.num_rows, 512):
                some = asked.slice(at, 512)
                q, uq = unit(some.column("v").combine_chunks())
                opened = some.column("leaves").combine_chunks()
                asks = np.repeat(np.arange(len(q)), opened.value_lengths().to_numpy())
                opened = opened.flatten().to_numpy()
                cosine = np.full((len(q), len(c)), -np.inf)
                for here, begin, end in zip(held, first, ends):
                    rows = asks[opened == here]
                    cosine[rows, begin:end] = np.round(uq[rows] @ uc[begin:end].T, 12)
                last = max(0, len(c) - k - 1)
                least = np.partition(cosine, last, axis=1)[:, last:last + 1]
                row, best = np.nonzero((cosine >= least) & np.isfinite(cosine))
                order = np.lexsort((ids[best], -cosine[row, best], row))
                row, best = row[order], best[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                row, best = row[place <= k], best[place <= k]
                a, b = q[row], c[best]
                score = np.einsum("ij,ij->i", a, b) / (np.sqrt(np.einsum("ij,ij->i", a, a)) * np.sqrt(np.einsum("ij,ij->i", b, b)))
                out.append((some.column("id").to_numpy()[row], ids[best], score))
        a, b, s = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table({"asked": a, "id": b, "score": s})

    found = (asked.mapInArrow(ask, f"bucket long, part long, leaves array<long>, id long, v {kind}").groupBy("bucket", "part")
             .cogroup(kept.mapInArrow(file, f"bucket long, part long, leaf long, id long, v {kind}").groupBy("bucket", "part"))
             .applyInArrow(rerank, "asked long, id long, score double")
             .dropDuplicates(["asked", "id"]))
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "id")
    found = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).select("asked", "id", "score")
    # Queries with equal vectors share one search.
    alike = queries.join(asked.select(F.col("id").alias("asked"), "v"), "v").select(F.col("id").alias("query_id"), "asked")
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (alike.join(found, "asked").where("id <> query_id").withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score"))


ship_by_value(sys.modules[__name__])
