"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fraudmart.llm.tables import stored


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The component of every node of `edges` (columns a, b, of one orderable type): node, component.

    A component is named after its smallest node. Every node is tied to the smallest neighbour of its
    neighbourhood, first among larger then among smaller nodes, until all edges form stars. The number
    of edges never grows, and each round is stored, so a lost executor costs one round at most.
    A self-loop names a node without neighbours.
    """
    edges = stored(edges.select("a", "b").distinct(), "edges")
    before = None
    for _ in range(max_rounds):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
        edges = _tie(both, F.col("b") > F.col("a"))
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        edges = stored(_tie(down, F.lit(True), include_self=True), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError("components did not settle")
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))


def _tie(edges: DataFrame, passed_on, include_self: bool = False) -> DataFrame:
    """Link each node's neighbours, as far as `passed_on` holds, to the least node around it."""
    least = edges.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
    out = edges.where(passed_on).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if include_self:
        out = out.union(least.select("a", F.col("least").alias("b")))
    return out.distinct()
