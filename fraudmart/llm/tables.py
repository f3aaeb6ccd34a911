"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fraudmart.session import scratch_dir


# Once a table is written, the shuffle files behind it are of no more use.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Python workers get whole texts in batches of this size; the default would be 10,000 texts of any length.
BATCH_BYTES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to shared storage and read it back, so that a lost executor costs no earlier step."""
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    for setting, value in BATCH_BYTES.items():  # it stays, as callers run the last step of a job themselves
        spark.conf.set(setting, value)
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.unset(FREE_SHUFFLES) if before is None else spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def with_columns(df: DataFrame, **columns) -> DataFrame:
    """Add columns; a computed column takes the place of an input column of the same name, whatever its case."""
    taken = {c.lower() for c in columns}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken],
                     *[v.alias(k) for k, v in columns.items()])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


MOST_BROADCAST_ROWS = 1_000_000


def lookup(df: DataFrame, most_rows: int = MOST_BROADCAST_ROWS) -> DataFrame:
    """A stored table of narrow rows as one side of a join: sent to every executor if short, else shuffled.

    It spares the other side, which holds whole texts, a shuffle for as long as that is safe.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def in_corpus_order(rows: DataFrame) -> tuple[DataFrame, int]:
    """Give documents a number `doc` from 0 in the order of their ids; also the bits that a place in a text needs.

    Document and place share one number, so that the earliest place is a plain minimum. Distinct ids that leave
    room for places serve as they are; else the documents are sorted and counted.
    """
    known = rows.agg(F.count("*"), F.count("id"), F.min("id"), F.max("id"), F.max(F.octet_length("text"))).first()
    bits = max(1, (known[4] or 0).bit_length())
    if known[0] == known[1] and known[0] and (known[3] - known[2]).bit_length() + bits <= 63:
        if rows.groupBy("id").count().where("count > 1").isEmpty():
            return rows.withColumn("doc", F.col("id") - F.lit(known[2])), bits
    rows = stored(rows.repartitionByRange("id").sortWithinPartitions("id").withColumn("number", F.monotonically_increasing_id()), "corpus")
    part = F.shiftright("number", 33).cast("int")
    sizes = dict(rows.groupBy(part).count().collect())  # one row per partition
    before = [0]
    for i in range(max(sizes, default=0)):
        before.append(before[-1] + sizes.get(i, 0))
    if known[0].bit_length() + bits > 63:
        raise ValueError("documents are too many and too long for one corpus order")
    return rows.withColumn("doc", F.get(F.array(*map(F.lit, before)), part) + F.col("number").bitwiseAND((1 << 33) - 1)).drop("number"), bits
