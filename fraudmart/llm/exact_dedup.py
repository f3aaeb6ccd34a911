"""Exact deduplication of documents through a stream with keyed state.

Digests of the documents land in shared storage. A stream over them keeps, on disk and without expiry, an entry
per digest: how many documents had it, the id of the one that stays and the file its content lies in. Where a
digest was hit again, the full bytes are compared, so two texts that share a digest by chance never merge.
"""

from __future__ import annotations

import hashlib
import sys
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from fraudmart.llm.tables import lookup, stored, with_columns
from fraudmart.session import scratch_dir, ship_by_value

# State lies on disk; all of an executor's stores share a bounded cache.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",  # else open stores take memory from later jobs
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "64",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "4",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # many small stores would reserve much disk
}
ENTRY = "digest string, group_size long, keep_id long, keep_file string"


def sha256(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()


def deduplicate(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", digest=sha256,
                files_per_batch: int = 256) -> DataFrame:
    """Every document with keep_id, group_size, kept, keep_file and text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty. Of equal texts the
    row with the largest id stays; if several rows have that id, exactly one of them. Null ids come last.
    Input columns named like a computed one are replaced. `digest` maps normalised bytes to a string.
    `keep_file` is empty where documents don't come from files.
    """
    @F.pandas_udf("string")
    def digest_of(text: pd.Series) -> pd.Series:
        return pd.Series([digest(b"" if t is None else bytes(t).lower()) for t in text], dtype=object)

    def lowered(text: str) -> Column:
        # In the JVM: a second Python step in these tasks would double the workers in memory.
        return F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase).cast("binary")

    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), docs[f"`{id_column}`"].cast("long").alias("id"),
                       docs[f"`{text_column}`"].cast("string").cast("binary").alias("text"), F.input_file_name().alias("file"))
    rows = rows.withColumn("digest", digest_of("text"))
    hits = stored(_hits(rows.select("digest", "id", "file"), files_per_batch), "hits")
    compared = stored(rows.join(lookup(hits.select("digest", "keep_file")), "digest").withColumn("bytes", lowered("text"))
                      .groupBy("digest", "bytes").agg(F.count("*").alias("group_size"), F.max("id").alias("keep_id")), "compared")
    texts = compared.groupBy("digest").agg(F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))
    checked = stored(hits.select("digest", "keep_file").join(texts, "digest"), "checked")
    out = rows.join(lookup(checked), "digest", "left")
    if not checked.where("texts > 1").isEmpty():  # different texts under one digest are told apart by their bytes
        apart = (out.where("texts > 1").drop("group_size", "keep_id").withColumn("bytes", lowered("text"))
                 .join(compared, ["digest", "bytes"]).select(*out.columns))
        out = out.where("texts is null or texts = 1").unionByName(apart)
    # An id that occurs more than once in its group stays only once.
    again = stored(rows.select("digest", "id").join(lookup(checked.select("digest", "keep_id")), "digest").where("id <=> keep_id")
                   .groupBy("digest").count().where("count > 1").select("digest"), "again")
    stays = F.col("group_size").isNull() | F.col("id").eqNullSafe(F.col("keep_id"))
    out = out.withColumn("stays", stays)
    if not again.isEmpty():
        twice = out.join(lookup(again), "digest", "left_semi")
        first = F.row_number().over(Window.partitionBy("digest", F.md5(lowered("text")), "id").orderBy("file")) == 1
        out = out.join(lookup(again), "digest", "left_anti").unionByName(twice.withColumn("stays", F.col("stays") & first))
    return with_columns(
        out.select("row.*", *[F.col(c).alias(f"__{c}") for c in ("digest", "id", "file", "group_size", "keep_id", "keep_file", "stays")]),
        keep_id=F.when(F.col("__group_size").isNull(), F.col("__id")).otherwise(F.col("__keep_id")),
        group_size=F.coalesce("__group_size", F.lit(1)).cast("long"), kept=F.col("__stays"),
        keep_file=F.coalesce("__keep_file", "__file"), text_sha256=F.col("__digest"),
    ).drop("__digest", "__id", "__file", "__group_size", "__keep_id", "__keep_file", "__stays")


def _hits(landed: DataFrame, files_per_batch: int) -> DataFrame:
    """The entries of digests that came more than once, after a stream has taken in all that landed."""
    spark = landed.sparkSession
    folder = scratch_dir(spark, "dedup")
    landed.write.mode("overwrite").parquet(f"{folder}/landed")
    entries = (spark.readStream.schema(landed.schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{folder}/landed")
               .groupBy("digest").agg(F.count("*").alias("group_size"), F.max("id").alias("keep_id"),
                                      F.max_by("file", F.coalesce("id", F.lit(-(1 << 63)))).alias("keep_file")))

    def save(batch: DataFrame, number: int) -> None:
        batch.where("group_size > 1").write.mode("overwrite").parquet(f"{folder}/hits/batch={number}")

    earlier = {name: spark.conf.get(name, None) for name in STATE_CONF}
    for name, value in STATE_CONF.items():
        spark.conf.set(name, value)
    try:
        query = (entries.writeStream.outputMode("update").foreachBatch(save).trigger(availableNow=True)
                 .option("checkpointLocation", f"{folder}/state").start())
        query.awaitTermination()
    finally:
        for name, value in earlier.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    if not query.lastProgress:  # nothing landed
        return spark.createDataFrame([], ENTRY)
    # A digest that was hit in several batches has its latest entry where the group is largest.
    return (spark.read.schema(ENTRY).parquet(f"{folder}/hits").groupBy("digest")
            .agg(F.max("group_size").alias("group_size"), *[F.max_by(c, "group_size").alias(c) for c in ("keep_id", "keep_file")]))


ship_by_value(sys.modules[__name__])
