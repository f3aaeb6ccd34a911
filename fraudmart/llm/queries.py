"""Ready-made corpus jobs over a folder of tables; each takes (spark, folder) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fraudmart.llm import (
    exact_dedup, language, nearest, quality, repeated_bytes, resampling, sequence_packing,
    simhash_dedup, source_mix, toxicity, warc, whitening,
)
from fraudmart.llm.tables import read_table, stored
from fraudmart.session import scratch_dir

TOXIC = 0.3


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the copy that stays of all documents with the same text but for the case of A-Z."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return exact_dedup.deduplicate(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return simhash_dedup.near_groups(docs)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources at their target weights takes of each document."""
    return source_mix.mixed_amounts(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of good quality for each document."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return quality.score_quality(docs, labels).select("doc_id", "quality_score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 4096 tokens."""
    return sequence_packing.pack(read_table(spark, folder, "documents"), tokenizer_file())


def neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest.nearest(vectors, F.col("vec_id") % 50 == 0)


def _held_out() -> Column:
    """A quarter of the documents, whose labels no model may see."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document; a quarter of the labels stays unseen, to measure the scores on."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = _held_out()
    scored = toxicity.score_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read these back, and tell what was found of each page."""
    archives = scratch_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archives)
    found = stored(warc.read_archives(spark, archives).withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload"), "pages")
    sizes = (found.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest")
             .agg(F.max("payload_bytes").alias("shared_bytes")))
    return (found.join(sizes, ["refers_to", "payload_digest"], "left")
            .select("page_id", F.coalesce("payload_bytes", "shared_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the 100-byte strings that occur earlier in the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeated_bytes.remove_repeats(docs).withColumn("kept_sha256", F.sha2("kept_bytes", 256)).drop("kept_bytes")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all documents that a draw towards the words of the benchmark texts takes, with everyone's weight."""
    return resampling.resample(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each vector and component: the vector's coordinate, scaled to variance one over all vectors."""
    found = whitening.whiten(read_table(spark, folder, "embeddings"))
    return (found.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
                    F.get("explained", F.col("place")).alias("explained"), "identity_error"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of those whose language is known."""
    docs = read_table(spark, folder, "documents")
    known = docs.where(F.coalesce(~_held_out(), F.lit(True)))
    return language.predict_language(docs.select("doc_id", "text"), known).select(
        "doc_id", _held_out().alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_score").alias("score"))
