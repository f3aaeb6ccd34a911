"""Turn a table of documents into packed training sequences: filter, deduplicate, mix and pack.

Every stage takes (spark, docs, folder) and returns a table; all but the last return the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fraudmart.llm import exact_dedup, quality, sequence_packing, simhash_dedup, source_mix
from fraudmart.llm.queries import tokenizer_file
from fraudmart.llm.tables import lookup, read_table, stored

LEAST_QUALITY = 0.5
MIX_BLOCK_WORDS = 1024


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely bad than good."""
    scored = quality.score_quality(docs, read_table(spark, folder, "labels"))
    return scored.where(F.col("quality_score") >= LEAST_QUALITY).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.deduplicate(docs).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Rows are told apart by id and text together, so documents may share an id or have none.
    """
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    others = simhash_dedup.near_groups(keyed, id_column="__row").where("__row <> component_id").select("__row")
    return keyed.join(lookup(stored(others, "near-copies")), "__row", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out sources until each has its target share."""
    return source_mix.mixed_documents(docs, block_words=MIX_BLOCK_WORDS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay out the documents' tokens in training sequences."""
    return sequence_packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing what each returns."""
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, folder), f"stage-{number}")
    return docs
