"""The landing-folder listing: which feed and business day each landed file carries.

Feed files are named `<feed>_DDMMYYYY.<extension>`. The listing is split at
the last underscore; the feed must be one of the three known names (case
matters) and the extension must match the feed. Anything else (office lock
files, archived `.backup` copies, stray notes, wrong case or impossible dates)
is listed but not supported.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudmart.schemas import FEEDS

FEED_COLUMNS = {"transactions": "transactions_file", "terminals": "terminals_file",
                "passport_blacklist": "blacklist_file"}

# What the archive adds to a file's name.
ARCHIVED = r"(\.[0-9]+)?\.backup$"


def landed_name(stored_name: str) -> str:
    """The name under which an archived file landed."""
    return re.sub(ARCHIVED, "", stored_name)


def split_file_name(name: F.Column) -> dict[str, F.Column]:
    """feed, file_date and extension of a landed file name, each null when absent."""
    prefix = F.regexp_extract(name, r"^(.*)_([^_]*)$", 1)
    rest = F.regexp_extract(name, r"^(.*)_([^_]*)$", 2)
    has_underscore = name.contains("_")
    shaped = has_underscore & rest.rlike(r"^.{8}\..+$")
    date_text = F.substring(rest, 1, 8)
    ext = F.when(shaped, F.regexp_extract(rest, r"^.{8}\.(.+)$", 1))
    file_date = F.when(shaped & date_text.rlike(r"^[0-9]{8}$"), F.try_to_date(date_text, "ddMMyyyy"))
    feed = F.when(has_underscore & prefix.isin(*[s.feed for s in FEEDS]), prefix)
    return {"feed": feed, "file_date": file_date, "extension": ext}


def feed_manifest(files: DataFrame) -> DataFrame:
    """One row per landed file: feed, file_date, extension and whether the daily load accepts it."""
    parts = split_file_name(F.col("file_name"))
    m = files.select("file_name", "landed_ts", parts["feed"].alias("feed"), parts["file_date"].alias("file_date"),
                     parts["extension"].alias("extension"))
    wanted = F.lit(None).cast("string")
    for spec in FEEDS:
        wanted = F.when(F.col("feed") == spec.feed, F.lit(spec.extension)).otherwise(wanted)
    supported = F.col("feed").isNotNull() & F.col("file_date").isNotNull() & (F.col("extension") == wanted)
    return m.withColumn("supported", F.coalesce(supported, F.lit(False)))


def feed_batches(manifest: DataFrame) -> DataFrame:
    """One batch per business date: the file of each feed, null when the feed is missing.

    Dates are real dates, so 28022024 sorts before 01032024. The listing has a
    few rows per calendar day, so numbering the batches in one ordered window is
    cheap.
    """
    sup = manifest.where(F.col("supported"))
    pivot = sup.groupBy("file_date").pivot("feed", [s.feed for s in FEEDS]).agg(F.min("file_name"))
    batches = pivot.select(
        F.col("file_date").alias("business_date"),
        *[F.col(feed).alias(col) for feed, col in FEED_COLUMNS.items()],
    )
    w = Window.orderBy("business_date")
    return batches.select(
        "business_date", F.row_number().over(w).alias("batch_no"),
        "transactions_file", "terminals_file", "blacklist_file",
    )


def list_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The landing folder's files as a listing (file_name, landed_ts, size_bytes).

    Only file metadata is read (the binaryFile source's content column is
    never selected, so file bodies stay on storage).
    """
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return df.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_ts"),
        F.col("length").alias("size_bytes"),
    )
