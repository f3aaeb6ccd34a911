"""Report rows: the six columns of the fraud report mart, and the daily union of rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.functions.columns import day_start, full_name
from fraudmart.schemas import REPORT_FIELDS

HIT_FIELDS = ["trans_id", "card_num", *REPORT_FIELDS]


def report_rows(enriched: DataFrame, label: str, with_ids: bool = True) -> DataFrame:
    """Shape enriched transactions into report rows labelled `label`.

    fio joins last name, first name and patronymic with single spaces as stored
    and is null when any part is null; report_dt is 00:00:00 of the
    transaction's day.
    """
    cols = [
        F.col("trans_date").alias("event_dt"),
        F.col("passport_num").alias("passport"),
        full_name("last_name", "first_name", "patronymic").alias("fio"),
        F.col("phone"),
        F.lit(label).alias("event_type"),
        day_start("trans_date").alias("report_dt"),
    ]
    if with_ids:
        return enriched.select("trans_id", "card_num", *cols)
    return enriched.select(*cols)


def to_report(hits: DataFrame) -> DataFrame:
    """Drop the ids, keeping the six stored report columns."""
    return hits.select(*REPORT_FIELDS)
