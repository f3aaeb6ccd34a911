"""Feed layouts, report layout and the constants every job agrees on."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T

# End of an open history version: rows still in force end at this instant.
OPEN_END = dt.datetime(2999, 12, 31, 23, 59, 59)

# Watermark of a target that has never been loaded.
WATERMARK_START = dt.datetime(1900, 1, 1, 0, 0, 0)

# Fraud report labels, kept verbatim: the report mart stores them as event_type.
LABEL_PASSPORT = "Совершение операции при просроченном или заблокированном паспорте"
LABEL_CONTRACT = "Совершение операции при недействующем договоре"
LABEL_CITY_HOP = "Совершение операций в разных городах в течение одного часа"
LABEL_PROBING = "Попытка подбора суммы"

# Exact result codes the probing rules compare against.
RESULT_REJECT = "REJECT"
RESULT_SUCCESS = "SUCCESS"

# Longest text a transaction line may carry, and a terminal row.
TRANSACTION_TEXT_LIMIT = 200
TERMINAL_TEXT_LIMIT = 100

AMOUNT_TYPE = T.DecimalType(8, 3)

# Raw transaction lines as they are kept after reading a text feed.
TRANSACTION_FIELDS = ["trans_id", "trans_date", "amt", "card_num", "oper_type", "oper_result", "terminal"]
TERMINAL_FIELDS = ["terminal_id", "terminal_type", "terminal_city", "terminal_address"]
BLACKLIST_FIELDS = ["entry_dt", "passport_num"]

HISTORY_META_FIELDS = ["deleted_flg", "effective_from", "effective_to", "is_tombstone"]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("event_dt", T.TimestampNTZType()),
        T.StructField("passport", T.StringType()),
        T.StructField("fio", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("report_dt", T.TimestampNTZType()),
    ]
)
REPORT_FIELDS = [f.name for f in REPORT_SCHEMA.fields]


@dataclass(frozen=True)
class FeedSpec:
    """One daily feed: the file-name prefix, its extension and how it is loaded."""

    feed: str
    extension: str
    table_name: str
    load_mode: str  # "append" for increments, "scd2" for snapshots


# The three daily feeds, as named in the landing folder.
FEEDS = (
    FeedSpec("transactions", "txt", "transactions", "append"),
    FeedSpec("terminals", "xlsx", "terminals", "scd2"),
    FeedSpec("passport_blacklist", "xlsx", "passport_blacklist", "scd2"),
)
FEED_BY_NAME = {spec.feed: spec for spec in FEEDS}
