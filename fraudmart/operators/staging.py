"""Validation and typing of raw feed lines into the staged rows every job reads.

Transaction lines are checked in a fixed order (missing time, missing card,
unreadable amount, over-long text); the first failure is the line's quarantine
reason. Valid lines are typed, and the counted set keeps one line per
transaction id: the one from the latest file that is not later than the
transaction's own day. Snapshot feeds (terminals, blacklist) are reduced to
one row per key and file date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudmart.functions.columns import (
    amount_is_blank,
    day_start,
    file_date,
    parse_amount,
    text_too_long,
)
from fraudmart.schemas import (
    BLACKLIST_FIELDS,
    TERMINAL_FIELDS,
    TERMINAL_TEXT_LIMIT,
    TRANSACTION_FIELDS,
    TRANSACTION_TEXT_LIMIT,
)

TRANSACTION_TEXT_COLUMNS = ["trans_id", "amt", "card_num", "oper_type", "oper_result", "terminal"]


def quarantine_reason(amt_text: Column | None = None) -> Column:
    """First failed check of a raw transaction line, or null for a valid line."""
    amt = F.col("amt") if amt_text is None else amt_text
    bad_amount = ~(amount_is_blank(amt) | parse_amount(amt).isNotNull())
    return (
        F.when(F.col("trans_date").isNull(), F.lit("null_trans_date"))
        .when(F.col("card_num").isNull(), F.lit("null_card_num"))
        .when(bad_amount, F.lit("bad_amount"))
        .when(text_too_long(TRANSACTION_TEXT_COLUMNS, TRANSACTION_TEXT_LIMIT), F.lit("too_long"))
    )


def with_validation(lines: DataFrame, file_col: str = "feed_file") -> DataFrame:
    """Raw lines plus `reason` (null when valid), typed `amount` and `file_day`."""
    return lines.select(
        "*",
        quarantine_reason().alias("reason"),
        parse_amount("amt").alias("amount"),
        file_date(file_col).alias("file_day"),
    )


def transaction_quarantine(lines: DataFrame, file_col: str = "feed_file") -> DataFrame:
    """Every invalid line, repeats kept, as stored, with the first reason it fails."""
    return (
        lines.select(*TRANSACTION_FIELDS, file_col, quarantine_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def valid_lines(lines: DataFrame, file_col: str = "feed_file") -> DataFrame:
    """Valid lines, repeats and late lines kept, typed: amt becomes decimal(8,3).

    Columns: the seven feed columns (amt typed), `business_date` (the file's date)
    and `file_col`.
    """
    v = with_validation(lines, file_col).where(F.col("reason").isNull())
    return v.select(
        "trans_id", "trans_date", F.col("amount").alias("amt"), "card_num", "oper_type",
        "oper_result", "terminal", F.col("file_day").alias("business_date"), F.col(file_col),
    )


def staged_transactions(lines: DataFrame, file_col: str = "feed_file", keep_file: bool = False) -> DataFrame:
    """The counted transactions: one row per trans_id.

    A valid line counts when its file is dated on or before its own day; lines
    arriving later are ignored everywhere. Of a transaction's counted lines the
    one from the latest file wins; among equal files the greater amount (nulls
    last), then the greater result.
    """
    return pick_counted(valid_lines(lines, file_col), file_col, keep_file)


def pick_counted(typed: DataFrame, file_col: str | None = None, keep_file: bool = False, late: bool = False,
                 more: Sequence[Column] = ()) -> DataFrame:
    """Counted transactions from typed lines that carry their file's `business_date`.

    With `late`, lines of files dated after the transaction's own day count too. `more` aggregates over all of a
    transaction's counted lines become columns of their own.
    Lines are shuffled by trans_id first and sorted only there. Few lines repeat, so folding them before the
    shuffle would sort everything twice, with memory that grows with the share of the files a task reads.
    """
    # Every line has an id. Joins on it ask for that; asked here, they can all share one shuffle.
    v = typed.where(F.col("trans_id").isNotNull())
    v = v if late else v.where(F.col("business_date") <= F.to_date("trans_date"))
    fields = [F.col("business_date"), F.col("amt"), F.col("oper_result"), F.col("trans_date"),
              F.col("card_num"), F.col("oper_type"), F.col("terminal")]
    if keep_file:  # file names would take a good part of the memory that sorting needs
        fields.append(F.col(file_col))
    pick = F.max(F.struct(*fields)).alias("w")
    out = ["trans_id", "w.trans_date", "w.amt", "w.card_num", "w.oper_type", "w.oper_result",
           "w.terminal", "w.business_date"]
    if keep_file:
        out.append(f"w.{file_col}")
    counted = v.repartition("trans_id").groupBy("trans_id").agg(pick, *more)
    return counted.select(*out, *counted.columns[2:])


def parse_decimal_comma(lines: DataFrame) -> DataFrame:
    """Each line's amount text, its decimal(8,3) reading and whether the text is acceptable."""
    amount = parse_amount("amt")
    return lines.select(
        "trans_id", "feed_file", F.col("amt").alias("amt_text"), amount.alias("amount"),
        (amount_is_blank("amt") | amount.isNotNull()).alias("amount_ok"),
    )


def terminal_rows(snapshots: DataFrame, file_col: str = "snapshot_file") -> DataFrame:
    """Terminal snapshot rows within the length limit, with their file date."""
    return snapshots.where(~text_too_long(TERMINAL_FIELDS, TERMINAL_TEXT_LIMIT)).select(
        *TERMINAL_FIELDS, file_date(file_col).alias("snapshot_date")
    )


def terminal_quarantine(snapshots: DataFrame, file_col: str = "snapshot_file") -> DataFrame:
    """Terminal snapshot rows with a text beyond the length limit, as stored."""
    return snapshots.where(text_too_long(TERMINAL_FIELDS, TERMINAL_TEXT_LIMIT)).select(*TERMINAL_FIELDS, file_col)


def terminal_snapshot(snapshots: DataFrame, file_col: str = "snapshot_file") -> DataFrame:
    """S(d) for terminals: one row per (terminal_id, snapshot_date).

    A terminal listed twice in a file keeps its greatest (type, city, address),
    nulls first.
    """
    return one_per_key(terminal_rows(snapshots, file_col), "terminal_id", TERMINAL_FIELDS[1:], "snapshot_date")


def blacklist_snapshot(blacklist: DataFrame, file_col: str = "list_file") -> DataFrame:
    """S(d) for the blacklist: one row per (passport_num as stored, snapshot_date).

    A passport listed twice keeps its greatest entry_dt, nulls first.
    """
    rows = blacklist.select(*BLACKLIST_FIELDS, file_date(file_col).alias("snapshot_date"))
    return one_per_key(rows, "passport_num", ["entry_dt"], "snapshot_date").select(
        "entry_dt", "passport_num", "snapshot_date"
    )


def one_per_key(rows: DataFrame, key: str, value_cols: list[str], date_col: str) -> DataFrame:
    """Keep one row per (key, date): the greatest struct of `value_cols` (nulls sort first)."""
    best = F.max(F.struct(*[F.col(c) for c in value_cols])).alias("v")
    return rows.groupBy(key, date_col).agg(best).select(key, *[F.col(f"v.{c}").alias(c) for c in value_cols], date_col)


def load_dates(feed: DataFrame, file_col: str) -> DataFrame:
    """The distinct file dates of a feed: the instants its snapshots are loaded."""
    return feed.select(file_date(file_col).alias("snapshot_date")).where(F.col("snapshot_date").isNotNull()).distinct()


def staged_with_update_dt(rows: DataFrame, date_col: str = "business_date") -> DataFrame:
    """Staging rows stamped with update_dt, 00:00:00 of their business date."""
    return rows.withColumn("update_dt", day_start(date_col))
