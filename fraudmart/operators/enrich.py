"""Joins that give counted transactions their card holder, blacklist status and terminal.

The bank side (cards, accounts, clients) is joined once into one holder row per
card, then transactions join it on the card number. Join strategies are left
to adaptive execution: a side is broadcast only when its measured size is under
the broadcast threshold, and a hot card or terminal is split by the skew-join
rule rather than sent to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.functions.columns import date_literal, day_start, file_date, trim_spaces
from fraudmart.sources.tables import BankTables

HOLDER_COLUMNS = [
    "card_num", "account", "valid_to", "client_id", "last_name", "first_name", "patronymic",
    "passport_num", "passport_valid_to", "phone",
]


def bank_card_holders(bank: BankTables) -> DataFrame:
    """One row per card that reaches a client: card -> account -> client, exact text.

    The card number is trimmed of spaces, as the card table pads it.
    """
    cards = bank.cards.select(trim_spaces("card_num").alias("card_num"), "account")
    accounts = bank.accounts.select("account", "client", "valid_to")
    clients = bank.clients.select(
        "client_id", "last_name", "first_name", "patronymic", "passport_num", "passport_valid_to", "phone"
    )
    return (
        cards.join(accounts, "account", "inner")
        .join(clients, F.col("client") == F.col("client_id"), "inner")
        .select(*HOLDER_COLUMNS)
    )


ENRICHED_COLUMNS = [
    "trans_id", "trans_date", "amt", "card_num", "oper_result", "terminal", "account", "valid_to",
    "client_id", "passport_num", "passport_valid_to", "last_name", "first_name", "patronymic", "phone",
]


def enrich_transactions(transactions: DataFrame, holders: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Counted transactions joined to their card holder; unmatched transactions drop out.

    The transaction's card number is used as stored; only the card table's is trimmed.
    `keep` lists extra transaction columns to carry along.
    """
    extra = [c for c in (keep or []) if c not in ENRICHED_COLUMNS]
    j = transactions.join(holders, "card_num", "inner")
    return j.select(*ENRICHED_COLUMNS, *extra)


def blacklist_blocks(blacklist: DataFrame, file_col: str = "list_file") -> DataFrame:
    """First day each passport (spaces trimmed) counts as blacklisted.

    A listing blocks from the later of its entry_dt and its file's date, so a
    backfill agrees with daily runs that only knew the files loaded so far.
    Removal from later lists does not lift a block. One row per passport.
    """
    rows = blacklist.where(F.col("entry_dt").isNotNull()).select(
        trim_spaces("passport_num").alias("passport_key"),
        F.greatest(F.col("entry_dt"), file_date(file_col)).alias("blocked_from"),
    )
    return rows.groupBy("passport_key").agg(F.min("blocked_from").alias("blocked_from"))


def blacklist_blocks_from_history(history: DataFrame) -> DataFrame:
    """As ``blacklist_blocks``, read from the blacklist history (non-tombstone versions)."""
    rows = history.where(~F.col("is_tombstone") & F.col("entry_dt").isNotNull()).select(
        trim_spaces("passport_num").alias("passport_key"),
        F.greatest(F.col("entry_dt"), F.to_date("effective_from")).alias("blocked_from"),
    )
    return rows.groupBy("passport_key").agg(F.min("blocked_from").alias("blocked_from"))


def with_blocked_from(enriched: DataFrame, blocks: DataFrame) -> DataFrame:
    """Enriched rows plus `blocked_from` of their client's passport, or null."""
    e = enriched.withColumn("passport_key", trim_spaces("passport_num"))
    return e.join(blocks, "passport_key", "left").drop("passport_key")


def terminal_lookup(transactions: DataFrame, terminal_history: DataFrame) -> DataFrame:
    """Each counted transaction with its terminal's city and address as known on its day.

    The version in force at 00:00:00 of the transaction's day is the latest
    snapshot on or before that day listing the terminal; a retired terminal's
    tombstone still carries its last city. Transactions whose terminal was never
    listed by then drop out.
    """
    h = terminal_history.select(
        F.col("terminal_id").alias("terminal"), "terminal_city", "terminal_address", "effective_from",
        "effective_to",
    )
    t = transactions
    day = day_start(t["trans_date"])
    j = t.join(
        h,
        (t["terminal"] == h["terminal"])
        & (h["effective_from"] <= day)
        & (day <= h["effective_to"]),
        "inner",
    )
    return j.select(t["*"], h["terminal_city"], h["terminal_address"])


def business_day(transactions: DataFrame, day: dt.date | str) -> DataFrame:
    """Counted transactions dated on `day` (00:00:00 to 23:59:59 inclusive)."""
    d = date_literal(day)
    start = d.cast("timestamp_ntz")
    end = F.date_add(d, 1).cast("timestamp_ntz")
    return transactions.where((F.col("trans_date") >= start) & (F.col("trans_date") < end))
