"""Audits and monitoring over the loads, the histories and the accumulated report.

All of them are aggregations with partial (map-side) combining, or joins
between a large side and a per-key summary, so none gathers a whole group in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudmart.functions.columns import (
    day_start,
    differs_null_safe,
    file_date,
    open_end,
    text_too_long,
    trim_spaces,
    ts_literal,
)
from fraudmart.operators.staging import quarantine_reason, staged_transactions
from fraudmart.schemas import TERMINAL_FIELDS, TERMINAL_TEXT_LIMIT, TRANSACTION_FIELDS, WATERMARK_START
from fraudmart.sources.tables import BankTables, FeedTables

# Report audits


def fraud_hits_by_rule_day(hits: DataFrame) -> DataFrame:
    """Per report day and rule: hits, distinct cards and distinct (non-null) passports."""
    return hits.groupBy(F.to_date("event_dt").alias("report_day"), "event_type").agg(
        F.count(F.lit(1)).alias("hits"),
        F.countDistinct("card_num").alias("cards"),
        F.countDistinct("passport").alias("passports"),
    )


def client_fraud_summary(hits: DataFrame) -> DataFrame:
    """Per passport: report rows, distinct rules, first and last flagged operation."""
    return hits.groupBy("passport").agg(
        F.max("fio").alias("fio"),
        F.count(F.lit(1)).alias("hits"),
        F.countDistinct("event_type").cast("int").alias("rules"),
        F.min("event_dt").alias("first_event"),
        F.max("event_dt").alias("last_event"),
    )


def multi_rule_transactions(hits: DataFrame) -> DataFrame:
    """Transactions reported under two or more rules, with the sorted labels.

    A transaction has at most one row per rule, so its label set is bounded.
    """
    g = hits.groupBy("trans_id").agg(F.array_sort(F.collect_set("event_type")).alias("labels"))
    return g.select("trans_id", F.size("labels").cast("int").alias("rule_count"), "labels").where(
        F.col("rule_count") >= 2
    )


def orphan_transactions(staged: DataFrame, bank: BankTables, located: DataFrame) -> DataFrame:
    """Counted transactions the rules cannot fully use, with why.

    The bank chain gives the first missing link ('unknown_card',
    'unknown_account', 'unknown_client'); independently 'unknown_terminal' when
    the terminal lookup drops the transaction.
    """
    cards = bank.cards.select(trim_spaces("card_num").alias("card_num"), F.col("account").alias("c_account"))
    accounts = bank.accounts.select(F.col("account").alias("a_account"), F.col("client").alias("a_client"))
    clients = bank.clients.select(F.col("client_id").alias("k_client"))
    t = staged.select("trans_id", "card_num", "terminal")
    chain = (
        t.join(cards, "card_num", "left")
        .join(accounts, F.col("c_account") == F.col("a_account"), "left")
        .join(clients, F.col("a_client") == F.col("k_client"), "left")
    )
    reason = (
        F.when(F.col("c_account").isNull(), F.lit("unknown_card"))
        .when(F.col("a_account").isNull(), F.lit("unknown_account"))
        .when(F.col("k_client").isNull(), F.lit("unknown_client"))
    )
    bank_orphans = chain.select("trans_id", "card_num", "terminal", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    terminal_orphans = t.join(located.select("trans_id"), "trans_id", "left_anti").select(
        "trans_id", "card_num", "terminal", F.lit("unknown_terminal").alias("reason")
    )
    return bank_orphans.unionByName(terminal_orphans).dropDuplicates(["trans_id", "reason"])


# Load audits


def duplicate_transaction_audit(lines: DataFrame) -> DataFrame:
    """Transaction ids on two or more feed lines: copies, files, distinct variants, file dates."""
    others = F.struct(*[F.col(c) for c in TRANSACTION_FIELDS if c != "trans_id"])
    fd = file_date("feed_file")
    g = lines.groupBy("trans_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("feed_file").alias("files"),
        F.countDistinct(others).alias("variants"),
        F.min(fd).alias("first_file"),
        F.max(fd).alias("last_file"),
    )
    return g.where(F.col("lines") >= 2)


def late_transactions(lines: DataFrame, staged: DataFrame) -> DataFrame:
    """Valid lines whose file is dated after their own day, and whether an earlier copy counts."""
    fd = file_date("feed_file")
    late = lines.where(quarantine_reason().isNull()).select(
        "trans_id", "trans_date", "feed_file", fd.alias("__file_day")
    ).where(F.col("__file_day") > F.to_date("trans_date"))
    s = staged.select("trans_id", F.col("business_date").alias("__counted_day"))
    j = late.join(s, "trans_id", "left")
    return j.select(
        "trans_id", "trans_date", "feed_file",
        F.datediff("__file_day", F.to_date("trans_date")).cast("int").alias("days_late"),
        F.coalesce(F.col("__counted_day") < F.col("__file_day"), F.lit(False)).alias("counted"),
    )


def load_reconciliation(lines: DataFrame) -> DataFrame:
    """Per transaction file: lines, invalid, exact repeats, late and counted lines.

    Every figure comes from aggregations keyed by file (or by file and line),
    joined on the file name; the per-file tables have one row per file.
    """
    fd = file_date("feed_file")
    v = lines.select("*", quarantine_reason().alias("__reason"), fd.alias("__file_day"))
    per_file = v.groupBy("feed_file").agg(
        F.first("__file_day").alias("business_date"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.col("__reason")).alias("invalid"),
        F.count(F.when(F.col("__reason").isNull() & (F.to_date("trans_date") < F.col("__file_day")), 1)).alias(
            "late"
        ),
    )
    repeats = (
        v.where(F.col("__reason").isNull())
        .groupBy("feed_file", *TRANSACTION_FIELDS)
        .agg(F.count(F.lit(1)).alias("__n"))
        .groupBy("feed_file")
        .agg(F.sum(F.col("__n") - 1).alias("repeats"))
    )
    counted = staged_transactions(lines, keep_file=True).groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("counted")
    )
    out = per_file.join(repeats, "feed_file", "left").join(counted, "feed_file", "left")
    return out.select(
        "feed_file", "business_date", "lines", "invalid",
        F.coalesce("repeats", F.lit(0)).cast("long").alias("repeats"), "late",
        F.coalesce("counted", F.lit(0)).cast("long").alias("counted"),
    )


def watermark_history(feeds: FeedTables) -> DataFrame:
    """Each target's watermark after every load of its feed, never moving backwards.

    A load's update time is 00:00:00 of its file date; a load that staged no
    row leaves the watermark as it was. Before any load it is 1900-01-01.
    """
    tx = feeds.transactions.select(
        F.lit("transactions").alias("table_name"), file_date("feed_file").alias("load_date"),
        quarantine_reason().isNull().alias("staged"),
    )
    term = feeds.terminals.select(
        F.lit("terminals").alias("table_name"), file_date("snapshot_file").alias("load_date"),
        (~text_too_long(TERMINAL_FIELDS, TERMINAL_TEXT_LIMIT)).alias("staged"),
    )
    bl = feeds.blacklist.select(
        F.lit("passport_blacklist").alias("table_name"), file_date("list_file").alias("load_date"),
        F.lit(True).alias("staged"),
    )
    loads = tx.unionByName(term).unionByName(bl).groupBy("table_name", "load_date").agg(
        F.max(F.col("staged").cast("int")).alias("any_staged")
    )
    w = Window.partitionBy("table_name").orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    mark = F.when(F.col("any_staged") == 1, day_start("load_date"))
    start = ts_literal(WATERMARK_START)
    return loads.select(
        "table_name", "load_date", F.coalesce(F.max(mark).over(w), start).alias("max_update_dt")
    )


# History audits


def terminal_relocations(history: DataFrame) -> DataFrame:
    """Versions whose city differs from the terminal's previous version (tombstones skipped)."""
    live = history.where(~F.col("is_tombstone"))
    w = Window.partitionBy("terminal_id").orderBy("effective_from")
    h = live.select("terminal_id", "effective_from", "terminal_city",
                    F.lag("terminal_city").over(w).alias("from_city"))
    return h.where(
        F.col("terminal_city").isNotNull() & F.col("from_city").isNotNull()
        & (F.col("terminal_city") != F.col("from_city"))
    ).select("terminal_id", F.col("effective_from").alias("moved_at"), "from_city",
             F.col("terminal_city").alias("to_city"))


def retired_terminals(history: DataFrame) -> DataFrame:
    """Terminals whose open row is a tombstone: last city, last address and when they left."""
    return history.where((F.col("effective_to") == open_end()) & F.col("is_tombstone")).select(
        "terminal_id", F.col("terminal_city").alias("last_city"),
        F.col("terminal_address").alias("last_address"), F.col("effective_from").alias("retired_at"),
    )


def blacklist_month_reset_audit(blacklist: DataFrame, file_col: str = "list_file") -> DataFrame:
    """Passports on a month's last list that the next month's first list drops, and if relisted later.

    Passports compare with spaces trimmed. Month boundaries come from a
    per-month summary (one row per month), so every join is on a passport key
    or a month.
    """
    rows = blacklist.select(trim_spaces("passport_num").alias("passport"), file_date(file_col).alias("d"))
    months = rows.groupBy(F.trunc("d", "month").alias("month_start")).agg(
        F.max("d").alias("last_d"), F.min("d").alias("first_d")
    )
    nxt = months.select(F.add_months("month_start", -1).alias("month_start"), F.col("first_d").alias("next_first"))
    m = months.join(nxt, "month_start", "inner").select("month_start", "last_d", "next_first")
    a = rows.join(m.select("month_start", F.col("last_d").alias("d"), "next_first"), "d", "inner").select(
        "month_start", "passport", "next_first"
    ).distinct()
    b = rows.select(F.col("d").alias("next_first"), "passport").distinct()
    dropped = a.join(b, ["next_first", "passport"], "left_anti")
    seen = rows.groupBy("passport").agg(F.max("d").alias("last_seen"))
    return dropped.join(seen, "passport", "left").select(
        "month_start", "passport", F.coalesce(F.col("last_seen") > F.col("next_first"), F.lit(False)).alias("relisted")
    )


def history_integrity_check(tables: Sequence[tuple]) -> DataFrame:
    """Violations in built histories: overlapping versions, open-row counts, as-of mismatches.

    `tables` holds (table_name, history, snapshot, dates, key, business_cols).
    The as-of test expands each version over the load dates it covers (an
    equi-join on the date) and compares it with that day's snapshot by key.
    """
    out = None
    for name, history, snapshot, dates, key, business_cols in tables:
        value_cols = [c for c in business_cols if c != key]
        w = Window.partitionBy(key).orderBy("effective_from", "effective_to")
        overlap = history.select(
            key, (F.lead("effective_from").over(w) <= F.col("effective_to")).alias("bad")
        ).where(F.col("bad")).select(key).distinct().select(
            F.col(key).cast("string").alias("key_value"), F.lit("overlap").alias("problem"),
            F.lit(None).cast("string").alias("detail"),
        )
        open_count = history.groupBy(key).agg(
            F.count(F.when(F.col("effective_to") == open_end(), 1)).alias("n")
        ).where(F.col("n") != 1).select(
            F.col(key).cast("string").alias("key_value"), F.lit("open_count").alias("problem"),
            F.lit(None).cast("string").alias("detail"),
        )
        d = dates.select(F.col("snapshot_date").alias("d"))
        # The load calendar is one row per file date; its last day bounds open versions.
        last_day = d.agg(F.max("d")).collect()[0][0]
        if last_day is None:
            continue
        live = history.where(~F.col("is_tombstone")).select(
            key, *value_cols,
            F.explode(F.sequence(F.to_date("effective_from"),
                                 F.least(F.to_date("effective_to"), F.lit(last_day)))).alias("d"),
        ).join(d, "d", "left_semi")
        snap = snapshot.select(key, *[F.col(c).alias(f"__s_{c}") for c in value_cols],
                               F.col("snapshot_date").alias("d"))
        j = live.withColumn("__h", F.lit(True)).join(snap.withColumn("__s", F.lit(True)), [key, "d"], "full_outer")
        mismatch = j.where(
            F.col("__h").isNull() | F.col("__s").isNull()
            | differs_null_safe([F.col(c) for c in value_cols], [F.col(f"__s_{c}") for c in value_cols])
        ).select(
            F.col(key).cast("string").alias("key_value"), F.lit("as_of_mismatch").alias("problem"),
            F.date_format("d", "yyyy-MM-dd").alias("detail"),
        )
        part = overlap.unionByName(open_count).unionByName(mismatch).select(
            F.lit(name).alias("table_name"), "key_value", "problem", "detail"
        )
        out = part if out is None else out.unionByName(part)
    return out


# Monitoring


def approx_distinct_cards_per_city_day(located: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """Approximate distinct cards per day and city (HyperLogLog sketches of 2^`lg_buckets` buckets)."""
    return located.where(F.col("terminal_city").isNotNull()).groupBy(
        F.to_date("trans_date").alias("day"), "terminal_city"
    ).agg(F.hll_sketch_estimate(F.hll_sketch_agg("card_num", F.lit(lg_buckets))).alias("cards"))


def approx_amount_percentiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of amounts per operation type and result."""
    pct = F.percentile_approx("amt", [0.5, 0.9, 0.99], accuracy)
    g = staged.groupBy("oper_type", "oper_result").agg(F.count(F.lit(1)).alias("rows"), pct.alias("p"))
    return g.select(
        "oper_type", "oper_result", "rows",
        F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"),
    )
