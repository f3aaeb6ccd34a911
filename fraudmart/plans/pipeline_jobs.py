"""Jobs that load into the stored tables and read the result back.

Each takes (spark, folder) like the jobs in ``jobs``, plus an optional
warehouse root. Without one, a new folder is made under the session's
checkpoint folder (spark.checkpoint.dir), which on a cluster is shared
storage every executor reaches.
"""

from __future__ import annotations

import datetime as dt
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.operators import scd2
from fraudmart.plans import daily
from fraudmart.plans.daily import DayBatch
from fraudmart.plans.inputs import FraudInputs
from fraudmart.plans.warehouse import Warehouse
from fraudmart.session import scratch_dir
from fraudmart.sources.tables import FeedTables

EXAMPLE_DAY = dt.date(2024, 3, 15)


def _warehouse(spark: SparkSession, root: str | None, name: str) -> Warehouse:
    return Warehouse(spark, root or scratch_dir(spark, name))


def _batch_for(feeds: FeedTables, day: dt.date) -> DayBatch:
    for b in daily.day_batches(feeds.files):
        if b.business_date == day:
            return b
    return DayBatch(day)


def terminal_history_daily_merge(spark: SparkSession, folder: str, day: dt.date = EXAMPLE_DAY,
                                 root: str | None = None) -> DataFrame:
    """Merge one day's terminal snapshot into the stored history; return the new history.

    The stored history before the day is the one-pass history of the earlier
    snapshots.
    """
    wh = _warehouse(spark, root, "terminal-merge")
    feeds = FeedTables.read(spark, folder)
    before = daily.feeds_until(feeds, day - dt.timedelta(days=1))
    daily.store_opened(wh, "terminals", FraudInputs(before).terminal_history, [day - dt.timedelta(days=1)])
    from fraudmart.operators import staging
    # A day without a file changes nothing.
    if not staging.load_dates(feeds.terminals, "snapshot_file").where(F.col("snapshot_date") == F.lit(day)).isEmpty():
        snapshot = staging.terminal_snapshot(feeds.terminals).where(F.col("snapshot_date") == F.lit(day))
        daily.merge_into_history(wh, "terminals", snapshot, day)
    return daily.read_history(wh, "terminals", day)


def blacklist_history_daily_merge(spark: SparkSession, folder: str, day: dt.date = dt.date(2024, 3, 1),
                                  root: str | None = None) -> DataFrame:
    """Merge one day's cumulative blacklist file into the stored blacklist history."""
    wh = _warehouse(spark, root, "blacklist-merge")
    feeds = FeedTables.read(spark, folder)
    before = daily.feeds_until(feeds, day - dt.timedelta(days=1))
    daily.store_opened(wh, "passport_blacklist", FraudInputs(before).blacklist_history, [day - dt.timedelta(days=1)])
    from fraudmart.operators import staging
    # A file that landed empty retires every passport; a day without a file changes nothing.
    if not FraudInputs(feeds).blacklist_dates.where(F.col("snapshot_date") == F.lit(day)).isEmpty():
        snapshot = staging.blacklist_snapshot(feeds.blacklist).where(F.col("snapshot_date") == F.lit(day))
        daily.merge_into_history(wh, "passport_blacklist", snapshot, day)
    return daily.read_history(wh, "passport_blacklist", day)


def replay_history_day_by_day(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Apply every terminal snapshot in date order, each load reading what the earlier ones wrote.

    Returns, per load, the keys it opened, changed and retired, and the live
    rows after it; the counts are read from the final history's change log.
    """
    from fraudmart.operators import staging

    wh = _warehouse(spark, root, "terminal-replay")
    feeds = FeedTables.read(spark, folder)
    # The loads run one after another, each reading what the earlier ones wrote; the
    # deduplicated snapshots are computed once and kept for the loop.
    snapshots = staging.terminal_snapshot(feeds.terminals).persist()
    try:
        all_dates = [r[0] for r in staging.load_dates(feeds.terminals, "snapshot_file").orderBy(
            "snapshot_date").collect()]
        for d in all_dates:
            day_rows = snapshots.where(F.col("snapshot_date") == F.lit(d))
            daily.merge_into_history(wh, "terminals", day_rows, d)
    finally:
        snapshots.unpersist()
    return load_summary(daily.read_history(wh, "terminals"), spark.createDataFrame([(d,) for d in all_dates], "load_date date"))


def load_summary(history: DataFrame, load_dates: DataFrame) -> DataFrame:
    """Per load date: keys opened (new or returning), changed, retired, and live rows after the load."""
    from pyspark.sql import Window

    log = scd2.change_log(history, "terminal_id", "terminal_city", "old_city", "new_city")
    counts = log.groupBy("load_date").agg(
        F.count(F.when(F.col("change_type") == "new", 1)).alias("new_keys"),
        F.count(F.when(F.col("change_type") == "changed", 1)).alias("changed_keys"),
        F.count(F.when(F.col("change_type") == "deleted", 1)).alias("deleted_keys"),
    )
    j = load_dates.join(counts, "load_date", "left").na.fill(0, ["new_keys", "changed_keys", "deleted_keys"])
    # The load calendar has one row per file date; a running sum over it is tiny.
    w = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    return j.select(
        "load_date", "new_keys", "changed_keys", "deleted_keys",
        F.sum(F.col("new_keys") - F.col("deleted_keys")).over(w).cast("long").alias("open_rows"),
    )


def watermark_maintenance(spark: SparkSession, folder: str, schema_name: str = daily.DEFAULT_SCHEMA_NAME,
                          root: str | None = None) -> DataFrame:
    """The watermark table after every load: registered targets, each at its last staged load."""
    from fraudmart.operators.audits import watermark_history

    wh = _warehouse(spark, root, "watermarks")
    feeds = FeedTables.read(spark, folder)
    loads: dict[dt.date, list] = {}  # a row per target and calendar day
    for row in watermark_history(feeds).where("load_date is not null").collect():
        loads.setdefault(row["load_date"], []).append((row["table_name"], row["max_update_dt"]))
    out = daily.register_targets(spark.createDataFrame([], daily.WATERMARK_SCHEMA), schema_name)
    for day in sorted(loads):
        staged = spark.createDataFrame(loads[day], "table_name string, max_update_dt timestamp_ntz")
        wh.write_version(daily.advance_watermarks(out, staged).coalesce(1), daily.WATERMARKS, day)
        out, _ = wh.read_version(daily.WATERMARKS, at_or_before=day)
    return out


def append_transaction_facts(spark: SparkSession, folder: str, rerun_day: dt.date = EXAMPLE_DAY,
                             root: str | None = None) -> DataFrame:
    """Store every file's lines as facts partitioned by batch date, then load one day again."""
    wh = _warehouse(spark, root, "facts")
    feeds = FeedTables.read(spark, folder)
    batches = daily.day_batches(feeds.files)
    daily.store_lines(wh, feeds.transactions, [b.business_date for b in batches if b.transactions_file])
    for b in batches:
        if b.business_date == rerun_day:
            daily.stage_transactions(wh, feeds, b)
    return wh.read_days(daily.FACTS, daily.FACT_SCHEMA).select(
        "trans_id", "trans_date", "amt", "card_num", "oper_type", "oper_result", "terminal", "batch_date",
        "deleted_flg", "effective_from", "effective_to",
    )


def append_report(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write three days' reports into an empty mart, rewrite the second day, read the mart back."""
    wh = _warehouse(spark, root, "report")
    inputs = FraudInputs.read(spark, folder)
    from fraudmart.operators import rules
    from fraudmart.operators.report import to_report
    from fraudmart.plans.warehouse import report_with_day

    days = [dt.date(2024, 2, 1), dt.date(2024, 2, 2), dt.date(2024, 2, 3), dt.date(2024, 2, 2)]
    hits = inputs.rule_hits_on(sorted(set(days))).persist()
    try:
        for d in days:
            wh.write_days(report_with_day(to_report(rules.on_day(hits, d))), daily.REPORT, "report_day", [d])
    finally:
        hits.unpersist()
    return daily.read_report(wh)


def daily_load_and_report(spark: SparkSession, folder: str, day: dt.date = EXAMPLE_DAY,
                          root: str | None = None) -> DataFrame:
    """Run one business day after all earlier days; return the report rows stored for it.

    The state of the earlier days is laid down by the one-pass backfill, which
    equals running them one by one.
    """
    wh = _warehouse(spark, root, "daily")
    feeds = FeedTables.read(spark, folder)
    daily.backfill(wh, feeds, day - dt.timedelta(days=1))
    daily.run_day(wh, feeds, _batch_for(feeds, day))
    return daily.read_report(wh, [day])


def rerun_day_idempotent(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run two days, rerun the second after a run stopped part-way; read both days' reports."""
    d1, d2 = dt.date(2024, 3, 14), dt.date(2024, 3, 15)
    wh = _warehouse(spark, root, "rerun")
    feeds = FeedTables.read(spark, folder)
    daily.backfill(wh, feeds, d1 - dt.timedelta(days=1))
    b1, b2 = _batch_for(feeds, d1), _batch_for(feeds, d2)
    daily.run_day(wh, feeds, b1)
    daily.run_day(wh, feeds, b2)
    # A run of d2 that stops after its first writes publishes none of them.
    with suppress(InterruptedError), wh.load():
        daily.stage_transactions(wh, feeds, b2)
        daily.merge_histories(wh, feeds, b2)
        raise InterruptedError
    daily.run_day(wh, feeds, b2)
    return daily.read_report(wh, [d1, d2])
