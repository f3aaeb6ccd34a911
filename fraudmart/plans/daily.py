"""The daily load and report, and the one-pass backfill that leaves the same state.

A daily run for business day D takes that day's batch (at most one file per
feed), then:

1. stages the transaction file: invalid lines go to quarantine, valid lines
   (exact repeats once) become D's fact partition, and the transactions that
   count are brought up to date, stored by their own day;
2. merges the terminal and blacklist snapshots into their histories at
   D 00:00:00, storing only what they open (a missing snapshot changes nothing);
3. registers and advances the watermark of each target;
4. computes D's fraud report from the counted transactions and histories and
   replaces D's report partition.

A run's tables are published together when it ends: a run that stops part-way
changes nothing, and rerunning a day leaves the same state as one clean run.
Rules 3 and 4 look back across midnight, so the report reads the last hour
before D as well as D itself, and no other day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudmart.functions.columns import day_start, file_date, open_end, ts_literal
from fraudmart.operators import enrich, rules, scd2, staging
from fraudmart.operators.report import to_report
from fraudmart.plans.warehouse import REPORT_DAY_SCHEMA, Warehouse, report_with_day
from fraudmart.schemas import (
    AMOUNT_TYPE,
    REPORT_SCHEMA,
    BLACKLIST_FIELDS,
    TERMINAL_FIELDS,
    TRANSACTION_FIELDS,
    WATERMARK_START,
)
from fraudmart.sources import manifest
from fraudmart.sources.feeds import Staged
from fraudmart.sources.tables import BankTables, FeedTables

FACTS = "facts/transactions"
COUNTED = "counted/transactions"
QUARANTINE = "quarantine/transactions"
TERMINAL_QUARANTINE = "quarantine/terminals"
REPORT = "report"
HITS = "hits"
WATERMARKS = "watermarks"
HISTORY = {"terminals": "history/terminals", "passport_blacklist": "history/passport_blacklist"}
TARGETS = ("transactions", "terminals", "passport_blacklist")
DEFAULT_SCHEMA_NAME = "fraudmart"
LOOKBACK = rules.HOP_LIMIT

TERMINAL_HISTORY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TERMINAL_FIELDS]
    + [T.StructField("deleted_flg", T.StringType()), T.StructField("effective_from", T.TimestampNTZType()),
       T.StructField("effective_to", T.TimestampNTZType()), T.StructField("is_tombstone", T.BooleanType())]
)
BLACKLIST_HISTORY_SCHEMA = T.StructType(
    [T.StructField("entry_dt", T.DateType()), T.StructField("passport_num", T.StringType())]
    + TERMINAL_HISTORY_SCHEMA.fields[4:]
)
WATERMARK_SCHEMA = T.StructType([
    T.StructField("schema_name", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("max_update_dt", T.TimestampNTZType()),
])
QUARANTINE_SCHEMA = T.StructType(
    [T.StructField(c, T.TimestampNTZType() if c == "trans_date" else T.StringType())
     for c in [*TRANSACTION_FIELDS, "feed_file", "reason"]] + [T.StructField("batch_date", T.DateType())]
)
HIT_SCHEMA = T.StructType(
    [T.StructField("trans_id", T.StringType()), T.StructField("card_num", T.StringType())]
    + REPORT_SCHEMA.fields + [T.StructField("report_day", T.DateType())]
)
FACT_SCHEMA = T.StructType([
    T.StructField("trans_id", T.StringType()), T.StructField("trans_date", T.TimestampNTZType()),
    T.StructField("amt", AMOUNT_TYPE), T.StructField("card_num", T.StringType()),
    T.StructField("oper_type", T.StringType()), T.StructField("oper_result", T.StringType()),
    T.StructField("terminal", T.StringType()), T.StructField("deleted_flg", T.StringType()),
    T.StructField("effective_from", T.TimestampNTZType()), T.StructField("effective_to", T.TimestampNTZType()),
    T.StructField("batch_date", T.DateType()),
])
# Facts as stored, with the mark that only the load that wrote them reads.
MARKED_FACT_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField("counts", T.BooleanType())])
COUNTED_SCHEMA = T.StructType([*FACT_SCHEMA.fields[:7], T.StructField("business_date", T.DateType()), T.StructField("trans_day", T.DateType())])
TERMINAL_QUARANTINE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in [*TERMINAL_FIELDS, "snapshot_file"]] + [T.StructField("batch_date", T.DateType())]
)


@dataclass(frozen=True)
class DayBatch:
    """The files of one business day; a feed without a file that day is None."""

    business_date: dt.date
    transactions_file: str | None = None
    terminals_file: str | None = None
    blacklist_file: str | None = None


def day_batches(files: DataFrame) -> list[DayBatch]:
    """Daily batches of the landing listing, in date order.

    The listing has a few rows per calendar day, so the batch plan is brought
    to the driver, which schedules one run per day.
    """
    rows = manifest.feed_batches(manifest.feed_manifest(files)).orderBy("business_date").collect()
    return [DayBatch(r["business_date"], r["transactions_file"], r["terminals_file"], r["blacklist_file"])
            for r in rows]


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


# Step 1: transactions.


def fact_rows(lines: DataFrame, file_col: str = "feed_file") -> DataFrame:
    """Fact rows of feed lines: valid lines, exact repeats within a file once, typed.

    `batch_date` is the file's date; each fact is in force from 00:00:00 of it. `counts` marks the line that counts
    among a transaction's lines here, as ``staging.staged_transactions`` picks it.
    Repeated lines and the one that counts are found in one order of each transaction's lines, after their shuffle.
    So a task holds no more than its part of the shuffle, however many lines of the files it has read.
    """
    v = staging.with_validation(lines, file_col).where(F.col("reason").isNull())
    in_time = F.coalesce(F.col("file_day") <= F.to_date("trans_date"), F.lit(False))
    order = [in_time, "file_day", "amount", "oper_result", "trans_date", "card_num", "oper_type", "terminal", "amt", file_col]
    by_id = Window.partitionBy("trans_id").orderBy(*order)
    is_last = F.lead(F.lit(True)).over(by_id).isNull()
    repeated = ~is_last
    for c in [*TRANSACTION_FIELDS[1:], file_col]:
        repeated = repeated & F.col(c).eqNullSafe(F.lead(c).over(by_id))
    v = v.repartition("trans_id").select(
        "*", repeated.alias("repeated"), (is_last & in_time & F.col("trans_id").isNotNull()).alias("counts"))
    return v.where(~F.col("repeated")).select(
        *[F.col("amount").alias(c) if c == "amt" else c for c in TRANSACTION_FIELDS],
        F.lit("N").alias("deleted_flg"),
        day_start("file_day").alias("effective_from"),
        open_end().alias("effective_to"),
        F.col("file_day").alias("batch_date"),
        "counts",
    )


def stage_transactions(wh: Warehouse, feeds: FeedTables, batches: list[DayBatch] | DayBatch) -> set[dt.date]:
    """Store the batches' transaction files; returns the days whose counted transactions may have changed."""
    batches = [batches] if isinstance(batches, DayBatch) else batches
    with_file = [b for b in batches if b.transactions_file is not None]
    if not with_file:
        return set()
    lines = feeds.transactions.where(F.col("feed_file").isin([b.transactions_file for b in with_file]))
    return store_lines(wh, lines, [b.business_date for b in with_file])


def store_lines(wh: Warehouse, lines: DataFrame, days: list[dt.date]) -> set[dt.date]:
    """Store all lines of the files dated `days`: quarantine, facts and counted transactions.

    What these files held before is replaced. Returns the days whose counted transactions may have changed.
    """
    with wh.load():
        before = wh.read_days(FACTS, FACT_SCHEMA)
        replaced = None if before is None else before.where(F.col("batch_date").isin(days))
        wh.write_days(staging.transaction_quarantine(lines).withColumn("batch_date", file_date("feed_file")),
                      QUARANTINE, "batch_date", days)
        wh.write_days(fact_rows(lines), FACTS, "batch_date", days)
        return merge_counted(wh, days, None if replaced is None or replaced.isEmpty() else replaced)


def store_rejected(wh: Warehouse, staged: Staged, table: str, file_col: str) -> None:
    """Quarantine the rows that loading some files set aside, by the date of their file."""
    wh.write_days(staged.rejected.withColumn("batch_date", file_date(file_col)), table, "batch_date")


def _as_counted(facts: DataFrame) -> DataFrame:
    return facts.withColumnRenamed("batch_date", "business_date").withColumn("trans_day", F.to_date("trans_date")).select(COUNTED_SCHEMA.names)


def counted_rows(facts: DataFrame) -> DataFrame:
    """The transactions that count among fact rows, with their own day."""
    return _as_counted(staging.pick_counted(facts.withColumnRenamed("batch_date", "business_date")).withColumnRenamed("business_date", "batch_date"))


def _days_holding(rows: DataFrame, ids: DataFrame, day_col: str) -> set[dt.date]:
    """The days on which `rows` hold one of `ids`. Only ids and days are read; there are as many days as in the calendar."""
    return {r[0] for r in rows.join(ids, "trans_id", "left_semi").select(day_col).distinct().collect()}


def merge_counted(wh: Warehouse, days: list[dt.date], replaced: DataFrame | None = None) -> set[dt.date]:
    """Bring the counted transactions up to date with the stored facts of the files dated `days`.

    Files may come in any order: of a transaction's lines the same one wins as if all files were read at once.
    Only ids that these files hold, or held before (`replaced`), can change. Days that hold none of them are not
    rewritten, and nothing but their ids is read. Returns the days rewritten.
    """
    in_time = F.col("batch_date") <= F.to_date("trans_date")
    loaded = wh.read_days(FACTS, MARKED_FACT_SCHEMA).where(F.col("batch_date").isin(days) & F.col("counts"))
    new_days = {r[0] for r in loaded.select(F.to_date("trans_date")).distinct().collect()}
    counted = wh.read_days(COUNTED, COUNTED_SCHEMA)
    if counted is None and replaced is None:  # in the first load, no stored transaction can be one of the new ones
        wh.write_days(_as_counted(loaded), COUNTED, "trans_day", new_days)
        return new_days
    if counted is None:
        counted = _empty(wh.spark, COUNTED_SCHEMA)
    fields = [*TRANSACTION_FIELDS, "batch_date"]
    ids = loaded.select("trans_id")
    if replaced is None:
        changed = new_days | _days_holding(counted, ids, "trans_day")
        stored = counted.where(F.col("trans_day").isin(changed)).withColumnRenamed("business_date", "batch_date")
        wh.write_days(counted_rows(loaded.select(fields).unionByName(stored.select(fields))), COUNTED, "trans_day", changed)
        return changed
    ids = ids.union(replaced.where(in_time).select("trans_id")).distinct()
    held = _days_holding(counted, ids, "trans_day")
    # A line that lost to a replaced one may win now, so the other files' lines are asked again.
    others = wh.read_days(FACTS, FACT_SCHEMA).where(in_time & ~F.col("batch_date").isin(days))
    rivals = others.where(F.col("batch_date").isin(_days_holding(others, ids, "batch_date"))).join(ids, "trans_id", "left_semi")
    lines = loaded.select(fields).unionByName(rivals.select(fields))
    changed = held | {r[0] for r in lines.select(F.to_date("trans_date")).distinct().collect()}
    rest = counted.where(F.col("trans_day").isin(changed)).join(ids, "trans_id", "left_anti")
    wh.write_days(rest.select(COUNTED_SCHEMA.names).unionByName(counted_rows(lines)), COUNTED, "trans_day", changed)
    return changed


# Step 2: histories.


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


HISTORY_SPECS = {
    "terminals": ("terminal_id", TERMINAL_FIELDS, TERMINAL_HISTORY_SCHEMA),
    "passport_blacklist": ("passport_num", BLACKLIST_FIELDS, BLACKLIST_HISTORY_SCHEMA),
}


def read_history(wh: Warehouse, table: str, until: dt.date | None = None) -> DataFrame:
    """The whole history of a snapshot feed, as it was after the loads up to `until` (or all loads)."""
    key, cols, schema = HISTORY_SPECS[table]
    fields = [f for f in schema if f.name not in ("deleted_flg", "effective_to")]
    opened = wh.read_days(HISTORY[table], T.StructType([*fields, T.StructField("load_date", T.DateType())]))
    if opened is None:
        return _empty(wh.spark, schema)
    if until is not None:
        opened = opened.where(F.col("load_date") <= F.lit(until))
    return scd2.close_by_next(opened, key, cols)


def store_opened(wh: Warehouse, table: str, opened: DataFrame, days: list[dt.date]) -> None:
    """Store the versions and tombstones that the loads of `days` opened, in place of what these days held."""
    rows = opened.select(*HISTORY_SPECS[table][1], "effective_from", "is_tombstone", F.to_date("effective_from").alias("load_date"))
    wh.write_days(rows, HISTORY[table], "load_date", days)


def _check_not_older(wh: Warehouse, table: str, day: dt.date) -> None:
    latest = wh.loaded_days(HISTORY[table])
    if latest and latest[-1] > day:
        raise ValueError(f"{table} snapshot of {day} is older than the history's last load {latest[-1]}")


def merge_into_history(wh: Warehouse, table: str, snapshot: DataFrame, day: dt.date) -> None:
    """Merge one snapshot into the history as it was before `day`; only what it opens is written.

    A snapshot dated before the history's last load is refused.
    """
    _check_not_older(wh, table, day)
    key, cols, _ = HISTORY_SPECS[table]
    prior = scd2.open_rows(read_history(wh, table, day - dt.timedelta(days=1)))
    merged = scd2.merge_snapshot(prior, snapshot.select(*cols), key, cols, midnight(day), check_order=False)
    store_opened(wh, table, merged.where(F.col("effective_from") == ts_literal(midnight(day))), [day])


def _load_snapshots(wh: Warehouse, table: str, snapshots: DataFrame, days: list[dt.date]) -> None:
    key, cols, _ = HISTORY_SPECS[table]
    last = max((d for d in wh.loaded_days(HISTORY[table]) if d < days[0]), default=None)
    prior = read_history(wh, table, days[0] - dt.timedelta(days=1))
    dates = wh.spark.createDataFrame([(d,) for d in days], "snapshot_date date")
    store_opened(wh, table, scd2.opened_since(prior, snapshots, dates, key, cols, last), days)


def extend_stored_history(wh: Warehouse, table: str, snapshots: DataFrame, days: list[dt.date]) -> None:
    """Load the snapshots of several days (in date order) in one pass.

    `snapshots` has the business columns and `snapshot_date`; `days` lists the
    load dates, including those whose snapshot is empty.
    """
    days = sorted(days)
    _check_not_older(wh, table, days[-1])
    _load_snapshots(wh, table, snapshots, days)


def replace_snapshot(wh: Warehouse, table: str, snapshots: DataFrame, day: dt.date, load_dates: list[dt.date]) -> None:
    """Correct the stored history after the snapshot of `day` changed; later loads are applied again.

    `snapshots` has the rows of `day` and of all later loads, `load_dates` every load so far. What earlier loads
    opened stays as it is.
    """
    _load_snapshots(wh, table, snapshots, sorted(d for d in {*load_dates, day} if d >= day))


def terminal_snapshot_of(feeds: FeedTables, file_names: list[str]) -> DataFrame:
    return staging.terminal_snapshot(feeds.terminals.where(F.col("snapshot_file").isin(file_names)))


def blacklist_snapshot_of(feeds: FeedTables, file_names: list[str]) -> DataFrame:
    return staging.blacklist_snapshot(feeds.blacklist.where(F.col("list_file").isin(file_names)))


def merge_histories(wh: Warehouse, feeds: FeedTables, batches: list[DayBatch] | DayBatch) -> None:
    """Load the terminal and blacklist snapshots of the batches into their histories."""
    batches = [batches] if isinstance(batches, DayBatch) else batches
    term = [b for b in batches if b.terminals_file is not None]
    if term:
        names = [b.terminals_file for b in term]
        rejected = staging.terminal_quarantine(feeds.terminals.where(F.col("snapshot_file").isin(names)))
        wh.write_days(rejected.withColumn("batch_date", file_date("snapshot_file")), TERMINAL_QUARANTINE, "batch_date",
                      [b.business_date for b in term])
        extend_stored_history(wh, "terminals", terminal_snapshot_of(feeds, names),
                              [b.business_date for b in term])
    bl = [b for b in batches if b.blacklist_file is not None]
    if bl:
        extend_stored_history(wh, "passport_blacklist", blacklist_snapshot_of(feeds, [b.blacklist_file for b in bl]),
                              [b.business_date for b in bl])


# Step 3: watermarks.


def register_targets(watermarks: DataFrame, schema_name: str, tables=TARGETS) -> DataFrame:
    """Add a 1900-01-01 watermark for every target not listed yet."""
    spark = watermarks.sparkSession
    wanted = spark.createDataFrame([(schema_name, t, WATERMARK_START) for t in tables], WATERMARK_SCHEMA)
    missing = wanted.join(watermarks, ["schema_name", "table_name"], "left_anti")
    return watermarks.unionByName(missing)


def advance_watermarks(watermarks: DataFrame, staged_max: DataFrame) -> DataFrame:
    """Move each watermark to the latest update time staged for it, never backwards.

    `staged_max` has (table_name, max_update_dt) for the tables that staged rows.
    """
    s = staged_max.select("table_name", F.col("max_update_dt").alias("__new"))
    j = watermarks.join(s, "table_name", "left")
    return j.select("schema_name", "table_name",
                    F.greatest("max_update_dt", F.coalesce("__new", "max_update_dt")).alias("max_update_dt"))


def staged_update_times(wh: Warehouse, feeds: FeedTables, batches: list[DayBatch]) -> DataFrame:
    """(table_name, max update_dt) over the rows each feed of the batches staged; transactions are stored as facts by now."""
    spark = feeds.transactions.sparkSession
    parts = []
    tx = [b.business_date for b in batches if b.transactions_file]
    if tx:
        parts.append(wh.read_days(FACTS, FACT_SCHEMA).where(F.col("batch_date").isin(tx))
                     .select(F.lit("transactions").alias("table_name"), day_start("batch_date").alias("update_dt")))
    term = [b.terminals_file for b in batches if b.terminals_file]
    if term:
        parts.append(staging.terminal_rows(feeds.terminals.where(F.col("snapshot_file").isin(term)))
                     .select(F.lit("terminals").alias("table_name"), day_start("snapshot_date").alias("update_dt")))
    bl = [b.blacklist_file for b in batches if b.blacklist_file]
    if bl:
        parts.append(feeds.blacklist.where(F.col("list_file").isin(bl))
                     .select(F.lit("passport_blacklist").alias("table_name"),
                             day_start(file_date("list_file")).alias("update_dt")))
    if not parts:
        return spark.createDataFrame([], "table_name string, max_update_dt timestamp_ntz")
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("table_name").agg(F.max("update_dt").alias("max_update_dt"))


def update_watermarks(wh: Warehouse, feeds: FeedTables, batches: list[DayBatch] | DayBatch,
                      schema_name: str) -> None:
    batches = [batches] if isinstance(batches, DayBatch) else batches
    last = max(b.business_date for b in batches)
    prior, _ = wh.read_version(WATERMARKS, before=min(b.business_date for b in batches), schema=WATERMARK_SCHEMA)
    if prior is None:
        prior = _empty(wh.spark, WATERMARK_SCHEMA)
    wm = advance_watermarks(register_targets(prior, schema_name), staged_update_times(wh, feeds, batches))
    wh.write_version(wm, WATERMARKS, last)


# Step 4: report.


def report_hits_for_days(wh: Warehouse, bank: BankTables, days: list[dt.date]) -> DataFrame:
    """Rule hits dated on `days`, from the counted transactions and the histories as loaded up to the last day.

    Only these days and the rules' look-back before each are read. History versions loaded after a day cannot
    change its hits: a terminal is looked up as of the transaction's day, and a later listing blocks only from
    its own file date. So one pass serves every day of a group.
    """
    spark = wh.spark
    last = max(days)
    counted = wh.read_days(COUNTED, COUNTED_SCHEMA)
    if counted is None:
        counted = _empty(spark, COUNTED_SCHEMA)
    eves = {d - dt.timedelta(days=1) for d in days}.difference(days)
    late_on = F.col("trans_date") >= F.to_date("trans_date").cast("timestamp_ntz") + F.lit(dt.timedelta(days=1) - LOOKBACK)
    counted = counted.where(F.col("trans_day").isin([*days, *eves])).where(F.col("trans_day").isin(days) | late_on)
    term, bl = read_history(wh, "terminals", last), read_history(wh, "passport_blacklist", last)
    holders = enrich.bank_card_holders(bank)
    on_days = counted.where(F.col("trans_day").isin(days))
    enriched = enrich.enrich_transactions(on_days, holders)
    blocked = enrich.with_blocked_from(enriched, enrich.blacklist_blocks_from_history(bl))
    with_prev = rules.previous_city(enrich.terminal_lookup(counted, term), rules.HOP_LIMIT)
    hits = (
        rules.passport_fraud(blocked)
        .unionByName(rules.invalid_contract(enriched))
        .unionByName(rules.city_hop(with_prev, holders))
        .unionByName(rules.amount_probing(counted, holders))
    )
    return hits.where(F.to_date("event_dt").isin(days))


def report_hits_for_day(wh: Warehouse, bank: BankTables, day: dt.date) -> DataFrame:
    return report_hits_for_days(wh, bank, [day])


def write_report(wh: Warehouse, bank: BankTables, days: list[dt.date] | dt.date,
                 report_times: dict[dt.date, dt.datetime] | None = None) -> None:
    """Replace the report days (and their hits with ids) with a fresh computation.

    `report_times` tells for each day when it was reported; a day it lacks has its own midnight.
    """
    days = [days] if isinstance(days, dt.date) else list(days)
    hits = report_hits_for_days(wh, bank, days).withColumn("report_day", F.to_date("event_dt"))
    times = [x for d in days if d in (report_times or {}) for x in (F.lit(d), ts_literal(report_times[d]))]
    if times:
        hits = hits.withColumn("report_dt", F.coalesce(F.try_element_at(F.create_map(*times), "report_day"), "report_dt"))
    with wh.load():
        wh.write_days(hits, HITS, "report_day", days)
        stored = wh.read_days(HITS, HIT_SCHEMA).where(F.col("report_day").isin(days))
        wh.write_days(report_with_day(to_report(stored)), REPORT, "report_day", days)


@contextmanager
def _read_once(feeds: FeedTables, batches: list[DayBatch]) -> Iterator[FeedTables]:
    """The feeds with the batches' snapshot files kept on disk as rows, as several steps read them and workbooks are slow to read."""
    terminals = feeds.terminals.where(F.col("snapshot_file").isin([b.terminals_file for b in batches if b.terminals_file]))
    blacklist = feeds.blacklist.where(F.col("list_file").isin([b.blacklist_file for b in batches if b.blacklist_file]))
    kept = [rows.persist(StorageLevel.DISK_ONLY) for rows in (terminals, blacklist)]
    try:
        yield replace(feeds, terminals=kept[0], blacklist=kept[1])
    finally:
        for rows in kept:
            rows.unpersist()


def run_days(wh: Warehouse, feeds: FeedTables, batches: list[DayBatch],
             schema_name: str = DEFAULT_SCHEMA_NAME, rebuild: bool = False,
             report_times: dict[dt.date, dt.datetime] | None = None) -> None:
    """Load and report several consecutive business days as one group.

    The result equals running the days one by one: facts per day, history
    loads in date order, watermarks at the group's last day and each day's
    report from the same rules. All of it is published at once.

    With `rebuild`, the histories and watermarks go back to before the first day, for a file that
    came after its day was loaded; the batches must then hold every day loaded since.
    If a file takes a transaction from an earlier day, that day is reported again too. `report_times`
    is explained at ``write_report``.
    """
    batches = sorted(batches, key=lambda b: b.business_date)
    if not batches:
        return
    with wh.load(), _read_once(feeds, batches) as feeds:
        if rebuild:
            for table in HISTORY.values():
                wh.forget_days(table, batches[0].business_date)
            wh.forget_versions(WATERMARKS, batches[0].business_date)
        changed = stage_transactions(wh, feeds, batches)
        merge_histories(wh, feeds, batches)
        update_watermarks(wh, feeds, batches, schema_name)
        # A changed day can be the look-back of the next.
        earlier = {d + dt.timedelta(days=n) for d in changed for n in (0, 1) if d < batches[0].business_date}
        write_report(wh, feeds.bank, sorted(earlier.union(b.business_date for b in batches)), report_times)


def run_day(wh: Warehouse, feeds: FeedTables, batch: DayBatch, schema_name: str = DEFAULT_SCHEMA_NAME) -> None:
    """One business day end to end: stage, history, facts, watermarks, report."""
    run_days(wh, feeds, [batch], schema_name)


def read_report(wh: Warehouse, days: list[dt.date] | None = None) -> DataFrame:
    r = wh.read_days(REPORT, REPORT_DAY_SCHEMA)
    if r is None:
        return _empty(wh.spark, REPORT_SCHEMA)
    if days is not None:
        r = r.where(F.col("report_day").isin(days))
    return to_report(r)


# The one-pass backfill.


def feeds_until(feeds: FeedTables, until: dt.date) -> FeedTables:
    """The feed tables restricted to files dated on or before `until`."""
    return FeedTables(
        transactions=feeds.transactions.where(file_date("feed_file") <= F.lit(until)),
        terminals=feeds.terminals.where(file_date("snapshot_file") <= F.lit(until)),
        blacklist=feeds.blacklist.where(file_date("list_file") <= F.lit(until)),
        bank=feeds.bank,
        files=feeds.files.where(F.coalesce(file_date("file_name") <= F.lit(until), F.lit(True))),
    )


def backfill(wh: Warehouse, feeds: FeedTables, until: dt.date, schema_name: str = DEFAULT_SCHEMA_NAME,
             with_report: bool = True) -> None:
    """Leave the state of daily runs for every day up to `until`, computed in one pass per table.

    Facts and quarantine are written for all files at once, each history
    built from all snapshots, the watermarks from every load, and the
    report of every day from the whole set of counted transactions.
    """
    from fraudmart.operators.audits import watermark_history
    from fraudmart.plans.inputs import FraudInputs

    f = feeds_until(feeds, until)
    spark = wh.spark
    lines = f.transactions
    inputs = FraudInputs(f)
    with wh.load():
        wh.write_days(fact_rows(lines), FACTS, "batch_date")
        wh.write_days(_as_counted(wh.read_days(FACTS, MARKED_FACT_SCHEMA).where("counts")), COUNTED, "trans_day")
        wh.write_days(staging.transaction_quarantine(lines).withColumn("batch_date", file_date("feed_file")),
                      QUARANTINE, "batch_date")
        wh.write_days(staging.terminal_quarantine(f.terminals).withColumn("batch_date", file_date("snapshot_file")),
                      TERMINAL_QUARANTINE, "batch_date")
        store_opened(wh, "terminals", inputs.terminal_history, [until])
        store_opened(wh, "passport_blacklist", inputs.blacklist_history, [until])
        last = watermark_history(f).groupBy("table_name").agg(F.max("max_update_dt").alias("max_update_dt"))
        prior = _empty(spark, WATERMARK_SCHEMA)
        wh.write_version(advance_watermarks(register_targets(prior, schema_name), last), WATERMARKS, until)
        if with_report:
            wh.write_days(inputs.rule_hits().withColumn("report_day", F.to_date("event_dt")), HITS, "report_day")
            wh.write_days(report_with_day(to_report(wh.read_days(HITS, HIT_SCHEMA))), REPORT, "report_day")
