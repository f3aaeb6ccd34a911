"""Type-2 history (SCD2) of snapshot feeds: terminals and the passport blacklist.

A history row holds the business columns plus ``deleted_flg``,
``effective_from``, ``effective_to`` (both inclusive) and ``is_tombstone``.
Loads happen at 00:00:00 of each snapshot's date. At a load L:

* a key in the snapshot whose open row is missing, a tombstone, or differs in
  any column (null equals null) gets a new open row from L;
* the open row it replaces ends at L minus one second;
* an open, non-tombstone row whose key is absent from the snapshot ends the
  same way, and an open tombstone carrying its values starts at L.

Open rows end at 2999-12-31 23:59:59. ``deleted_flg`` is 'N' on open
non-tombstones and 'Y' on every other row. A day without a snapshot changes
nothing.

Two ways to build it, with equal results: ``history_from_snapshots`` replays
all snapshot dates in one pass (for a backfill), and ``merge_snapshot`` applies
one day to an existing history (for the daily load).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudmart.functions.columns import differs_null_safe, minus_one_second, open_end, ts_literal
from fraudmart.schemas import OPEN_END

DATE = "snapshot_date"


def _history_select(business_cols: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in business_cols] + [
        F.col("deleted_flg"), F.col("effective_from"), F.col("effective_to"), F.col("is_tombstone")
    ]


def history_from_snapshots(
    snapshot: DataFrame,
    dates: DataFrame,
    key: str,
    business_cols: Sequence[str],
    date_col: str = DATE,
) -> DataFrame:
    """Full history after loading every snapshot date in `dates`, in date order.

    `snapshot` has one row per (key, date) with the business columns; `dates`
    lists every load date, including dates whose snapshot is empty. Instead of
    a keys x dates grid, each key's presences are compared with the previous
    presence: a gap in the load dates means the key was absent in between.
    Windows are per key, and a key has at most one row per load date.
    """
    value_cols = [c for c in business_cols if c != key]
    d = dates.select(F.col(date_col).alias("d")).distinct()
    # Load dates are one per calendar day with a file; numbering them is a tiny job.
    w_dates = Window.orderBy("d")
    d = d.select("d", F.row_number().over(w_dates).alias("idx"), F.lead("d").over(w_dates).alias("next_d"))

    s = snapshot.select(key, *value_cols, F.col(date_col).alias("d")).join(d, "d")
    wk = Window.partitionBy(key).orderBy("idx")
    vals = F.struct(*[F.col(c) for c in value_cols])
    s = s.select(
        "*",
        F.lag("idx").over(wk).alias("prev_idx"),
        F.lag(vals).over(wk).alias("prev_v"),
        F.lead("idx").over(wk).alias("next_idx"),
    )
    prev_vals = [F.col("prev_v")[c] for c in value_cols]
    opens = (
        F.col("prev_idx").isNull()
        | (F.col("idx") - F.col("prev_idx") > 1)
        | differs_null_safe([F.col(c) for c in value_cols], prev_vals)
    )
    retires = F.col("next_d").isNotNull() & (
        F.col("next_idx").isNull() | (F.col("next_idx") > F.col("idx") + 1)
    )
    events = s.select(
        key, *value_cols,
        F.explode(
            F.array(
                F.when(opens, F.struct(F.col("d").alias("start"), F.lit(False).alias("tomb"))),
                F.when(retires, F.struct(F.col("next_d").alias("start"), F.lit(True).alias("tomb"))),
            )
        ).alias("e"),
    ).where(F.col("e").isNotNull())
    events = events.select(key, *value_cols, F.col("e.start").cast("timestamp_ntz").alias("effective_from"),
                           F.col("e.tomb").alias("is_tombstone"))
    return close_by_next(events, key, business_cols)


def close_by_next(events: DataFrame, key: str, business_cols: Sequence[str]) -> DataFrame:
    """The history of versions and tombstones of which only the start is known: each ends when the next of its key starts."""
    wk = Window.partitionBy(key).orderBy("effective_from")
    nxt = F.lead("effective_from").over(wk)
    h = events.withColumn("effective_to", F.coalesce(minus_one_second(nxt), open_end()))
    h = h.withColumn(
        "deleted_flg",
        F.when((F.col("effective_to") == open_end()) & ~F.col("is_tombstone"), F.lit("N")).otherwise(F.lit("Y")),
    )
    return h.select(*_history_select(business_cols))


def _built_on(history: DataFrame, snapshot: DataFrame, dates: DataFrame, key: str, business_cols: Sequence[str],
              last_load_date: dt.date, date_col: str) -> DataFrame:
    """The one-pass build of later snapshots, with the versions in force at the last load as its first snapshot."""
    value_cols = [c for c in business_cols if c != key]
    l0 = F.lit(last_load_date)
    carried = current_rows(history).select(key, *value_cols, l0.alias(date_col))
    new_snap = snapshot.select(key, *value_cols, date_col).where(F.col(date_col) > l0)
    new_dates = dates.select(date_col).where(F.col(date_col) > l0)
    all_dates = new_dates.unionByName(dates.sparkSession.range(1).select(l0.alias(date_col)))
    return history_from_snapshots(carried.unionByName(new_snap), all_dates, key, business_cols, date_col)


def opened_since(
    history: DataFrame,
    snapshot: DataFrame,
    dates: DataFrame,
    key: str,
    business_cols: Sequence[str],
    last_load_date: dt.date | None,
    date_col: str = DATE,
) -> DataFrame:
    """Only the versions and tombstones that snapshots after the history's last load open.

    They imply the rest: what a load closes ends the second before another row of its key starts.
    """
    if last_load_date is None:
        return history_from_snapshots(snapshot, dates, key, business_cols, date_col)
    built = _built_on(history, snapshot, dates, key, business_cols, last_load_date, date_col)
    return built.where(F.to_date("effective_from") > F.lit(last_load_date))


def extend_history(
    history: DataFrame,
    snapshot: DataFrame,
    dates: DataFrame,
    key: str,
    business_cols: Sequence[str],
    last_load_date: dt.date | None,
    date_col: str = DATE,
) -> DataFrame:
    """Apply several later snapshots to an existing history in one pass.

    Equal to merging each snapshot date of `dates` in turn. The history's open
    versions act as a snapshot at its last load; the one-pass build runs from
    there, and its first rows (the carried-over versions) hand their new end
    back to the stored open rows. A key whose open row is a tombstone and that
    comes back closes the tombstone the second before it returns.
    """
    if last_load_date is None:
        return history_from_snapshots(snapshot, dates, key, business_cols, date_col)
    built = _built_on(history, snapshot, dates, key, business_cols, last_load_date, date_col)
    start = ts_literal(dt.datetime(last_load_date.year, last_load_date.month, last_load_date.day))
    later = built.where(F.col("effective_from") > start)
    handed = built.where(F.col("effective_from") == start).select(
        key, F.col("effective_to").alias("__to"), F.col("deleted_flg").alias("__flg"))
    returns = later.groupBy(key).agg(F.min("effective_from").alias("__back"))

    closed = history.where(F.col("effective_to") != open_end())
    live = current_rows(history).join(handed, key, "left").select(
        *business_cols, F.coalesce("__flg", "deleted_flg").alias("deleted_flg"), "effective_from",
        F.coalesce("__to", "effective_to").alias("effective_to"), "is_tombstone",
    )
    tombs = open_rows(history).where(F.col("is_tombstone")).join(returns, key, "left").select(
        *business_cols, "deleted_flg", "effective_from",
        F.coalesce(minus_one_second("__back"), F.col("effective_to")).alias("effective_to"), "is_tombstone",
    )
    return (closed.select(*_history_select(business_cols)).unionByName(live).unionByName(tombs)
            .unionByName(later.select(*_history_select(business_cols))))


def open_rows(history: DataFrame) -> DataFrame:
    return history.where(F.col("effective_to") == open_end())


def current_rows(history: DataFrame) -> DataFrame:
    """Open, non-tombstone rows: the versions in force now."""
    return open_rows(history).where(~F.col("is_tombstone"))


def last_load(history: DataFrame) -> dt.datetime | None:
    """Latest load time recorded in a history (its greatest effective_from)."""
    row = history.agg(F.max("effective_from").alias("m")).collect()[0]
    return row["m"]


def merge_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    key: str,
    business_cols: Sequence[str],
    load_ts: dt.datetime,
    check_order: bool = True,
) -> DataFrame:
    """New history after loading one snapshot at `load_ts`.

    Closed rows pass through untouched; open rows and the snapshot meet in one
    full outer join on the key, and each joined pair emits its one or two output
    rows. Merging the same snapshot twice changes nothing. A snapshot older than
    the history's last load is refused: rebuild with ``history_from_snapshots``.
    """
    if check_order:
        latest = last_load(history)
        if latest is not None and latest > load_ts:
            raise ValueError(f"snapshot at {load_ts} is older than the history's last load {latest}")
    value_cols = [c for c in business_cols if c != key]
    L = ts_literal(load_ts)
    closed = history.where(F.col("effective_to") != open_end())
    o = open_rows(history).select(
        F.col(key).alias("__k"),
        F.struct(*[F.col(c) for c in business_cols], "deleted_flg", "effective_from", "effective_to",
                 "is_tombstone").alias("o"),
    )
    s = snapshot.select(F.col(key).alias("__k"), F.struct(*[F.col(c) for c in business_cols]).alias("s"))
    j = o.join(s, "__k", "full_outer")

    has_o, has_s = F.col("o").isNotNull(), F.col("s").isNotNull()
    o_tomb = F.coalesce(F.col("o.is_tombstone"), F.lit(False))
    differs = differs_null_safe([F.col(f"o.{c}") for c in value_cols], [F.col(f"s.{c}") for c in value_cols])
    open_new = has_s & (~has_o | o_tomb | differs)
    close_o = has_o & ((~o_tomb & (~has_s | differs)) | (o_tomb & has_s))
    add_tomb = has_o & ~o_tomb & ~has_s

    def row(src: str, frm: Column, to: Column, flag: str, tomb: Column) -> Column:
        return F.struct(*[F.col(f"{src}.{c}").alias(c) for c in business_cols],
                        F.lit(flag).alias("deleted_flg"), frm.alias("effective_from"),
                        to.alias("effective_to"), tomb.alias("is_tombstone"))

    keep_o = F.struct(*[F.col(f"o.{c}").alias(c) for c in business_cols], F.col("o.deleted_flg").alias("deleted_flg"),
                      F.col("o.effective_from").alias("effective_from"), F.col("o.effective_to").alias("effective_to"),
                      F.col("o.is_tombstone").alias("is_tombstone"))
    out = F.array(
        F.when(open_new, row("s", L, open_end(), "N", F.lit(False))),
        F.when(close_o, row("o", F.col("o.effective_from"), minus_one_second(L), "Y", F.col("o.is_tombstone"))),
        F.when(add_tomb, row("o", L, open_end(), "Y", F.lit(True))),
        F.when(has_o & ~close_o, keep_o),
    )
    merged = j.select(F.explode(out).alias("r")).where(F.col("r").isNotNull()).select("r.*")
    return closed.select(*_history_select(business_cols)).unionByName(merged)


def as_of(history: DataFrame, ts: dt.datetime, business_cols: Sequence[str],
          include_tombstones: bool = False) -> DataFrame:
    """Rows in force at `ts`; tombstones hidden unless asked for."""
    t = ts_literal(ts)
    rows = history.where((F.col("effective_from") <= t) & (t <= F.col("effective_to")))
    if not include_tombstones:
        rows = rows.where(~F.col("is_tombstone"))
    return rows.select(*business_cols)


def new_rows(history: DataFrame, snapshot: DataFrame, key: str, business_cols: Sequence[str]) -> DataFrame:
    """Snapshot rows whose key has no current version (new or returning keys)."""
    return snapshot.join(current_rows(history).select(key), key, "left_anti").select(*business_cols)


def changed_rows(history: DataFrame, snapshot: DataFrame, key: str, business_cols: Sequence[str]) -> DataFrame:
    """Snapshot rows that differ, null-safely, from the current version of their key."""
    value_cols = [c for c in business_cols if c != key]
    cur = current_rows(history).select(key, *[F.col(c).alias(f"__cur_{c}") for c in value_cols])
    j = snapshot.join(cur, key, "inner")
    cond = differs_null_safe([F.col(c) for c in value_cols], [F.col(f"__cur_{c}") for c in value_cols])
    return j.where(cond).select(*business_cols)


def deleted_keys(history: DataFrame, snapshot: DataFrame, key: str) -> DataFrame:
    """Keys with a current version that the snapshot no longer lists."""
    return current_rows(history).select(key).join(snapshot.select(key), key, "left_anti")


def insert_new(history: DataFrame, snapshot: DataFrame, key: str, business_cols: Sequence[str],
               load_ts: dt.datetime) -> DataFrame:
    """First versions opened at `load_ts` for new or returning keys."""
    return new_rows(history, snapshot, key, business_cols).select(
        *business_cols, F.lit("N").alias("deleted_flg"), ts_literal(load_ts).alias("effective_from"),
        open_end().alias("effective_to"), F.lit(False).alias("is_tombstone"),
    )


def apply_changes(history: DataFrame, snapshot: DataFrame, key: str, business_cols: Sequence[str],
                  load_ts: dt.datetime) -> DataFrame:
    """For each changed key: its former version closed with flag 'Y', and the new open version."""
    changed = changed_rows(history, snapshot, key, business_cols)
    former = current_rows(history).join(changed.select(key), key, "left_semi").select(
        *business_cols, F.lit("Y").alias("deleted_flg"), "effective_from",
        minus_one_second(ts_literal(load_ts)).alias("effective_to"), "is_tombstone",
    )
    opened = changed.select(
        *business_cols, F.lit("N").alias("deleted_flg"), ts_literal(load_ts).alias("effective_from"),
        open_end().alias("effective_to"), F.lit(False).alias("is_tombstone"),
    )
    return former.unionByName(opened)


def apply_deletes(history: DataFrame, snapshot: DataFrame, key: str, business_cols: Sequence[str],
                  load_ts: dt.datetime) -> DataFrame:
    """For each vanished key: its former version closed, and one open tombstone with its values."""
    gone = current_rows(history).join(deleted_keys(history, snapshot, key), key, "left_semi")
    former = gone.select(
        *business_cols, F.lit("Y").alias("deleted_flg"), "effective_from",
        minus_one_second(ts_literal(load_ts)).alias("effective_to"), F.lit(False).alias("is_tombstone"),
    )
    tomb = gone.select(
        *business_cols, F.lit("Y").alias("deleted_flg"), ts_literal(load_ts).alias("effective_from"),
        open_end().alias("effective_to"), F.lit(True).alias("is_tombstone"),
    )
    return former.unionByName(tomb)


def change_log(history: DataFrame, key: str, tracked: str, old_name: str, new_name: str) -> DataFrame:
    """One row per load and key the load touched: 'new', 'changed' or 'deleted'.

    Read from the history: a non-tombstone row starts a 'new' key when the key's
    previous row is missing or a tombstone, else a 'changed' one; a tombstone
    marks 'deleted'. `tracked` is reported from the key's row in force before
    the load (`old_name`) and the row opened by it (`new_name`); a tombstone is
    a row and carries the last values. Null where there is no such row.
    """
    wk = Window.partitionBy(key).orderBy("effective_from")
    h = history.select(
        key, "effective_from", "is_tombstone", F.col(tracked),
        F.lag("is_tombstone").over(wk).alias("prev_tomb"), F.lag(tracked).over(wk).alias("prev_val"),
    )
    change = (
        F.when(F.col("is_tombstone"), F.lit("deleted"))
        .when(F.col("prev_tomb").isNull() | F.col("prev_tomb"), F.lit("new"))
        .otherwise(F.lit("changed"))
    )
    return h.select(
        F.to_date("effective_from").alias("load_date"), key, change.alias("change_type"),
        F.col("prev_val").alias(old_name), F.col(tracked).alias(new_name),
    )


__all__ = [
    "OPEN_END", "history_from_snapshots", "merge_snapshot", "as_of", "new_rows", "changed_rows",
    "deleted_keys", "insert_new", "apply_changes", "apply_deletes", "change_log", "current_rows",
    "open_rows", "last_load", "extend_history", "opened_since", "close_by_next",
]
