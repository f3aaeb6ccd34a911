"""Type-2 history: worked cases, daily merges equal the one-pass build, reruns change nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import feeds
from compare import rows_of_spark
from fraudmart.operators import scd2, staging
from fraudmart.plans.daily import TERMINAL_HISTORY_SCHEMA
from fraudmart.schemas import TERMINAL_FIELDS

DAYS = [dt.date(2024, 2, 1), dt.date(2024, 2, 2), dt.date(2024, 2, 3)]


def _snapshots(spark, states):
    """states: one entry per day, a city or None for absent (a 'null' string means a null city)."""
    rows = []
    for day, city in zip(DAYS, states):
        f = f"terminals_{day.strftime('%d%m%Y')}.xlsx"
        rows.append(("T0", "POS", "Filler", "addr", f))  # keeps every day's file present
        if city is not None:
            rows.append(("T1", "POS", None if city == "null" else city, "addr", f))
    return feeds(spark, terminals=rows).terminals


def _history(spark, states):
    t = _snapshots(spark, states)
    h = scd2.history_from_snapshots(staging.terminal_snapshot(t), staging.load_dates(t, "snapshot_file"),
                                    "terminal_id", TERMINAL_FIELDS)
    return h.where(F.col("terminal_id") == "T1")


def _summary(h):
    rows = [(r["terminal_city"], str(r["effective_from"].date()), r["effective_to"].year == 2999,
             r["is_tombstone"], r["deleted_flg"]) for r in h.collect()]
    return sorted(rows, key=lambda r: (r[0] or "", r[1]))


CASES = {
    ("x", "x", "x"): [("x", "2024-02-01", True, False, "N")],
    (None, "x", "x"): [("x", "2024-02-02", True, False, "N")],
    ("x", "y", "y"): [("x", "2024-02-01", False, False, "Y"), ("y", "2024-02-02", True, False, "N")],
    ("x", None, None): [("x", "2024-02-01", False, False, "Y"), ("x", "2024-02-02", True, True, "Y")],
    ("x", "y", None): [("x", "2024-02-01", False, False, "Y"), ("y", "2024-02-02", False, False, "Y"),
                       ("y", "2024-02-03", True, True, "Y")],
    ("x", None, "x"): [("x", "2024-02-01", False, False, "Y"), ("x", "2024-02-02", False, True, "Y"),
                       ("x", "2024-02-03", True, False, "N")],
    ("null", "x", "x"): [(None, "2024-02-01", False, False, "Y"), ("x", "2024-02-02", True, False, "N")],
}


@pytest.mark.parametrize("states", list(CASES))
def test_history_cases(spark, states):
    assert _summary(_history(spark, states)) == sorted(CASES[states], key=lambda r: (r[0] or "", r[1]))


@pytest.mark.parametrize("states", list(CASES))
def test_daily_merges_equal_backfill(spark, states):
    t = _snapshots(spark, states)
    snap = staging.terminal_snapshot(t)
    h = spark.createDataFrame([], TERMINAL_HISTORY_SCHEMA)
    for day in DAYS:
        s = snap.where(F.col("snapshot_date") == F.lit(day)).select(*TERMINAL_FIELDS)
        h = scd2.merge_snapshot(h, s, "terminal_id", TERMINAL_FIELDS, dt.datetime(day.year, day.month, day.day))
        h = spark.createDataFrame(h.collect(), TERMINAL_HISTORY_SCHEMA)  # cut the lineage between loads
    back = scd2.history_from_snapshots(snap, staging.load_dates(t, "snapshot_file"), "terminal_id", TERMINAL_FIELDS)
    assert rows_of_spark(h) == rows_of_spark(back)
    # merging the last day again changes nothing
    last = DAYS[-1]
    again = scd2.merge_snapshot(h, snap.where(F.col("snapshot_date") == F.lit(last)).select(*TERMINAL_FIELDS),
                                "terminal_id", TERMINAL_FIELDS, dt.datetime(last.year, last.month, last.day))
    assert rows_of_spark(again) == rows_of_spark(h)


def test_older_snapshot_is_refused(spark):
    t = _snapshots(spark, ("x", "y", "y"))
    snap = staging.terminal_snapshot(t)
    h = scd2.history_from_snapshots(snap, staging.load_dates(t, "snapshot_file"), "terminal_id", TERMINAL_FIELDS)
    with pytest.raises(ValueError):
        scd2.merge_snapshot(h, snap.select(*TERMINAL_FIELDS), "terminal_id", TERMINAL_FIELDS, dt.datetime(2024, 1, 31))


def test_as_of_hides_tombstones(spark):
    h = _history(spark, ("x", None, None))
    assert scd2.as_of(h, dt.datetime(2024, 2, 1, 12), TERMINAL_FIELDS).count() == 1
    assert scd2.as_of(h, dt.datetime(2024, 2, 2, 12), TERMINAL_FIELDS).count() == 0
    assert scd2.as_of(h, dt.datetime(2024, 2, 2, 12), TERMINAL_FIELDS, include_tombstones=True).count() == 1


def test_changed_rows_compare_null_safely(spark):
    t = _snapshots(spark, ("null", "null", "x"))
    snap = staging.terminal_snapshot(t)
    dates = staging.load_dates(t, "snapshot_file").where(F.col("snapshot_date") < F.lit(DAYS[2]))
    h = scd2.history_from_snapshots(snap.where(F.col("snapshot_date") < F.lit(DAYS[2])), dates, "terminal_id",
                                    TERMINAL_FIELDS)
    today = snap.where(F.col("snapshot_date") == F.lit(DAYS[2])).select(*TERMINAL_FIELDS)
    assert [r["terminal_city"] for r in scd2.changed_rows(h, today, "terminal_id", TERMINAL_FIELDS).collect()] == ["x"]
    assert scd2.new_rows(h, today, "terminal_id", TERMINAL_FIELDS).count() == 0


def test_extend_history_equals_one_pass_build(spark):
    from conftest import data_dir
    from fraudmart.sources.tables import FeedTables

    t = FeedTables.read(spark, data_dir("sf0.001")).terminals
    snap = staging.terminal_snapshot(t)
    dates = staging.load_dates(t, "snapshot_file")
    full = scd2.history_from_snapshots(snap, dates, "terminal_id", TERMINAL_FIELDS)
    for cut in (dt.date(2024, 2, 10), dt.date(2024, 3, 14), dt.date(2024, 4, 29)):
        before = scd2.history_from_snapshots(snap.where(F.col("snapshot_date") <= F.lit(cut)),
                                             dates.where(F.col("snapshot_date") <= F.lit(cut)),
                                             "terminal_id", TERMINAL_FIELDS)
        last = dates.where(F.col("snapshot_date") <= F.lit(cut)).agg(F.max("snapshot_date")).collect()[0][0]
        ext = scd2.extend_history(before, snap, dates, "terminal_id", TERMINAL_FIELDS, last)
        assert rows_of_spark(ext) == rows_of_spark(full)


def test_a_replaced_snapshot_leaves_no_trace_of_the_wrong_one(spark, tmp_path):
    """Made-up terminals that come, move, leave and return only in the wrong file, or in the next one too."""
    from fraudmart.plans import daily
    from fraudmart.plans.warehouse import Warehouse

    dates = [dt.date(2024, 2, n) for n in (1, 2, 5, 6)]
    good = {1: {"A": "x", "B": "x", "C": "x"}, 2: {"A": "x", "B": "y", "C": "x"}, 5: {"A": "x", "B": "y", "E": "x"}, 6: {"A": "z", "B": "y", "D": "x"}}
    wrong = good | {5: {"A": "z", "C": "w", "D": "x", "F": "x"}}

    def snapshots(files):
        return spark.createDataFrame([(k, "POS", city, None, dt.date(2024, 2, n)) for n, rows in files.items() for k, city in rows.items()],
                                     "terminal_id string, terminal_type string, terminal_city string, terminal_address string, snapshot_date date")

    def history(files):
        return scd2.history_from_snapshots(snapshots(files), spark.createDataFrame([(d,) for d in dates], "snapshot_date date"), "terminal_id", TERMINAL_FIELDS)

    wh = Warehouse(spark, str(tmp_path / "wh"))
    daily.store_opened(wh, "terminals", history(wrong), dates)
    for _ in range(2):  # the second time changes nothing
        daily.replace_snapshot(wh, "terminals", snapshots({n: good[n] for n in (5, 6)}), dates[2], dates)
        assert rows_of_spark(daily.read_history(wh, "terminals")) == rows_of_spark(history(good))


def test_a_load_stores_only_what_it_opens(spark, tmp_path):
    """Made-up terminals: of three, one moves, one leaves and one stays; then a day without changes, then a late correction."""
    from fraudmart.plans import daily
    from fraudmart.plans.warehouse import Warehouse

    def snapshot(rows, *days):
        return spark.createDataFrame([(k, "POS", city, None, d) for d in days for k, city in rows.items()],
                                     "terminal_id string, terminal_type string, terminal_city string, terminal_address string, snapshot_date date")

    wh, days = Warehouse(spark, str(tmp_path / "wh")), [dt.date(2024, 2, n) for n in (1, 2, 3)]
    daily.merge_into_history(wh, "terminals", snapshot({"A": "x", "B": "x", "C": "x"}, days[0]), days[0])
    daily.extend_stored_history(wh, "terminals", snapshot({"A": "x", "B": "y"}, *days[1:]), days[1:])
    stored = spark.read.option("basePath", wh.path(daily.HISTORY["terminals"])).parquet(wh.path(daily.HISTORY["terminals"], "run=*"))
    assert sorted((r.load_date.day, r.terminal_id, r.is_tombstone) for r in stored.collect()) == [
        (1, "A", False), (1, "B", False), (1, "C", False), (2, "B", False), (2, "C", True)]
    assert wh.loaded_days(daily.HISTORY["terminals"]) == days  # also the one that changed nothing
    with pytest.raises(ValueError):
        daily.merge_into_history(wh, "terminals", snapshot({}, days[1]), days[1])
    wh.forget_days(daily.HISTORY["terminals"], days[2])  # a group loaded together can be taken back in part
    assert {(r.terminal_id, r.terminal_city) for r in scd2.current_rows(daily.read_history(wh, "terminals")).collect()} == {("A", "x"), ("B", "y")}
