"""Properties: results do not depend on partitioning or row order; history invariants hold for any snapshots."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import feeds
from compare import rows_of_spark
from conftest import data_dir
from fraudmart.operators import scd2, staging
from fraudmart.plans.inputs import FraudInputs
from fraudmart.schemas import TERMINAL_FIELDS
from fraudmart.sources.tables import FeedTables


def test_report_does_not_depend_on_partitioning_or_order(spark):
    folder = data_dir("sf0.001")
    base = rows_of_spark(FraudInputs.read(spark, folder).report())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of_spark(FraudInputs.read(spark, folder).report())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        tables = FeedTables.read(spark, folder)
        tables.transactions = tables.transactions.orderBy(F.rand(7)).repartition(5)
        tables.terminals = tables.terminals.orderBy(F.rand(8))
        shuffled = rows_of_spark(FraudInputs(tables).report())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert base == one == shuffled


DAYS = [dt.date(2024, 2, 1) + dt.timedelta(days=i) for i in range(5)]
CITY = st.sampled_from([None, "A", "B", "null"])  # None: absent that day; "null": listed with a null city


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(CITY, min_size=len(DAYS), max_size=len(DAYS)), min_size=1, max_size=4))
def test_history_invariants(spark, states):
    rows = []
    for day in DAYS:
        f = f"terminals_{day.strftime('%d%m%Y')}.xlsx"
        rows.append(("T0", "POS", "Filler", "addr", f))  # keeps every day's file present
        for k, per_day in enumerate(states, start=1):
            city = per_day[DAYS.index(day)]
            if city is not None:
                rows.append((f"T{k}", "POS", None if city == "null" else city, "addr", f))
    t = feeds(spark, terminals=rows).terminals
    snap = staging.terminal_snapshot(t)
    h = scd2.history_from_snapshots(snap, staging.load_dates(t, "snapshot_file"), "terminal_id", TERMINAL_FIELDS)
    got = h.collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r["terminal_id"], []).append(r)
    for key, versions in by_key.items():
        versions.sort(key=lambda r: r["effective_from"])
        assert sum(r["effective_to"].year == 2999 for r in versions) == 1
        for a, b in zip(versions, versions[1:]):
            assert a["effective_to"] == b["effective_from"] - dt.timedelta(seconds=1)
            assert not (a["is_tombstone"] and b["is_tombstone"])
    # the rows in force at each load equal that day's snapshot
    for day in DAYS:
        at = dt.datetime(day.year, day.month, day.day)
        live = {(r["terminal_id"], r["terminal_city"]) for r in got
                if r["effective_from"] <= at <= r["effective_to"] and not r["is_tombstone"]}
        want = {(r[0], r[2]) for r in rows if r[4] == f"terminals_{day.strftime('%d%m%Y')}.xlsx"}
        assert live == want
