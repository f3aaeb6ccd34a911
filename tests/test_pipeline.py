"""Daily runs leave the same state as the one-pass backfill, and reruns change nothing."""

import datetime as dt
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from builders import feeds as made_up_feeds
from compare import rows_of_spark
from conftest import data_dir
from fraudmart.plans import daily
from fraudmart.plans.inputs import FraudInputs
from fraudmart.plans.warehouse import Warehouse
from fraudmart.sources.tables import FeedTables

START = dt.date(2024, 3, 10)
DAYS = [dt.date(2024, 3, 11), dt.date(2024, 3, 12), dt.date(2024, 3, 13)]


@pytest.fixture(scope="module")
def state(spark):
    feeds = FeedTables.read(spark, data_dir("sf0.001"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="fraudmart-wh-"))
    daily.backfill(wh, feeds, START)
    batches = {b.business_date: b for b in daily.day_batches(feeds.files)}
    daily.run_day(wh, feeds, batches[DAYS[0]])
    daily.run_days(wh, feeds, [batches[d] for d in DAYS[1:]])
    return feeds, wh, batches


def test_report_equals_backfill(spark, state):
    feeds, wh, _ = state
    want = FraudInputs(feeds).report().where(F.to_date("event_dt").isin(DAYS))
    assert rows_of_spark(daily.read_report(wh, DAYS)) == rows_of_spark(want)


def test_histories_equal_backfill(spark, state):
    feeds, wh, _ = state
    inputs = FraudInputs(daily.feeds_until(feeds, DAYS[-1]))
    term = daily.read_history(wh, "terminals", DAYS[-1])
    assert rows_of_spark(term) == rows_of_spark(inputs.terminal_history)
    bl = daily.read_history(wh, "passport_blacklist", DAYS[-1])
    assert rows_of_spark(bl) == rows_of_spark(inputs.blacklist_history)


def test_rerun_changes_nothing(spark, state):
    feeds, wh, batches = state
    before_facts = rows_of_spark(wh.read_days(daily.FACTS, daily.FACT_SCHEMA))
    before_report = rows_of_spark(daily.read_report(wh))
    wm_before, _ = wh.read_version(daily.WATERMARKS, at_or_before=DAYS[-1])
    wm_before = rows_of_spark(wm_before)
    # a run stopped after it emptied the day, then a full rerun
    with pytest.raises(InterruptedError), wh.load():
        daily.stage_transactions(wh, FeedTables(feeds.transactions.limit(0), feeds.terminals, feeds.blacklist, feeds.bank, feeds.files),
                                 batches[DAYS[-1]])
        assert wh.read_days(daily.FACTS, daily.FACT_SCHEMA).where(F.col("batch_date") == DAYS[-1]).isEmpty()
        raise InterruptedError
    assert rows_of_spark(wh.read_days(daily.FACTS, daily.FACT_SCHEMA)) == before_facts
    daily.run_day(wh, feeds, batches[DAYS[-1]])
    assert rows_of_spark(wh.read_days(daily.FACTS, daily.FACT_SCHEMA)) == before_facts
    assert rows_of_spark(daily.read_report(wh)) == before_report
    wm_after, _ = wh.read_version(daily.WATERMARKS, at_or_before=DAYS[-1])
    assert rows_of_spark(wm_after) == wm_before


def test_watermarks_never_move_back(spark, state):
    _, wh, _ = state
    wm, _ = wh.read_version(daily.WATERMARKS, at_or_before=DAYS[-1])
    got = {r["table_name"]: r["max_update_dt"] for r in wm.collect()}
    assert set(got) == {"transactions", "terminals", "passport_blacklist"}
    assert all(v <= dt.datetime(2024, 3, 13) for v in got.values())
    assert got["transactions"] == dt.datetime(2024, 3, 13)


def test_older_snapshot_refused(spark, state):
    feeds, wh, batches = state
    with pytest.raises(ValueError):
        daily.merge_histories(wh, feeds, batches[START])


def test_an_empty_blacklist_file_retires_every_passport(spark):
    """On 1 March the list restarts with a file without rows; daily loads and the backfill agree on it."""
    feeds, day = FeedTables.read(spark, data_dir("odd")), dt.date(2024, 3, 1)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="fraudmart-bl-"))
    daily.backfill(wh, feeds, day - dt.timedelta(days=1), with_report=False)
    batch = next(b for b in daily.day_batches(feeds.files) if b.business_date == day)
    daily.merge_histories(wh, feeds, batch)
    merged = daily.read_history(wh, "passport_blacklist", day)
    assert rows_of_spark(merged) == rows_of_spark(FraudInputs(daily.feeds_until(feeds, day)).blacklist_history)
    still_open = merged.where(F.year("effective_to") == 2999)
    assert still_open.count() > 0 and still_open.where("not is_tombstone").isEmpty()


def test_snapshot_files_are_read_once(spark, tmp_path):
    day, read = dt.date(2024, 3, 11), spark.sparkContext.accumulator(0)
    feeds = made_up_feeds(spark, terminals=[(f"T{n}", "ATM", "City", "Street", "terminals_11032024.xlsx") for n in range(5)])

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    feeds = replace(feeds, terminals=feeds.terminals.mapInArrow(counted, feeds.terminals.schema))
    wh = Warehouse(spark, str(tmp_path))
    daily.run_day(wh, feeds, daily.DayBatch(day, terminals_file="terminals_11032024.xlsx"))
    assert daily.read_history(wh, "terminals").count() == 5
    assert read.value == 5
