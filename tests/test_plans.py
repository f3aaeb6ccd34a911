"""Plan checks: filters reach the files, and the report runs without Python workers."""

import contextlib
import datetime as dt
import io
import re
import tempfile

from compare import rows_of_spark
from conftest import data_dir
from fraudmart.operators import activity
from fraudmart.plans import daily, jobs
from fraudmart.plans.inputs import FraudInputs
from fraudmart.plans.warehouse import Warehouse
from fraudmart.sources.tables import FeedTables


def _plan(df) -> str:
    """The formatted plan, as `explain("formatted")` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_daily_report_reads_its_day_and_the_evening_before(spark):
    feeds = FeedTables.read(spark, data_dir("sf0.001"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="fraudmart-plan-"))
    daily.backfill(wh, feeds, dt.date(2024, 3, 15), with_report=False)
    hits = daily.report_hits_for_days(wh, feeds.bank, [dt.date(2024, 3, 15)])
    plan = _plan(hits)
    assert "facts/transactions" not in plan
    scans = [block for block in plan.split("\n\n") if "counted/transactions" in block and "Scan parquet" in block]
    assert scans
    for block in scans:
        filters = next(line for line in block.splitlines() if line.startswith("PartitionFilters"))
        assert "trans_day" in filters and "2024-03-15" in filters and "2024-03-13" not in filters and "2024-03-16" not in filters
    assert rows_of_spark(hits) == rows_of_spark(FraudInputs(feeds).rule_hits_on([dt.date(2024, 3, 15)]))


def test_report_plan_stays_in_the_jvm(spark):
    plan = _plan(FraudInputs.read(spark, data_dir("sf0.001")).report())
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_report_columns_are_pruned_at_the_scan(spark):
    plan = _plan(FraudInputs.read(spark, data_dir("sf0.001")).invalid_contract())
    accounts = [block for block in plan.split("\n\n") if "accounts.parquet" in block and "Scan parquet" in block]
    assert accounts and all("ReadSchema: struct<account:string,client:string,valid_to:date>" in block
                            for block in accounts)


def _shuffles(df) -> int:
    return _plan(df).count(") Exchange\n")


def test_lines_are_sorted_only_after_their_shuffle(spark):
    tree = _plan(FraudInputs.read(spark, data_dir("sf0.001")).staged).split("\n\n")[0]
    assert "Exchange" in tree and "Sort" not in tree.split("Exchange", 1)[1]


def test_holders_of_city_changes_need_no_second_reading_of_transactions(spark):
    folder = data_dir("sf0.001")
    before, after = (_plan(job(spark, folder)).count("card_transactions.parquet") for job in (jobs.hop_sequence, jobs.hop_join_back))
    assert after == before


def _inputs_of(df, node: str) -> list[str]:
    """The columns that each node of this kind takes in, as `[number]: [names]`, from the top of the plan."""
    return re.findall(rf"^\(\d+\) {node}\nInput +(.*)$", _plan(df), re.M)


def test_sorting_lines_holds_no_file_names(spark):
    sorts = _inputs_of(FraudInputs.read(spark, data_dir("sf0.001")).staged, "Sort")
    assert sorts and not any("feed_file" in columns for columns in sorts)


def test_activity_joins_nothing_but_the_totals(spark):
    features = activity.card_activity_features(FraudInputs.read(spark, data_dir("sf0.001")).staged)
    assert _plan(features).split("\n\n")[0].count("Join") == 1
