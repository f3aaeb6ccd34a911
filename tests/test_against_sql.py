"""Every job with reference SQL returns the same rows as the SQL, on the small and the odd tables."""

import pytest

from compare import diff, duck, rows_of_spark, rows_of_sql
from conftest import data_dir
from fraudmart.plans import jobs, jobs_sql

NAMES = sorted(n[:-4].lower() for n in dir(jobs_sql) if n.endswith("_SQL") and not n.startswith("LABEL"))
ODD_NAMES = ["staged_transactions", "transaction_quarantine", "enrich_transactions", "terminal_lookup",
             "passport_fraud", "city_hop", "amount_probing", "amount_probing_long_span",
             "terminal_history_backfill", "blacklist_history_backfill", "backfill_fraud_report"]


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, name):
    folder = data_dir("sf0.001")
    got = rows_of_spark(getattr(jobs, name)(spark, folder))
    want = rows_of_sql(duck(folder), getattr(jobs_sql, name.upper() + "_SQL"))
    assert not diff(got, want), diff(got, want)


@pytest.mark.parametrize("name", ODD_NAMES)
def test_odd_tables(spark, name):
    folder = data_dir("odd")
    got = rows_of_spark(getattr(jobs, name)(spark, folder))
    want = rows_of_sql(duck(folder), getattr(jobs_sql, name.upper() + "_SQL"))
    assert not diff(got, want), diff(got, want)
    assert sum(got.values()) > 0
