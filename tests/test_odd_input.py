"""Feed text that is easy to misread, and days without a file. All lines are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from fraudmart.functions.columns import file_date, parse_amount
from fraudmart.operators.audits import approx_distinct_cards_per_city_day
from fraudmart.plans import jobs


def test_amount_followed_by_a_line_break_is_unreadable(spark):
    df = spark.createDataFrame([("123,5",), ("123\n",), ("1,5\n2",)], "t string")
    assert [r[0] and float(r[0]) for r in df.select(parse_amount("t")).collect()] == [123.5, None, None]


def test_amount_limit_holds_after_rounding(spark):
    df = spark.createDataFrame([("99999,9994",), ("99999,9995",), ("0" * 50 + "1,0005",), ("9" * 60,)], "t string")
    assert [r[0] and float(r[0]) for r in df.select(parse_amount("t")).collect()] == [99999.999, None, 1.001, None]


def test_file_dates_are_eight_digits_of_a_real_day(spark):
    names = ["x_29022024.txt", "x_29022023.txt", "x_1 022024.txt", "01022024.txt", "x_01022024.a_b", "2024-02-01", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    assert [r[0] for r in df.select(file_date("name")).collect()] == [dt.date(2024, 2, 29)] + [None] * 6


def test_day_without_a_terminals_file_retires_nothing(spark):
    day = dt.date(2024, 2, 21)
    assert jobs.scd2_deleted_keys(spark, data_dir("sf0.001"), day).isEmpty()
    assert jobs.scd2_apply_deletes(spark, data_dir("sf0.001"), day).isEmpty()


def test_distinct_cards_lie_within_five_percent(spark):
    located = spark.range(60_000).select(
        F.timestamp_seconds("id").alias("trans_date"), F.concat(F.lit("city"), F.col("id") % 300).alias("terminal_city"),
        (F.col("id") % ((F.col("id") % 300) * 7 + 5)).cast("string").alias("card_num"))
    exact = located.groupBy(F.to_date("trans_date").alias("day"), "terminal_city").agg(F.countDistinct("card_num").alias("n"))
    both = approx_distinct_cards_per_city_day(located).join(exact, ["day", "terminal_city"])
    assert both.where(F.abs(F.col("cards") - F.col("n")) > 0.05 * F.col("n")).isEmpty()
