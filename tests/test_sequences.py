"""The bucketed ordered scan equals plain per-key windows, whatever the bucket size."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fraudmart.functions.sequences import ordered_scan, recent_scan, with_previous_row


def _rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 2, 1)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 12)}"
        # minute resolution with repeats, so equal times occur and trans_id breaks ties
        t = base + dt.timedelta(minutes=rnd.randint(0, 600))
        rows.append((key, t, f"id{i:04d}", rnd.choice([None, 1, 2, 3, 4, 5]), rnd.random() < 0.3))
    return rows


@pytest.mark.parametrize("seed,minutes", [(1, 1), (2, 7), (3, 60), (4, 100000)])
def test_scan_matches_plain_windows(spark, seed, minutes):
    df = spark.createDataFrame(_rows(seed), "k string, t timestamp_ntz, id string, v int, m boolean")
    bucket = F.floor(F.unix_micros(F.col("t").cast("timestamp")) / F.lit(minutes * 60_000_000)).cast("long")
    got = ordered_scan(df, ["k"], ["t", "id"], bucket, lag_cols=["id", "v"], lags=3, mark=F.col("m"),
                       carry_cols=["id"], position="pos", dense_rank_of="t", dense_rank="dr")
    got = {r["id"]: (r["prev_1"] and r["prev_1"]["id"], r["prev_2"] and r["prev_2"]["id"],
                     r["prev_3"] and r["prev_3"]["id"], r["carried"] and r["carried"]["id"], r["pos"], r["dr"])
           for r in got.collect()}

    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select(
        "id", F.lag("id", 1).over(w).alias("a"), F.lag("id", 2).over(w).alias("b"), F.lag("id", 3).over(w).alias("c"),
        F.last(F.when(F.col("m"), F.col("id")), ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, 0)).alias("d"),
        F.row_number().over(w).alias("e"),
        F.dense_rank().over(Window.partitionBy("k").orderBy("t")).alias("f"),
    )
    want = {r["id"]: (r["a"], r["b"], r["c"], r["d"], r["e"], r["f"]) for r in want.collect()}
    assert got == want


@pytest.mark.parametrize("seed,minutes", [(5, 1), (6, 7), (7, 20), (8, 100000)])
def test_recent_scan_finds_rows_within_its_look_back(spark, seed, minutes):
    df = spark.createDataFrame(_rows(seed), "k string, t timestamp_ntz, id string, v int, m boolean")
    back, w = dt.timedelta(minutes=20), Window.partitionBy("k").orderBy("t", "id")
    got = recent_scan(df, ["k"], "t", ["t", "id"], back, ["id", "t"], 3, dt.timedelta(minutes=minutes))
    want = df.select("*", *[F.lag(F.struct("id", "t"), n).over(w).alias(f"prev_{n}") for n in (1, 2, 3)])

    def recent(rows):
        return {r["id"]: [p["id"] if p and p["t"] >= r["t"] - back else None for p in (r["prev_1"], r["prev_2"], r["prev_3"])] for r in rows.collect()}

    assert got.count() == 400 and recent(got) == recent(want)


@pytest.mark.parametrize("seed,minutes", [(9, 1), (10, 7), (11, 60), (12, 100000)])
def test_previous_row_is_found_across_buckets(spark, seed, minutes):
    df = spark.createDataFrame(_rows(seed), "k string, t timestamp_ntz, id string, v int, m boolean")
    bucket = F.floor(F.unix_micros(F.col("t").cast("timestamp")) / F.lit(minutes * 60_000_000))
    got = with_previous_row(df, ["k"], ["t", "id"], bucket, ["id", "v"])
    want = df.withColumn("previous", F.lag(F.struct("id", "v")).over(Window.partitionBy("k").orderBy("t", "id")))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
