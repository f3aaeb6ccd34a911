"""The stored counted transactions equal those picked from all files at once, in whatever order files come."""

import datetime as dt
import random

from pyspark.sql import functions as F

from builders import TX_SCHEMA, tx
from compare import rows_of_spark
from fraudmart.functions.columns import file_date
from fraudmart.operators import staging
from fraudmart.plans import daily
from fraudmart.plans.warehouse import Warehouse


def invented_lines(seed, ids=12, count=80):
    """Few ids on many lines: corrected, re-sent, late, dated ahead of their file, and invalid ones."""
    rnd = random.Random(seed)
    lines = []
    for _ in range(count):
        day, ahead = rnd.randint(1, 6), rnd.choice([-1, 0, 0, 1, 2])
        lines.append(tx(f"{rnd.randrange(ids):03}", f"2024-02-{max(1, day + ahead):02} 1{rnd.randint(0, 9)}:00:00", rnd.choice(["1,00", "2,00", None, "junk"]),
                        "C1", rnd.choice(["SUCCESS", "REJECT"]), feed_file=f"transactions_{day:02}022024.txt"))
    return lines


def counted(wh):
    rows = wh.read_days(daily.COUNTED, daily.COUNTED_SCHEMA)
    assert rows.where(F.col("trans_day") != F.to_date("trans_date")).isEmpty()
    return rows_of_spark(rows.drop("trans_day"))


def test_files_in_any_order(spark, tmp_path):
    for seed in (1, 2):
        lines = spark.createDataFrame(invented_lines(seed), TX_SCHEMA)
        wh, order = Warehouse(spark, str(tmp_path / f"wh{seed}")), list(range(1, 7))
        random.Random(seed).shuffle(order)
        for group in ([order[0]], order[1:3], [order[3]], order[4:], [order[2]]):  # the last one once more
            days = [dt.date(2024, 2, d) for d in group]
            daily.store_lines(wh, lines.where(file_date("feed_file").isin(days)), days)
        assert counted(wh) == rows_of_spark(staging.staged_transactions(lines))


def test_a_replaced_file_gives_way_to_the_lines_it_had_beaten(spark, tmp_path):
    first = [tx("1", "2024-02-03 10:00:00", "1,00", "C1", feed_file="transactions_01022024.txt"),
             tx("2", "2024-02-01 10:00:00", "5,00", "C1")]
    second = [tx("1", "2024-02-02 10:00:00", "2,00", "C1"), tx("3", "2024-02-02 11:00:00", "3,00", "C1")]
    wh, days = Warehouse(spark, str(tmp_path / "wh")), [dt.date(2024, 2, 1), dt.date(2024, 2, 2)]
    for lines, day in ((first, days[0]), (second, days[1])):
        changed = daily.store_lines(wh, spark.createDataFrame(lines, TX_SCHEMA), [day])
    assert changed == {dt.date(2024, 2, 2), dt.date(2024, 2, 3)}  # the second file took transaction 1 from the 3rd
    left = spark.createDataFrame(second[1:], TX_SCHEMA)
    daily.store_lines(wh, left, [days[1]])
    assert counted(wh) == rows_of_spark(staging.staged_transactions(spark.createDataFrame(first + second[1:], TX_SCHEMA)))


def test_facts_mark_the_lines_that_count(spark):
    lines = spark.createDataFrame(invented_lines(3), TX_SCHEMA)
    facts = daily.fact_rows(lines)
    marked = facts.where("counts").withColumnRenamed("batch_date", "business_date")
    assert rows_of_spark(marked.select(daily.COUNTED_SCHEMA.names[:-1])) == rows_of_spark(staging.staged_transactions(lines))
    once = staging.valid_lines(lines.dropDuplicates())
    assert rows_of_spark(facts.select("trans_id", "amt", "batch_date")) == rows_of_spark(once.select("trans_id", "amt", "business_date"))


def test_lines_are_held_only_after_their_shuffle(spark, capsys):
    """However many lines a task reads from the files, it passes them on one by one."""
    daily.fact_rows(spark.createDataFrame(invented_lines(3), TX_SCHEMA)).explain()
    steps = capsys.readouterr().out.splitlines()
    shuffles = [n for n, step in enumerate(steps) if "Exchange" in step]
    assert len(shuffles) == 1
    assert not [step for step in steps[shuffles[0]:] if "Aggregate" in step or "Sort" in step]
