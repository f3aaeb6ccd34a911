"""The file-driven report: days whose files land late are loaded after all."""

import datetime as dt

from compare import rows_of_spark
from conftest import data_dir
from fraudmart.plans import daily
from fraudmart.plans.warehouse import Warehouse
from fraudmart.sources.tables import BankTables
from fraudmart.streaming.report_stream import DailyReportStream

HEADER = "id;date;amount;card;type;result;terminal"


def land(folder, day, *lines):
    """Invented transactions of one day in February."""
    (folder / f"transactions_{day:02}022024.txt").write_text("\n".join([HEADER, *lines]) + "\n", encoding="utf-8")


def probing(day, card):
    """Three falling rejects and a success within twenty minutes: an invented case of amount probing."""
    return [f"{day:02}{i:010};2024-02-{day:02} 10:0{i}:00;{900 - i * 100},00;{card};PAYMENT;{result};P1"
            for i, result in enumerate(["REJECT", "REJECT", "REJECT", "SUCCESS"])]


def test_a_late_file_is_loaded_and_reported(spark, tmp_path):
    bank = BankTables.read(spark, data_dir("sf0.001"))
    card = bank.cards.first()["card_num"].strip()

    def run(name, *landings):
        landing = tmp_path / name
        landing.mkdir()
        wh = Warehouse(spark, str(tmp_path / f"{name}-warehouse"))
        stream = DailyReportStream(spark, str(landing), wh, bank, str(tmp_path / f"{name}-checkpoint"), feeds=("transactions",))
        for days in landings:
            for day in days:
                land(landing, day, *probing(day, card))
            stream.start().awaitTermination()
        return wh

    late, ordered = run("late", [2], [1]), run("ordered", [1, 2])
    facts = rows_of_spark(late.read_days(daily.FACTS, daily.FACT_SCHEMA))
    assert len(facts) == 8
    assert facts == rows_of_spark(ordered.read_days(daily.FACTS, daily.FACT_SCHEMA))
    hits = late.read_days(daily.HITS, daily.HIT_SCHEMA)
    assert {r["report_day"] for r in hits.collect()} == {dt.date(2024, 2, 1), dt.date(2024, 2, 2)}
    wm, _ = late.read_version(daily.WATERMARKS, at_or_before=dt.date(2024, 2, 2))
    assert dt.datetime(2024, 2, 2) in {r["max_update_dt"] for r in wm.collect()}
