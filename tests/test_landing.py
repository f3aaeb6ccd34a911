"""A folder of raw files is loaded, reported and archived in one call, whatever stops it and whatever comes late."""

import datetime as dt

import pytest

from conftest import data_dir
from fraudmart.plans import daily
from fraudmart.plans.landing import LandingFolder
from fraudmart.plans.warehouse import Warehouse
from fraudmart.sources.tables import BankTables
from workbooks import make_workbook

HEADER = "id;date;amount;card;type;result;terminal"
FIRST, SECOND, THIRD = (dt.datetime(2024, 2, d, 7, 30) for d in (10, 11, 12))


@pytest.fixture(scope="module")
def bank(spark):
    return BankTables.read(spark, data_dir("sf0.001"))


@pytest.fixture
def place(spark, bank, tmp_path):
    """A landing folder with helpers that land invented files."""
    (tmp_path / "landing").mkdir()
    card = bank.cards.orderBy("card_num").first()["card_num"].strip()
    folder = LandingFolder(spark, str(tmp_path / "landing"), str(tmp_path / "archive" / "files"), Warehouse(spark, str(tmp_path / "wh")), bank)

    def transactions(day, last="SUCCESS", extra=()):
        """Three falling rejects and a last operation: amount probing if that one succeeds."""
        lines = [f"{day:02}{i:010};2024-02-{day:02} 10:0{i}:00;{900 - i * 100},00;{card};PAYMENT;{result};P1"
                 for i, result in enumerate(["REJECT", "REJECT", "REJECT", last])]
        (tmp_path / "landing" / f"transactions_{day:02}022024.txt").write_text("\n".join([HEADER, *lines, *extra]) + "\n", encoding="utf-8")

    def terminals(day, *rows):
        (tmp_path / "landing" / f"terminals_{day:02}022024.xlsx").write_bytes(make_workbook([["a", "b", "c", "d"], *rows]))

    folder.transactions, folder.terminals, folder.path = transactions, terminals, tmp_path
    return folder


def reported(folder):
    return {(r.event_dt.day, r.report_dt) for r in daily.read_report(folder.wh).collect()}


def test_days_are_loaded_once_and_archived(place):
    place.transactions(1, extra=["x;2024-02-01 10:00:00;junk;c;PAYMENT;SUCCESS;P1"])
    place.terminals(1, ["P1", "POS", "Город", "x" * 101], ["P2", "POS", "Город", "Улица"])
    place.terminals(2)  # a day may lack a feed, and a file rows
    (place.path / "landing" / "readme.txt").write_text("kept")
    content = (place.path / "landing" / "terminals_01022024.xlsx").read_bytes()
    assert place.run(FIRST) == [dt.date(2024, 2, 1), dt.date(2024, 2, 2)]
    assert reported(place) == {(1, FIRST)}
    assert place.run(SECOND) == [] and reported(place) == {(1, FIRST)}
    names = {tuple(r) for r in place.contents().collect()}
    assert names == {("readme.txt", "landing", "readme.txt")} | {
        (n, "archive", n + ".backup") for n in ("transactions_01022024.txt", "terminals_01022024.xlsx", "terminals_02022024.xlsx")}
    assert (place.path / "archive" / "files" / "terminals_01022024.xlsx.backup").read_bytes() == content
    assert [r.reason for r in place.wh.read_days(daily.QUARANTINE, daily.QUARANTINE_SCHEMA).collect()] == ["bad_amount"]
    assert [r.terminal_id for r in place.wh.read_days(daily.TERMINAL_QUARANTINE, daily.TERMINAL_QUARANTINE_SCHEMA).collect()] == ["P1"]
    history = daily.read_history(place.wh, "terminals", dt.date(2024, 2, 2))
    assert sorted((r.terminal_id, r.is_tombstone) for r in history.collect()) == [("P2", False), ("P2", True)]


def test_a_call_that_stops_before_archiving(place, monkeypatch):
    place.transactions(1)
    archive, calls = LandingFolder._archive, []

    def stop_second(self, loaded):
        calls.append(1)
        if len(calls) == 2:
            raise KeyboardInterrupt
        archive(self, loaded)

    monkeypatch.setattr(LandingFolder, "_archive", stop_second)
    with pytest.raises(KeyboardInterrupt):
        place.run(FIRST)
    assert (place.path / "landing" / "transactions_01022024.txt").exists() and reported(place) == {(1, FIRST)}
    assert place.run(SECOND) == []
    assert not (place.path / "landing" / "transactions_01022024.txt").exists() and reported(place) == {(1, FIRST)}


def test_a_load_that_fails_leaves_the_files(place, monkeypatch):
    place.transactions(1)
    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(daily, "write_report", lambda *a: (_ for _ in ()).throw(InterruptedError()))
        place.run(FIRST)
    assert (place.path / "landing" / "transactions_01022024.txt").exists()
    assert place.run(SECOND) == [dt.date(2024, 2, 1)] and reported(place) == {(1, SECOND)}


def test_late_and_repeated_files(place):
    place.transactions(2)
    place.terminals(2, ["P1", "POS", "Б", "У"])
    place.run(FIRST)
    place.transactions(1)
    place.terminals(1, ["P1", "POS", "А", "У"])
    assert place.run(SECOND) == [dt.date(2024, 2, 1)]
    assert reported(place) == {(1, SECOND), (2, FIRST)}
    history = daily.read_history(place.wh, "terminals", dt.date(2024, 2, 2))
    assert sorted((r.effective_from.day, r.terminal_city) for r in history.collect()) == [(1, "А"), (2, "Б")]
    place.transactions(1, last="REJECT")  # the file comes again with another end
    place.run(THIRD)
    assert reported(place) == {(2, FIRST)}
    assert {r.stored_name for r in place.contents().collect() if r.file_name == "transactions_01022024.txt"} == {
        "transactions_01022024.txt.backup", "transactions_01022024.txt.2.backup"}
