"""Feed files and the landing listing: text feeds, workbooks and file names."""

import datetime as dt
import os
import tempfile

import pytest

from fraudmart.sources import manifest, xlsx
from fraudmart.sources.xlsx import read_xlsx_feed
from workbooks import make_workbook


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="fraudmart-test-")


def test_manifest_names(spark):
    names = ["transactions_28022024.txt", "terminals_01032024.xlsx", "passport_blacklist_04022024.xlsx.backup",
             "TRANSACTIONS_11042024.TXT", "~$terminals_05032024.xlsx", "readme.txt", "transactions_31022024.txt",
             "transactions_13022024.csv", "transactions_1302202.txt"]
    files = spark.createDataFrame([(n, dt.datetime(2024, 3, 1), 1) for n in names],
                                  "file_name string, landed_ts timestamp_ntz, size_bytes bigint")
    got = {r["file_name"]: (r["feed"], r["file_date"], r["extension"], r["supported"])
           for r in manifest.feed_manifest(files).collect()}
    assert got["transactions_28022024.txt"] == ("transactions", dt.date(2024, 2, 28), "txt", True)
    assert got["terminals_01032024.xlsx"] == ("terminals", dt.date(2024, 3, 1), "xlsx", True)
    assert got["passport_blacklist_04022024.xlsx.backup"] == ("passport_blacklist", dt.date(2024, 2, 4),
                                                              "xlsx.backup", False)
    assert got["TRANSACTIONS_11042024.TXT"] == (None, dt.date(2024, 4, 11), "TXT", False)
    assert got["~$terminals_05032024.xlsx"][0] is None and not got["~$terminals_05032024.xlsx"][3]
    assert got["readme.txt"] == (None, None, None, False)
    assert got["transactions_31022024.txt"] == ("transactions", None, "txt", False)
    assert got["transactions_13022024.csv"][3] is False
    assert got["transactions_1302202.txt"] == ("transactions", None, None, False)
    batches = manifest.feed_batches(manifest.feed_manifest(files)).orderBy("batch_no").collect()
    assert [(b["business_date"], b["batch_no"]) for b in batches] == [(dt.date(2024, 2, 28), 1),
                                                                      (dt.date(2024, 3, 1), 2)]
    assert batches[0]["terminals_file"] is None and batches[1]["terminals_file"] == "terminals_01032024.xlsx"


def test_column_letters_are_read_once_per_column(monkeypatch):
    asked = []
    monkeypatch.setattr(xlsx, "_column_index", lambda ref, index=xlsx._column_index: asked.append(ref) or index(ref))
    rows = [["id", "type"], ["T1", "ATM"], ["T2", None], ["T3", "POS"]]
    assert list(xlsx.iter_sheet_rows(make_workbook(rows), 2)) == rows[1:]
    assert len(asked) == 2
