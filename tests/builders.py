"""Small feed tables built in the tests. All names, numbers and places are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from fraudmart.sources.tables import BankTables, FeedTables

TX_SCHEMA = ("trans_id string, trans_date timestamp_ntz, amt string, card_num string, oper_type string, "
             "oper_result string, terminal string, feed_file string")
TERM_SCHEMA = "terminal_id string, terminal_type string, terminal_city string, terminal_address string, snapshot_file string"
BL_SCHEMA = "entry_dt date, passport_num string, list_file string"
CARD_SCHEMA = "card_num string, account string"
ACC_SCHEMA = "account string, client string, valid_to date"
CLIENT_SCHEMA = ("client_id string, last_name string, first_name string, patronymic string, passport_num string, "
                 "passport_valid_to date, phone string")
FILES_SCHEMA = "file_name string, landed_ts timestamp_ntz, size_bytes bigint"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def tx_file(when: dt.datetime | dt.date) -> str:
    return f"transactions_{when.strftime('%d%m%Y')}.txt"


def tx(trans_id: str, when: str, amt: str | None, card: str, result: str = "SUCCESS", terminal: str = "T1",
       feed_file: str | None = None, oper_type: str = "PAYMENT"):
    t = ts(when)
    return (trans_id, t, amt, card, oper_type, result, terminal, feed_file or tx_file(t))


def feeds(spark: SparkSession, transactions=(), terminals=(), blacklist=(), cards=(), accounts=(), clients=(),
          files=()) -> FeedTables:
    return FeedTables(
        transactions=spark.createDataFrame(list(transactions), TX_SCHEMA),
        terminals=spark.createDataFrame(list(terminals), TERM_SCHEMA),
        blacklist=spark.createDataFrame(list(blacklist), BL_SCHEMA),
        bank=BankTables(
            cards=spark.createDataFrame(list(cards), CARD_SCHEMA),
            accounts=spark.createDataFrame(list(accounts), ACC_SCHEMA),
            clients=spark.createDataFrame(list(clients), CLIENT_SCHEMA),
        ),
        files=spark.createDataFrame(list(files), FILES_SCHEMA),
    )


def holder(n: int, passport_valid_to: str | None = "2030-01-01", valid_to: str | None = "2030-01-01",
           patronymic: str | None = "Отчество", passport: str | None = None):
    """One card, account and client numbered n; the card number is padded as in the bank table."""
    card = f"C{n:03d}"
    acc = f"A{n:03d}"
    cli = f"{n:010d}"
    return (
        (card + "  ", acc),
        (acc, cli, d(valid_to) if valid_to else None),
        (cli, "Фамилия", "Имя", patronymic, passport or f"0000 {n:06d}",
         d(passport_valid_to) if passport_valid_to else None, f"+7{n:010d}"),
    )


def bank_of(*holders):
    return ([h[0] for h in holders], [h[1] for h in holders], [h[2] for h in holders])
