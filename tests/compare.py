"""Row-multiset comparison of a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ("card_transactions", "terminal_snapshots", "passport_blacklist", "cards", "accounts",
          "bank_clients", "feed_files")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.001")))
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(spark_rows: Counter, sql_rows: Counter, limit: int = 5) -> str:
    only_spark = spark_rows - sql_rows
    only_sql = sql_rows - spark_rows
    if not only_spark and not only_sql:
        return ""
    lines = [f"spark {sum(spark_rows.values())} rows, sql {sum(sql_rows.values())} rows"]
    lines += [f"  only spark: {r}" for r in list(only_spark)[:limit]]
    lines += [f"  only sql:   {r}" for r in list(only_sql)[:limit]]
    return "\n".join(lines)
