"""Stored tables of the daily load, as Parquet folders under one root.

Every write goes to a new folder, ``<table>/run=<id>/``. Which folder holds which
day or version is listed in ``published/<number>.json``; readers follow the latest
list. A load (see ``Warehouse.load``) publishes one new list when all its tables are
written, so its days appear all at once, and a load that stops changes nothing.

* ``facts/transactions``: transaction facts by ``batch_date``, replaced as a whole
  when the day is loaded again;
* ``counted/transactions``: the transactions that count, one row each, by their own day. A load
  changes only the ids its files hold, and a report reads its days alone;
* ``quarantine/<table>``: invalid lines of that day's file;
* ``history/<table>``: the versions and tombstones that each load opened, by ``load_date``. A load
  writes these alone: what it closes ends where another row of its key starts;
* ``watermarks``: the watermark table after each load;
* ``report``: the fraud report rows by ``report_day``.

Folders that no list names any more are left for the storage's own clean-up.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudmart.schemas import REPORT_SCHEMA
from fraudmart.session import hadoop_path

PUBLISHED = "published"


class Warehouse:
    """Read and write helpers of the stored tables under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._loading: dict[str, dict[str, str]] | None = None

    def _fs(self, path: str):
        return hadoop_path(self.spark, path)

    def exists(self, *parts: str) -> bool:
        """Whether a folder (path parts under the root) exists."""
        fs, p = self._fs(self.path(*parts))
        return fs.exists(p)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _names(self, *parts: str) -> list[str]:
        fs, p = self._fs(self.path(*parts))
        return [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []

    # What is published: for each table, the folder of every day or version.

    def _published(self) -> tuple[int, dict[str, dict[str, str]]]:
        number = max((int(n.removesuffix(".json")) for n in self._names(PUBLISHED) if n[0].isdigit()), default=0)
        if not number:
            return 0, {}
        fs, p = self._fs(self.path(PUBLISHED, f"{number}.json"))
        stream = fs.open(p)
        try:
            return number, json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, number: int, tables: dict[str, dict[str, str | None]]) -> None:
        fs, draft = self._fs(self.path(PUBLISHED, f"_draft-{uuid.uuid4().hex}"))
        _, final = self._fs(self.path(PUBLISHED, f"{number}.json"))
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps(tables).encode()))
        stream.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError("another load was published meanwhile; run this one again")

    def _tables(self) -> dict[str, dict[str, str]]:
        return self._published()[1] if self._loading is None else self._loading

    @contextmanager
    def load(self) -> Iterator[None]:
        """What is written inside the block is published when it ends, or never if it fails.

        Reads through this object see the block's own writes at once. A block inside another is part of it.
        """
        if self._loading is not None:
            yield
            return
        number, self._loading = self._published()
        try:
            yield
            self._publish(number + 1, self._loading)
        finally:
            self._loading = None

    # Tables by day

    def write_days(self, df: DataFrame, table: str, part_col: str, days: Iterable[dt.date] = ()) -> None:
        """Replace the days present in `df` and those in `days`, which may have no rows left, in one job."""
        run = f"{table}/run={uuid.uuid4().hex}"
        # Rows of a day meet in few files; adaptive execution splits large days.
        df.hint("rebalance", F.col(part_col)).write.partitionBy(part_col).parquet(self.path(run))
        with self.load():
            held = self._loading.setdefault(table, {})
            held.update((f"{part_col}={day.isoformat()}", None) for day in days)  # loaded, without rows so far
            held.update((name, run) for name in self._names(run) if name.startswith(f"{part_col}="))

    def read_days(self, table: str, schema: T.StructType) -> DataFrame | None:
        """A table stored by day, or None when nothing was written yet."""
        held = self._tables().get(table)
        if held is None:
            return None
        folders = [self.path(run, day) for day, run in sorted(held.items()) if run]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(*folders).select(schema.names)

    def loaded_days(self, table: str) -> list[dt.date]:
        """The days that a table stored by day was loaded for, those without rows too."""
        return sorted(dt.date.fromisoformat(name.partition("=")[2]) for name in self._tables().get(table, {}))

    def forget_days(self, table: str, since: dt.date) -> None:
        """Drop the days from `since` on from the list, as they are about to be loaded again."""
        with self.load():
            held = self._loading.get(table, {})
            for name in [n for n in held if dt.date.fromisoformat(n.partition("=")[2]) >= since]:
                del held[name]

    # Versioned tables (watermarks)

    def versions(self, table: str) -> list[dt.date]:
        return sorted(map(dt.date.fromisoformat, self._tables().get(table, {})))

    def read_version(self, table: str, before: dt.date | None = None,
                     at_or_before: dt.date | None = None,
                     schema: T.StructType | None = None) -> tuple[DataFrame | None, dt.date | None]:
        """The latest version dated before (or at or before) a day.

        With `schema`, the files' footers are not read to infer it.
        """
        candidates = self.versions(table)
        if before is not None:
            candidates = [v for v in candidates if v < before]
        if at_or_before is not None:
            candidates = [v for v in candidates if v <= at_or_before]
        if not candidates:
            return None, None
        v = candidates[-1]
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(self._tables()[table][v.isoformat()])), v

    def write_version(self, df: DataFrame, table: str, load_date: dt.date) -> None:
        # Not named like a partition, so that the version has the table's own columns only.
        run = f"{table}/version-{uuid.uuid4().hex}"
        df.write.parquet(self.path(run))
        with self.load():
            self._loading.setdefault(table, {})[load_date.isoformat()] = run

    def forget_versions(self, table: str, since: dt.date) -> None:
        """Drop the versions dated `since` or later from the list, as they are about to be built again."""
        with self.load():
            held = self._loading.get(table, {})
            for day in [d for d in held if dt.date.fromisoformat(d) >= since]:
                del held[day]


REPORT_DAY_SCHEMA = T.StructType([*REPORT_SCHEMA.fields, T.StructField("report_day", T.DateType())])


def report_with_day(report: DataFrame) -> DataFrame:
    """Report rows with the day they are stored under: that of the operation, whenever it was reported."""
    return report.withColumn("report_day", F.to_date("event_dt"))
