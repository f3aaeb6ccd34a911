"""Load and report a folder of raw feed files in one call, and archive what was loaded.

Which files were loaded is published together with their day's report. A call that stops before its files are
moved leaves them in the landing folder; the next one sees that they were loaded and only moves them. So no file
is loaded twice, and none is archived before its report is stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession, types as T

from fraudmart.plans import daily
from fraudmart.plans.daily import DayBatch
from fraudmart.plans.warehouse import Warehouse
from fraudmart.session import hadoop_path
from fraudmart.sources import feeds, manifest
from fraudmart.sources.tables import BankTables

LOADED = "landing/loaded"
LOADED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("feed", T.StringType()), T.StructField("archived_as", T.StringType()),
    T.StructField("report_dt", T.TimestampNTZType()), T.StructField("business_date", T.DateType()),
])
LoadedRow = Row(*LOADED_SCHEMA.names)


class LandingFolder:
    """A folder where feed files land, and the archive they move to once loaded."""

    def __init__(self, spark: SparkSession, landing: str, archive: str, wh: Warehouse, bank: BankTables,
                 schema_name: str = daily.DEFAULT_SCHEMA_NAME):
        self.spark, self.wh, self.bank, self.schema_name = spark, wh, bank, schema_name
        self.landing, self.archive = landing.rstrip("/"), archive.rstrip("/")

    def run(self, report_ts: dt.datetime) -> list[dt.date]:
        """Load and report every day with new files, in date order, and archive its files; returns these days.

        A day may lack a feed. Its rows get `report_ts` as report_dt. If a file comes for a day before others
        that were loaded, those are loaded again from the archive, as they build on it; they keep the time of
        their first report. A file that lands again under a loaded name replaces the earlier one.
        """
        loaded = self._loaded()
        self._archive(loaded)
        new = self._new_files()
        if not new:
            return []
        archived = self._names(self.archive)
        first = min(day for _, _, day in new)
        files = {(r.business_date, r.feed): r for r in loaded if r.business_date >= first}
        again = bool(files)
        paths = {key: f"{self.archive}/{r.archived_as}" for key, r in files.items()}
        times = {r.business_date: r.report_dt for r in loaded}
        for name, feed, day in new:
            paths[day, feed] = f"{self.landing}/{name}"
            times.setdefault(day, report_ts)
            files[day, feed] = LoadedRow(name, feed, free_name(name, archived), times[day], day)
        days = sorted({day for day, _ in files})

        def name(day: dt.date, feed: str) -> str | None:
            return files[day, feed].file_name if (day, feed) in files else None

        tables = feeds.read_files(self.spark, {f: [p for (_, feed), p in sorted(paths.items()) if feed == f] for f in manifest.FEED_COLUMNS}, self.bank)
        batches = [DayBatch(day, *(name(day, feed) for feed in manifest.FEED_COLUMNS)) for day in days]
        with self.wh.load():
            daily.run_days(self.wh, tables, batches, self.schema_name, rebuild=again, report_times=times)
            rows = self.spark.createDataFrame([tuple(r) for r in files.values()], LOADED_SCHEMA)
            self.wh.write_days(rows, LOADED, "business_date", days)
        self._archive(list(files.values()))
        return sorted({day for _, _, day in new})

    def _loaded(self) -> list[Row]:
        """What was loaded so far: three files a day at most."""
        rows = self.wh.read_days(LOADED, LOADED_SCHEMA)
        return rows.collect() if rows is not None else []

    def _names(self, folder: str) -> set[str]:
        fs, path = hadoop_path(self.spark, folder)
        return {s.getPath().getName() for s in fs.listStatus(path) if s.isFile()} if fs.exists(path) else set()

    def _new_files(self) -> list[tuple[str, str, dt.date]]:
        """Name, feed and day of the feed files in the landing folder; loaded ones have left it by now."""
        listing = self.spark.createDataFrame([(n, None) for n in sorted(self._names(self.landing))], "file_name string, landed_ts timestamp_ntz")
        return [(r.file_name, r.feed, r.file_date) for r in manifest.feed_manifest(listing).where("supported").collect()]

    def _archive(self, loaded: list[Row]) -> None:
        """Move loaded files that are still in the landing folder."""
        fs, archive = hadoop_path(self.spark, self.archive)
        fs.mkdirs(archive)
        landed, archived = self._names(self.landing), self._names(self.archive)
        for file in loaded:
            if file.file_name in landed and file.archived_as not in archived:
                source, target = (hadoop_path(self.spark, p)[1] for p in (f"{self.landing}/{file.file_name}", f"{self.archive}/{file.archived_as}"))
                if not fs.rename(source, target):
                    raise OSError(f"could not archive {source}")

    def contents(self) -> DataFrame:
        """One row per file in either folder: the name it landed under, the folder, and its present name."""
        rows = [(n, "landing", n) for n in self._names(self.landing)]
        rows += [(manifest.landed_name(n), "archive", n) for n in self._names(self.archive)]
        return self.spark.createDataFrame(sorted(rows), "file_name string, folder string, stored_name string")


def free_name(name: str, archived: set[str]) -> str:
    """A file's name in the archive; if the file came before, with a number."""
    copy, target = 1, f"{name}.backup"
    while target in archived:
        copy += 1
        target = f"{name}.{copy}.backup"
    return target
