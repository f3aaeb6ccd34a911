"""The daily load and fraud report, driven by files landing in a folder.

A Structured Streaming file source lists the landing folder (names and sizes
only; file bodies are read later by the batch readers). Each micro-batch
records the files it saw, then loads and reports every business day that is
now complete, in date order, through the same code as the daily run. A day
is complete once all feeds the stream carries have landed for it, or once a
file of a later day has landed; ``finish`` completes the remaining days at the
end of the input. A file that lands for a day already reported brings that day
and those after it up for loading again.

The state that spans batches (facts for the look-back of rules 3 and 4, the
histories, the days already reported) lives in the warehouse, and the file
list in the stream checkpoint, so a restart neither loses nor repeats a day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fraudmart.plans import daily
from fraudmart.plans.daily import DayBatch
from fraudmart.plans.warehouse import Warehouse
from fraudmart.sources import feeds as feed_files
from fraudmart.sources.manifest import split_file_name
from fraudmart.sources.tables import BankTables

LANDED = "stream/landed"
PROGRESS = "stream/progress"
PROGRESS_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("report_day", T.DateType())])
ALL_FEEDS = ("transactions", "terminals", "passport_blacklist")


class DailyReportStream:
    """Load and report each business day once its files have landed."""

    def __init__(self, spark: SparkSession, landing: str, wh: Warehouse, bank: BankTables, checkpoint: str,
                 feeds: tuple[str, ...] = ALL_FEEDS, schema_name: str = daily.DEFAULT_SCHEMA_NAME):
        self.spark = spark
        self.landing = landing
        self.wh = wh
        self.bank = bank
        self.checkpoint = checkpoint
        self.feeds = feeds
        self.schema_name = schema_name

    def start(self, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
        listing_schema = "path string, modificationTime timestamp, length bigint, content binary"
        reader = self.spark.readStream.format("binaryFile").schema(listing_schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        listing = reader.load(self.landing).select("path", "length")
        writer = listing.writeStream.foreachBatch(self._on_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        names = batch.select("path").withColumn("batch_id", F.lit(batch_id))
        names.write.mode("overwrite").parquet(self.wh.path(LANDED, f"batch_id={batch_id}"))
        self.process(final=False)

    def finish(self) -> None:
        """Report the days still waiting once the input has ended."""
        self.process(final=True)

    def _landed(self) -> list[tuple[str, str, dt.date]]:
        """(path, feed, business date) of every supported landed file."""
        path = self.wh.path(LANDED)
        if not self.wh.exists(LANDED):
            return []
        files = self.spark.read.parquet(path).select("path").distinct()
        base = F.element_at(F.split("path", "/"), -1)
        parts = split_file_name(base)
        rows = files.select("path", base.alias("name"), parts["feed"].alias("feed"),
                            parts["file_date"].alias("d"), parts["extension"].alias("ext")).collect()
        wanted = {"transactions": "txt", "terminals": "xlsx", "passport_blacklist": "xlsx"}
        return [(r["path"], r["feed"], r["d"]) for r in rows
                if r["feed"] in self.feeds and r["d"] is not None and r["ext"] == wanted[r["feed"]]]

    def _done(self) -> dict[dt.date, set[str]]:
        """The files that each reported day was loaded from."""
        done: dict[dt.date, set[str]] = {}
        if (progress := self.wh.read_days(PROGRESS, PROGRESS_SCHEMA)) is not None:
            for row in progress.collect():
                done.setdefault(row["report_day"], set()).add(row["path"])
        return done

    def process(self, final: bool) -> None:
        landed = self._landed()
        if not landed:
            return
        by_day: dict[dt.date, dict[str, str]] = {}
        for path, feed, d in landed:
            by_day.setdefault(d, {})[feed] = min(path, by_day.get(d, {}).get(feed, path))
        done = self._done()
        last_day = max(by_day)
        group = []
        for d in sorted(by_day):
            # From the first day with a new file on, later days are loaded again, as they build on it.
            if not group and done.get(d) == set(by_day[d].values()):
                continue
            if not (final or d in done or d < last_day or all(f in by_day[d] for f in self.feeds)):
                break
            group.append(d)
        if not group:
            return
        self._run(group, by_day, rebuild=any(d >= group[0] for d in done))

    def _run(self, days: list[dt.date], by_day: dict[dt.date, dict[str, str]], rebuild: bool) -> None:
        def paths(feed: str) -> list[str]:
            return [by_day[d][feed] for d in days if feed in by_day[d]]

        def name(p: str | None) -> str | None:
            return p.rsplit("/", 1)[-1] if p else None

        tables = feed_files.read_files(self.spark, {feed: paths(feed) for feed in ALL_FEEDS}, self.bank)
        batches = [DayBatch(d, name(by_day[d].get("transactions")), name(by_day[d].get("terminals")),
                            name(by_day[d].get("passport_blacklist"))) for d in days]
        progress = self.spark.createDataFrame([(path, d) for d in days for path in by_day[d].values()], PROGRESS_SCHEMA)
        with self.wh.load():
            daily.run_days(self.wh, tables, batches, self.schema_name, rebuild)
            self.wh.write_days(progress, PROGRESS, "report_day", days)


def stored_hits(wh: Warehouse, label: str | None = None) -> DataFrame:
    """Rule hits stored by the daily runs, optionally of one rule label."""
    hits = wh.read_days(daily.HITS, daily.HIT_SCHEMA)
    if hits is None:
        hits = wh.spark.createDataFrame([], daily.HIT_SCHEMA)
    if label is not None:
        hits = hits.where(F.col("event_type") == label)
    return hits.drop("report_day")
