"""The derived inputs of the fraud rules, built lazily from the landed feed tables."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.functions.columns import ts_literal
from fraudmart.operators import enrich, rules, scd2, staging
from fraudmart.operators.report import to_report
from fraudmart.schemas import BLACKLIST_FIELDS, TERMINAL_FIELDS
from fraudmart.sources import manifest
from fraudmart.sources.tables import FeedTables

TERMINAL_KEY = "terminal_id"
BLACKLIST_KEY = "passport_num"


class FraudInputs:
    """Lazy DataFrames shared by the rules: staged transactions, holders, histories.

    Nothing here runs until a result is written or collected; every property
    is a plan that Catalyst optimises as part of the query using it.
    """

    def __init__(self, feeds: FeedTables, transactions: DataFrame | None = None):
        """`transactions` takes the place of the counted transactions of the feeds."""
        self.feeds = feeds
        self._transactions = transactions

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> FraudInputs:
        return cls(FeedTables.read(spark, folder))

    @cached_property
    def staged(self) -> DataFrame:
        return self._transactions if self._transactions is not None else staging.staged_transactions(self.feeds.transactions)

    def staged_between(self, start: dt.datetime, end: dt.datetime) -> DataFrame:
        """The counted transactions from `start` to before `end`.

        The time limits reach the files and find the ids; all lines of these ids then decide which one counts.
        """
        lines = self.feeds.transactions
        inside = (F.col("trans_date") >= ts_literal(start)) & (F.col("trans_date") < ts_literal(end))
        ids = lines.where(inside).select("trans_id").distinct()
        return staging.staged_transactions(lines.join(ids, "trans_id", "left_semi")).where(inside)

    @cached_property
    def holders(self) -> DataFrame:
        return enrich.bank_card_holders(self.feeds.bank)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich.enrich_transactions(self.staged, self.holders)

    @cached_property
    def terminal_snapshot(self) -> DataFrame:
        return staging.terminal_snapshot(self.feeds.terminals)

    @cached_property
    def terminal_dates(self) -> DataFrame:
        return staging.load_dates(self.feeds.terminals, "snapshot_file")

    @cached_property
    def terminal_history(self) -> DataFrame:
        return scd2.history_from_snapshots(
            self.terminal_snapshot, self.terminal_dates, TERMINAL_KEY, TERMINAL_FIELDS
        )

    @cached_property
    def blacklist_snapshot(self) -> DataFrame:
        return staging.blacklist_snapshot(self.feeds.blacklist)

    @cached_property
    def blacklist_dates(self) -> DataFrame:
        """Dates of the blacklist's files: those with rows, and landed ones, which may be empty."""
        landed = manifest.feed_manifest(self.feeds.files).where("supported and feed = 'passport_blacklist'")
        return staging.load_dates(self.feeds.blacklist, "list_file").union(landed.select("file_date")).distinct()

    @cached_property
    def blacklist_history(self) -> DataFrame:
        return scd2.history_from_snapshots(
            self.blacklist_snapshot, self.blacklist_dates, BLACKLIST_KEY, BLACKLIST_FIELDS
        )

    @cached_property
    def blocks(self) -> DataFrame:
        return enrich.blacklist_blocks(self.feeds.blacklist)

    @cached_property
    def enriched_blocked(self) -> DataFrame:
        return enrich.with_blocked_from(self.enriched, self.blocks)

    @cached_property
    def located(self) -> DataFrame:
        return enrich.terminal_lookup(self.staged, self.terminal_history)

    @cached_property
    def with_previous(self) -> DataFrame:
        return rules.previous_city(self.located)

    # The four report rules, with trans_id and card_num kept.

    def passport_fraud(self) -> DataFrame:
        return rules.passport_fraud(self.enriched_blocked)

    def invalid_contract(self) -> DataFrame:
        return rules.invalid_contract(self.enriched)

    def city_hop(self) -> DataFrame:
        return rules.city_hop(rules.previous_city(self.located, rules.HOP_LIMIT), self.holders)

    def amount_probing(self) -> DataFrame:
        return rules.amount_probing(self.staged, self.holders)

    def rule_hits(self) -> DataFrame:
        """Union of the four report rules; a transaction appears once per rule it breaks."""
        return (
            self.passport_fraud()
            .unionByName(self.invalid_contract())
            .unionByName(self.city_hop())
            .unionByName(self.amount_probing())
        )

    def report(self) -> DataFrame:
        return to_report(self.rule_hits())

    def rule_hits_on(self, days: list) -> DataFrame:
        """The four rules' hits dated on `days`, scanning only the rules' look-back before them.

        Counted transactions are kept from one hour before the first day (the
        longest look-back, of rule 3) to the end of the last day, so the ordered
        scans of rules 3 and 4 touch those days only.
        """
        start = dt.datetime.combine(min(days), dt.time()) - dt.timedelta(hours=1)
        window = self.staged_between(start, dt.datetime.combine(max(days), dt.time()) + dt.timedelta(days=1))
        on_days = window.where(F.to_date("trans_date").isin(days))
        enriched = enrich.enrich_transactions(on_days, self.holders)
        blocked = enrich.with_blocked_from(enriched, self.blocks)
        with_prev = rules.previous_city(enrich.terminal_lookup(window, self.terminal_history), rules.HOP_LIMIT)
        hits = (
            rules.passport_fraud(blocked)
            .unionByName(rules.invalid_contract(enriched))
            .unionByName(rules.city_hop(with_prev, self.holders))
            .unionByName(rules.amount_probing(window, self.holders))
        )
        return hits.where(F.to_date("event_dt").isin(days))
