"""Ready-to-run jobs over a folder of landed feed tables (Parquet).

Each job takes a SparkSession and the folder holding the tables
(`card_transactions`, `terminal_snapshots`, `passport_blacklist`, `cards`,
`accounts`, `bank_clients`, `feed_files`) and returns a lazy DataFrame.
Parameters such as the business day default to an example value; pass
another to run a different day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.operators import audits, enrich, rules, scd2, staging
from fraudmart.operators.report import to_report
from fraudmart.plans.inputs import BLACKLIST_KEY, TERMINAL_KEY, FraudInputs
from fraudmart.schemas import BLACKLIST_FIELDS, LABEL_CONTRACT, TERMINAL_FIELDS
from fraudmart.operators.report import report_rows
from fraudmart.sources import manifest

EXAMPLE_DAY = dt.date(2024, 3, 15)


def _inputs(spark: SparkSession, folder: str) -> FraudInputs:
    return FraudInputs.read(spark, folder)


# Staging


def staged_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Counted transactions: valid lines, typed, one per trans_id."""
    return _inputs(spark, folder).staged


def transaction_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid transaction lines with the first check they fail."""
    return staging.transaction_quarantine(_inputs(spark, folder).feeds.transactions)


def parse_decimal_comma(spark: SparkSession, folder: str) -> DataFrame:
    """Every amount text read as decimal(8,3), with a flag for unreadable text."""
    return staging.parse_decimal_comma(_inputs(spark, folder).feeds.transactions)


def business_day_transactions(spark: SparkSession, folder: str, day: dt.date = EXAMPLE_DAY) -> DataFrame:
    """Counted transactions dated on one business day."""
    start = dt.datetime.combine(day, dt.time())
    return _inputs(spark, folder).staged_between(start, start + dt.timedelta(days=1))


# Feed listing


def feed_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files split into feed, business date and extension."""
    return manifest.feed_manifest(_inputs(spark, folder).feeds.files)


def feed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """One daily batch per business date with the file of each feed."""
    return manifest.feed_batches(manifest.feed_manifest(_inputs(spark, folder).feeds.files))


# Bank side and lookups


def bank_card_holders(spark: SparkSession, folder: str) -> DataFrame:
    """One holder row per card that reaches a client."""
    return _inputs(spark, folder).holders


def enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Counted transactions with their card, account and client."""
    return _inputs(spark, folder).enriched


def blacklist_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """First day each enriched transaction's passport counts as blacklisted, if ever."""
    return _inputs(spark, folder).enriched_blocked.select("trans_id", "passport_num", "blocked_from")


def terminal_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Counted transactions with their terminal's city and address on their day."""
    return _inputs(spark, folder).located.select(
        "trans_id", "card_num", "trans_date", "terminal", "terminal_city", "terminal_address"
    )


def report_projection(spark: SparkSession, folder: str, label: str = LABEL_CONTRACT) -> DataFrame:
    """Enriched transactions shaped as report rows under one label."""
    return report_rows(_inputs(spark, folder).enriched, label).drop("card_num")


# Rules


def expired_passport(spark: SparkSession, folder: str) -> DataFrame:
    """Operations after the client's passport expired (compared with 00:00:00 of the expiry day)."""
    return rules.expired_passport(_inputs(spark, folder).enriched)


def expired_passport_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Operations after the client's passport expired, the expiry day itself still valid."""
    return rules.expired_passport(_inputs(spark, folder).enriched, valid_through_day=True)


def blacklisted_passport(spark: SparkSession, folder: str) -> DataFrame:
    """Operations on or after the day the client's passport became blacklisted."""
    return rules.blacklisted_passport(_inputs(spark, folder).enriched_blocked)


def passport_fraud(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 1: operations on an expired or blacklisted passport, one row each."""
    return _inputs(spark, folder).passport_fraud()


def passport_fraud_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 1's hits with their cause: expired, blacklisted or both."""
    return rules.passport_fraud_reasons(_inputs(spark, folder).enriched_blocked)


def invalid_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 2: operations after the account's contract lapsed."""
    return _inputs(spark, folder).invalid_contract()


def previous_city(spark: SparkSession, folder: str) -> DataFrame:
    """Each located operation with the city, time and id of the card's previous one."""
    return _inputs(spark, folder).with_previous.select(
        "trans_id", "card_num", "trans_date", "terminal_city", "prev_trans_id", "prev_city", "prev_trans_date"
    )


def hop_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of city per card, numbered by dense rank of their time."""
    inp = _inputs(spark, folder)
    return rules.hop_sequence(inp.with_previous)


def hop_join_back(spark: SparkSession, folder: str) -> DataFrame:
    """City changes with their card holder, matched on the transaction itself."""
    inp = _inputs(spark, folder)
    return rules.hop_join_back(rules.hop_sequence(inp.with_previous), inp.holders)


def city_hop(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 3: an operation in another city at most one hour after the card's previous one."""
    return _inputs(spark, folder).city_hop()


def city_change(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 3 without the time limit: any change of city from the previous operation."""
    inp = _inputs(spark, folder)
    return rules.city_change(inp.with_previous, inp.holders)


def city_hop_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Both operations of each one-hour city hop, with terminals, cities and the gap."""
    inp = _inputs(spark, folder)
    return rules.city_hop_pairs(rules.previous_city(inp.located, rules.HOP_LIMIT), inp.holders)


def amount_probing(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 4: a success ending three or more falling rejects within twenty minutes."""
    return _inputs(spark, folder).amount_probing()


def amount_probing_long_span(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 4 variant: a success after two or more falling rejects spanning twenty minutes or more, within one day."""
    inp = _inputs(spark, folder)
    return rules.amount_probing_long_span(inp.staged, inp.holders)


def declining_reject_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's runs of falling rejects (two rows or more), with first id, position and length."""
    inp = _inputs(spark, folder)
    return rules.declining_reject_runs(inp.enriched)


def card_timeline(spark: SparkSession, folder: str, day: dt.date = EXAMPLE_DAY) -> DataFrame:
    """One day's enriched operations numbered per card in time order."""
    inp, start = _inputs(spark, folder), dt.datetime.combine(day, dt.time())
    on_day = inp.staged_between(start, start + dt.timedelta(days=1))
    return rules.card_timeline(enrich.enrich_transactions(on_day, inp.holders), day)


def probing_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Each amount-probing hit with its run, the rejects in its window and their span."""
    inp = _inputs(spark, folder)
    return rules.probing_chains(inp.staged, inp.holders)


# Report


def backfill_fraud_report(spark: SparkSession, folder: str) -> DataFrame:
    """The accumulated report of every business day, computed in one pass."""
    return _inputs(spark, folder).report()


def fraud_report_day(spark: SparkSession, folder: str, day: dt.date = EXAMPLE_DAY) -> DataFrame:
    """One business day's report rows, from the day and the rules' look-back before it."""
    return to_report(_inputs(spark, folder).rule_hits_on([day]))


def fraud_hits_by_rule_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per report day and rule: hits, distinct cards and distinct passports."""
    return audits.fraud_hits_by_rule_day(_inputs(spark, folder).rule_hits())


def client_fraud_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per passport: report rows, rules broken, first and last flagged operation."""
    return audits.client_fraud_summary(_inputs(spark, folder).rule_hits())


def multi_rule_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions reported under two or more rules, with the labels."""
    return audits.multi_rule_transactions(_inputs(spark, folder).rule_hits())


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Counted transactions whose card, account, client or terminal is unknown, with the reason."""
    inp = _inputs(spark, folder)
    return audits.orphan_transactions(inp.staged, inp.feeds.bank, inp.located)


# History


def terminal_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of terminals from every daily snapshot, in one pass."""
    return _inputs(spark, folder).terminal_history


def blacklist_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of the passport blacklist from every daily file, in one pass."""
    return _inputs(spark, folder).blacklist_history


def _terminal_history_before(inp: FraudInputs, day: dt.date) -> DataFrame:
    dates = inp.terminal_dates.where(F.col("snapshot_date") < F.lit(day))
    snap = inp.terminal_snapshot.where(F.col("snapshot_date") < F.lit(day))
    return scd2.history_from_snapshots(snap, dates, TERMINAL_KEY, TERMINAL_FIELDS)


def _terminal_snapshot_on(inp: FraudInputs, day: dt.date) -> DataFrame:
    return inp.terminal_snapshot.where(F.col("snapshot_date") == F.lit(day)).select(*TERMINAL_FIELDS)


def _has_terminal_file(inp: FraudInputs, day: dt.date) -> bool:
    """A day without a terminals file retires nothing."""
    return not inp.terminal_dates.where(F.col("snapshot_date") == F.lit(day)).isEmpty()


def scd2_as_of(spark: SparkSession, folder: str, ts: dt.datetime = dt.datetime(2024, 3, 15, 12)) -> DataFrame:
    """Terminals in force at an instant, tombstones hidden."""
    return scd2.as_of(_inputs(spark, folder).terminal_history, ts, TERMINAL_FIELDS)


def blacklist_as_of(spark: SparkSession, folder: str, ts: dt.datetime = dt.datetime(2024, 4, 10, 8)) -> DataFrame:
    """Blacklist entries in force at an instant."""
    return scd2.as_of(_inputs(spark, folder).blacklist_history, ts, BLACKLIST_FIELDS)


def scd2_new_rows(spark: SparkSession, folder: str, day: dt.date = EXAMPLE_DAY) -> DataFrame:
    """Snapshot rows of a day whose terminal has no current version (new or returning)."""
    inp = _inputs(spark, folder)
    return scd2.new_rows(_terminal_history_before(inp, day), _terminal_snapshot_on(inp, day), TERMINAL_KEY,
                         TERMINAL_FIELDS)


def scd2_changed_rows(spark: SparkSession, folder: str, day: dt.date = EXAMPLE_DAY) -> DataFrame:
    """Snapshot rows of a day that differ, null-safely, from the terminal's current version."""
    inp = _inputs(spark, folder)
    return scd2.changed_rows(_terminal_history_before(inp, day), _terminal_snapshot_on(inp, day), TERMINAL_KEY,
                             TERMINAL_FIELDS)


def scd2_deleted_keys(spark: SparkSession, folder: str, day: dt.date = EXAMPLE_DAY) -> DataFrame:
    """Terminals with a current version missing from a day's snapshot."""
    inp = _inputs(spark, folder)
    found = scd2.deleted_keys(_terminal_history_before(inp, day), _terminal_snapshot_on(inp, day), TERMINAL_KEY)
    return found if _has_terminal_file(inp, day) else found.limit(0)


def scd2_insert_new(spark: SparkSession, folder: str, day: dt.date = EXAMPLE_DAY) -> DataFrame:
    """First versions opened at a day's load for new or returning terminals."""
    inp = _inputs(spark, folder)
    return scd2.insert_new(_terminal_history_before(inp, day), _terminal_snapshot_on(inp, day), TERMINAL_KEY,
                           TERMINAL_FIELDS, dt.datetime(day.year, day.month, day.day))


def scd2_apply_changes(spark: SparkSession, folder: str, day: dt.date = EXAMPLE_DAY) -> DataFrame:
    """Closed former versions and new open versions of the terminals a day's load changes."""
    inp = _inputs(spark, folder)
    return scd2.apply_changes(_terminal_history_before(inp, day), _terminal_snapshot_on(inp, day), TERMINAL_KEY,
                              TERMINAL_FIELDS, dt.datetime(day.year, day.month, day.day))


def scd2_apply_deletes(spark: SparkSession, folder: str, day: dt.date = EXAMPLE_DAY) -> DataFrame:
    """Closed former versions and open tombstones of the terminals a day's load retires."""
    inp = _inputs(spark, folder)
    found = scd2.apply_deletes(_terminal_history_before(inp, day), _terminal_snapshot_on(inp, day), TERMINAL_KEY,
                               TERMINAL_FIELDS, dt.datetime(day.year, day.month, day.day))
    return found if _has_terminal_file(inp, day) else found.limit(0)


def terminal_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per load and terminal: new, changed or deleted, with the city before and after."""
    return scd2.change_log(_inputs(spark, folder).terminal_history, TERMINAL_KEY, "terminal_city", "old_city", "new_city")


def terminal_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of a terminal in another city than its previous version."""
    return audits.terminal_relocations(_inputs(spark, folder).terminal_history)


def retired_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """Terminals whose open row is a tombstone: last city, address and retirement time."""
    return audits.retired_terminals(_inputs(spark, folder).terminal_history)


def blacklist_month_reset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Passports on a month's last list that the next month's first list drops, and whether relisted."""
    return audits.blacklist_month_reset_audit(_inputs(spark, folder).feeds.blacklist)


def history_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Violations in the built histories: overlaps, open-row counts, as-of mismatches."""
    inp = _inputs(spark, folder)
    return audits.history_integrity_check(
        [
            ("terminals", inp.terminal_history, inp.terminal_snapshot, inp.terminal_dates, TERMINAL_KEY,
             TERMINAL_FIELDS),
            ("passport_blacklist", inp.blacklist_history, inp.blacklist_snapshot, inp.blacklist_dates,
             BLACKLIST_KEY, BLACKLIST_FIELDS),
        ]
    )


# Load audits


def duplicate_transaction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids on two or more feed lines: copies, files, variants, file dates."""
    return audits.duplicate_transaction_audit(_inputs(spark, folder).feeds.transactions)


def late_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines from a file dated after their own day, and whether an earlier copy counts."""
    inp = _inputs(spark, folder)
    return audits.late_transactions(inp.feeds.transactions, inp.staged)


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction file: lines, invalid, repeats, late and counted lines."""
    inp = _inputs(spark, folder)
    return audits.load_reconciliation(inp.feeds.transactions)


def watermark_advance(spark: SparkSession, folder: str) -> DataFrame:
    """Each target's watermark after every load of its feed."""
    inp = _inputs(spark, folder)
    return audits.watermark_history(inp.feeds)


# Monitoring


def approx_distinct_cards_per_city_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct cards per city and day (HyperLogLog++)."""
    return audits.approx_distinct_cards_per_city_day(_inputs(spark, folder).located)


def approx_amount_percentiles_by_oper_type(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of amounts per operation type and result."""
    return audits.approx_amount_percentiles(_inputs(spark, folder).staged)
