"""Investigation jobs against reference SQL, and cases planted for them."""

import datetime as dt

import pytest

from builders import bank_of, feeds, holder, tx
from compare import diff
from fraudmart.operators import activity
from fraudmart.plans import investigations_sql
from fraudmart.plans.inputs import FraudInputs

NAMES = sorted(n[:-4].lower() for n in dir(investigations_sql) if n.endswith("_SQL") and not n.startswith("LABEL"))


def probing(card, day, minute=0, terminal="T9"):
    """An invented attack: three falling rejects five minutes apart, then a success."""
    return [tx(f"{card}{day}{i}", f"2024-02-{day:02} 12:{minute + 5 * i:02}:00", f"{900 - 100 * i},00", card, r, terminal)
            for i, r in enumerate(["REJECT", "REJECT", "REJECT", "SUCCESS"])]


@pytest.fixture(scope="module")
def planted(spark):
    lines = probing("C001", 10) + probing("C002", 10) + probing("C001", 20) + [
        tx("a", "2024-02-09 09:00:00", "1,00", "C001", terminal="LEAK"), tx("b", "2024-02-09 09:00:00", "1,00", "C002", terminal="LEAK"),
        tx("c", "2024-02-10 09:00:00", "1,00", "C002", terminal="SAFE"), tx("d", "2024-02-09 09:00:00", "1,00", "C003", terminal="LEAK"),
        tx("e", "2024-02-09 09:00:00", "1,00", "C003", terminal=None)]
    cards, accounts, clients = bank_of(*[holder(n) for n in (1, 2, 3)])
    return FraudInputs(feeds(spark, lines, cards=cards, accounts=accounts, clients=clients))


def test_activity_limits_are_inclusive(spark):
    """Invented operations at the very limits of an hour, a day and thirty days."""
    lines = [tx("1", "2024-01-01 10:00:00", "4,00", "C", "REJECT", "A"), tx("2", "2024-01-01 11:00:00", "2,00", "C", "SUCCESS", "A"),
             tx("3", "2024-01-02 10:00:00", None, "C", "SUCCESS", "B"), tx("4", "2024-01-02 11:00:01", "3,00", "C", "SUCCESS", None),
             tx("5", "2024-01-31 10:00:00", "6,00", "C", "SUCCESS", "A"), tx("6", "2024-01-31 10:00:00", "6,00", "C", "SUCCESS", "C")]
    out = activity.card_activity_features(FraudInputs(feeds(spark, lines)).staged).orderBy("trans_id").collect()
    assert [tuple(r)[3:] for r in out] == [
        (None, 0, 0, 0, True, None), (3600, 1, 1, 1, False, 0.5), (82800, 0, 1, 1, True, None), (3601, 0, 0, 1, None, 1.0),
        (2501999, 0, 0, 0, False, 2.0), (0, 1, 0, 1, True, 1.6)]
