"""Column expressions shared by the loading and reporting jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudmart.schemas import AMOUNT_TYPE, OPEN_END

# Feed file names end in _DDMMYYYY.<extension>.
FILE_DATE_PATTERN = r"_([0-9]{8})\.[^_]*$"
# An amount is digits, optionally followed by a decimal comma and more digits.
AMOUNT_PATTERN = r"^[0-9]+(,[0-9]+)?\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_date(name: str | Column) -> Column:
    """Business date carried in a feed file name (`..._DDMMYYYY.ext`), or null."""
    tail = F.substring_index(col_(name), "_", -1)
    # Put in the order that a cast reads: parsing by a pattern takes several times as long, and every line asks.
    written = F.concat_ws("-", F.substring(tail, 5, 4), F.substring(tail, 3, 2), F.substring(tail, 1, 2))
    return F.when(col_(name).rlike(FILE_DATE_PATTERN), written.try_cast("date"))


def day_start(value: str | Column) -> Column:
    """00:00:00 of the day of a timestamp or date, as timestamp_ntz."""
    return F.to_date(col_(value)).cast("timestamp_ntz")


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp_ntz literal from a datetime, a date or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    # Through text, so neither the Python nor the session time zone shifts it.
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value)


def open_end() -> Column:
    return ts_literal(OPEN_END)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from `start` to `end` (timestamps without time zone).

    Built from calendar days and the time of day, so no session time zone (and
    no daylight-saving jump) enters the difference.
    """
    a, b = col_(start), col_(end)

    def of_day(c: Column) -> Column:
        return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)

    days = F.datediff(F.to_date(b), F.to_date(a)).cast("long")
    return days * F.lit(86400) + (of_day(b) - of_day(a)).cast("long")


def minus_one_second(ts: str | Column) -> Column:
    return col_(ts) - F.expr("INTERVAL 1 SECOND")


def trim_spaces(value: str | Column) -> Column:
    """Strip the space character (only) at both ends."""
    return F.trim(col_(value))


def amount_is_blank(text: str | Column) -> Column:
    t = col_(text)
    return t.isNull() | (F.trim(t) == "")


def parse_amount(text: str | Column) -> Column:
    """Amount written with a decimal comma as decimal(8,3), rounded half up; null when unreadable.

    Text that is blank, has thousands marks, letters or a value of 100000 or more gives null.
    """
    t = F.trim(col_(text))
    # Casting rounds half up, and what has no room in the type after that is null.
    return F.when(t.rlike(AMOUNT_PATTERN), F.translate(t, ",", ".").try_cast(AMOUNT_TYPE))


def amount_ok(text: str | Column) -> Column:
    """True when the amount text is null or blank, or reads as a valid decimal(8,3)."""
    return amount_is_blank(text) | parse_amount(text).isNotNull()


def full_name(last: str | Column, first: str | Column, middle: str | Column) -> Column:
    """`last first middle` joined by single spaces; null as soon as one part is null."""
    return F.concat(col_(last), F.lit(" "), col_(first), F.lit(" "), col_(middle))


def differs_null_safe(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs, treating null as equal to null and unequal to a value."""
    cond = F.lit(False)
    for a, b in zip(left, right):
        cond = cond | ~a.eqNullSafe(b)
    return cond


def text_too_long(columns: list[str | Column], limit: int) -> Column:
    """True when any text column holds more than `limit` characters."""
    cond = F.lit(False)
    for c in columns:
        # Few texts have more bytes than `limit`, so few need their characters counted.
        cond = cond | F.coalesce((F.octet_length(col_(c)) > limit) & (F.char_length(col_(c)) > limit), F.lit(False))
    return cond
