"""Column expressions shared by the reports.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from callgrid.functions import rules


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: datetime | str) -> Column:
    """A zone-less timestamp literal."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def add_seconds(ts: str | Column, seconds: str | Column | int) -> Column:
    """``ts`` moved by a whole number of seconds; null if either is null."""
    secs = F.lit(seconds) if isinstance(seconds, int) else col(seconds)
    return F.timestamp_add("SECOND", secs, col(ts))


def trunc_ts(unit: str, ts: str | Column) -> Column:
    """``date_trunc`` that keeps the zone-less type."""
    return F.date_trunc(unit, col(ts)).cast("timestamp_ntz")


def drop_millis(ts: str | Column) -> Column:
    return trunc_ts("second", ts)


# The zone-less epoch.  Arithmetic against it never consults the session
# time zone, so buckets and differences are the same on every cluster.
EPOCH = "1970-01-01 00:00:00"


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since the epoch of a zone-less stamp (milliseconds dropped)."""
    return F.timestamp_diff("SECOND", F.lit(EPOCH).cast("timestamp_ntz"), drop_millis(ts))


def from_epoch_seconds(secs: str | Column) -> Column:
    """The zone-less stamp ``secs`` seconds after the epoch."""
    return F.timestamp_add("SECOND", col(secs), F.lit(EPOCH).cast("timestamp_ntz"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` after dropping milliseconds of both."""
    return epoch_seconds(end) - epoch_seconds(start)


def floor_to_seconds(ts: str | Column, width: int) -> Column:
    """Start of the ``width``-second bucket holding ``ts`` (epoch aligned)."""
    s = epoch_seconds(ts)
    return from_epoch_seconds(s - F.pmod(s, F.lit(width)))


def whole_number(text: str | Column, default: int | None = 0) -> Column:
    """Text read as a signed 64-bit whole number, surrounding white space ignored.

    Decimals, exponents, letters, empty text and values beyond 64 bits give
    ``default``.
    """
    digits = F.regexp_extract(col(text), r"^\s*([+-]?[0-9]+)\s*$", 1)
    value = digits.try_cast("bigint")
    return value if default is None else F.coalesce(value, F.lit(default).cast("bigint"))


def last_chars(text: str | Column, n: int = 10) -> Column:
    """The last ``n`` characters (the whole value when shorter)."""
    return F.expr(f"right({text}, {n})") if isinstance(text, str) else F.right(text, F.lit(n))


def client_type(name: str | Column) -> Column:
    """Private ('ФЛ'), corporate ('ЮЛ') or unknown ('') client from a campaign name."""
    upper = F.upper(col(name))
    private = None
    for marker in rules.PRIVATE_MARKERS:
        cond = upper.contains(marker)
        private = cond if private is None else private | cond
    corporate = None
    for marker in rules.CORPORATE_MARKERS:
        cond = upper.contains(marker)
        corporate = cond if corporate is None else corporate | cond
    return (F.when(private, F.lit(rules.PRIVATE_CLIENT))
            .when(corporate, F.lit(rules.CORPORATE_CLIENT))
            .otherwise(F.lit("")))


def zero(c: str | Column) -> Column:
    """Null counters read as zero."""
    return F.coalesce(col(c), F.lit(0))


def ratio(num: Column, den: Column, when_zero: float | None = 0.0) -> Column:
    """``num / den`` as double; ``when_zero`` when the denominator is 0 or null."""
    q = F.try_divide(num.cast("double"), den.cast("double"))
    if when_zero is None:
        return F.when(den != 0, q)
    return F.when(den != 0, q).otherwise(F.lit(when_zero))


def int_div(num: Column, den: Column, when_zero: int | None = 0) -> Column:
    """Truncating integer division; ``when_zero`` for a zero or null divisor."""
    q = F.when(den != 0, (num.cast("long") / den.cast("long")).cast("long"))
    return q if when_zero is None else F.coalesce(q, F.lit(when_zero).cast("long"))


def period_start(as_of: datetime, period: str) -> datetime:
    """Start of the day, week (Monday) or month that ends at or runs through ``as_of``.

    An ``as_of`` exactly on a boundary reports the period that just ended, so
    a run at midnight on the 1st covers the previous month.
    """
    t = as_of - timedelta(microseconds=1)
    day = datetime(t.year, t.month, t.day)
    if period == "day":
        return day
    if period == "week":
        return day - timedelta(days=day.weekday())
    if period == "month":
        return datetime(t.year, t.month, 1)
    raise ValueError(f"unknown period {period!r}")


def parse_ts(value: datetime | str) -> datetime:
    return value if isinstance(value, datetime) else datetime.fromisoformat(value)
