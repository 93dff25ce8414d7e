"""Scalar column expressions: calendar keys, missing values and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """A double column with NaN replaced by NULL."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def valid_number(c) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def date_key(d) -> Column:
    """Calendar day as the integer yyyymmdd."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_start(ts) -> Column:
    """The calendar day of a timestamp, at midnight, as TIMESTAMP_NTZ."""
    return F.to_date(col(ts)).cast("timestamp_ntz")


def month_name(d) -> Column:
    """Full English month name, e.g. January."""
    return F.date_format(col(d), "MMMM")


def day_name(d) -> Column:
    """Full English weekday name, e.g. Wednesday."""
    return F.date_format(col(d), "EEEE")


def key_to_date(k) -> Column:
    """Parse a yyyymmdd key; an impossible day (20240230) gives NULL."""
    return F.try_to_date(col(k).cast("string"), "yyyyMMdd")


def ratio(a, b) -> Column:
    """a / b, NULL when either is NULL or b is 0."""
    a, b = col(a), col(b)
    return F.when(b != 0, a / b)


def growth(a, b) -> Column:
    """a / b - 1, NULL when either is NULL or b is 0."""
    return ratio(a, b) - 1


def days_since_epoch(d) -> Column:
    return F.unix_date(F.to_date(col(d)))
