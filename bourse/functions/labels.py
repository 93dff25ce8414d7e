"""Display text for numbers.  A NULL number always gives a NULL label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bourse.functions.columns import col


def _guard(c: Column, text: Column) -> Column:
    return F.when(c.isNotNull(), text)


def money(c, thousands: bool = False) -> Column:
    """'$' and two decimals, optionally with comma thousands separators."""
    c = col(c)
    body = F.format_number(c, 2) if thousands else F.format_string("%.2f", c)
    return _guard(c, F.concat(F.lit("$"), body))


def millions(c) -> Column:
    """One decimal and 'M' (the value is already in millions)."""
    c = col(c)
    return _guard(c, F.concat(F.format_string("%.1f", c), F.lit("M")))


def percent(c, signed: bool = False) -> Column:
    """Two decimals and '%'; ``signed`` adds an explicit '+' or '-'."""
    c = col(c)
    return _guard(c, F.concat(F.format_string("%+.2f" if signed else "%.2f", c), F.lit("%")))


def count_text(c) -> Column:
    """An integer with comma thousands separators."""
    c = col(c)
    return _guard(c, F.format_number(c, 0))
