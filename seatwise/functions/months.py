"""Calendar-month arithmetic on dates, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import add_months, lit, month, sequence, when, year

_EPOCH = date(2000, 1, 1)


def month_number(day: Column) -> Column:
    """Convert a date to a consecutive month index, for use in month differences and sequences."""
    return (year(day) - _EPOCH.year) * 12 + month(day) - _EPOCH.month


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for an index produced by ``month_number``."""
    return add_months(lit(_EPOCH), month_index)


def month_diff(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``; negative if ``end`` comes first."""
    return month_number(end) - month_number(start)


def month_offsets(start: Column, end: Column) -> Column:
    """Return the month offsets 0, 1, ... from ``start`` to ``end`` inclusive, or null if the range is empty."""
    return when(start <= end, sequence(lit(0), month_diff(start, end)))
