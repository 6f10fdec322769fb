"""Row-level numeric expressions used in scoring."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, least, lit, rint, try_divide, when


def clamp(value: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Clamp ``value`` to ``[low, high]``. Nulls map to the lower bound."""
    return least(lit(high), greatest(lit(low), value))


def linear_rescale(value: Column, zero_at: float, one_at: float) -> Column:
    """Rescale ``value`` linearly between two endpoints, ascending or descending, and clamp it to [0, 1]."""
    return clamp((value - float(zero_at)) / float(one_at - zero_at))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if either input is null or the denominator is not positive."""
    return coalesce(when(denominator > 0, numerator / denominator), lit(0.0))


def relative_change(baseline: Column, current: Column) -> Column:
    """Return the fractional change from ``baseline`` to ``current``, or 0 if the baseline is 0 or either is null."""
    return coalesce(
        try_divide(current.cast("double") - baseline, baseline) + 0.0, lit(0.0)
    )


def weighted_sum(terms: Iterable[tuple[float, Column]]) -> Column:
    """Sum the weighted values from left to right, so the floating-point result is exactly reproducible."""
    return reduce(add, (value * float(weight) for weight, value in terms))


def round_even(value: Column, digits: int) -> Column:
    """Scale by a power of ten, round half to even and scale back, as NumPy does. Never returns -0.0.

    Spark's ``round`` and ``bround`` use a double's decimal representation and differ near ties: they round
    23/40 to 0.58, whereas this returns 0.57. That matters because rounded values are compared with thresholds.
    """
    scale = float(10**digits)
    return rint(value * scale) / scale + 0.0


def to_fixed_point(value: Column, digits: int) -> Column:
    """Convert a value with ``digits`` decimal places to a scaled integer, so sums are order-independent."""
    return rint(value * float(10**digits)).cast("long")


def annualize(monthly_revenue: Column) -> Column:
    """Convert monthly recurring revenue to annual recurring revenue."""
    return monthly_revenue * 12
