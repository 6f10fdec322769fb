"""Aggregate expressions whose results do not depend on how the rows are partitioned."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    percentile,
    rint,
    sqrt,
    try_divide,
    when,
)

from seatwise.functions.numeric import to_fixed_point

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def total(column: str, where: Column | None = None) -> Column:
    """Sum a column, optionally filtered by ``where``. Return 0 instead of null if there are no values."""
    value = col(column) if where is None else when(where, col(column))
    return coalesce(F.sum(value), lit(0))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean, or null if the total weight is zero or null."""
    return try_divide(F.sum(value.cast("double") * weight), F.sum(weight))


def exact_mean(value: Column, digits: int) -> Column:
    """Return the unrounded mean of values stored with ``digits`` decimal places."""
    return try_divide(F.sum(to_fixed_point(value, digits)), count(value) * 10**digits)


def rounded_mean(value: Column, digits: int) -> Column:
    """Return the mean of values with ``digits`` decimal places, rounded half to even at the same scale."""
    return (
        rint(try_divide(F.sum(to_fixed_point(value, digits)), count(value)))
        / 10**digits
        + 0.0
    )


def co_moment(n: Column, sum_x: Column, sum_y: Column, sum_xy: Column) -> Column:
    """Return n squared times the covariance of two integer variables, without cancellation error."""
    decimal_type = "decimal(38,0)"
    return (
        n.cast(decimal_type) * sum_xy.cast(decimal_type)
        - sum_x.cast(decimal_type) * sum_y.cast(decimal_type)
    ).cast("double")


def score_summary_stats(score: Column) -> list[Column]:
    """Return the mean, sample stddev, min, max and exact interpolated quartiles of a one-decimal score.

    A score from 0 to 100 has 1,001 possible values, and ``percentile`` keeps one counter per value, so
    the exact quartiles use constant memory regardless of the number of accounts.
    """
    scaled_score = to_fixed_point(score, 1)
    n = count(score)
    scaled_sum = F.sum(scaled_score)
    variance = try_divide(
        co_moment(n, scaled_sum, scaled_sum, F.sum(scaled_score * scaled_score)),
        n.cast("double") * (n - 1),
    )
    quartiles = percentile(scaled_score, list(QUARTILES.values()))
    return [
        rounded_mean(score, 1).alias("mean_score"),
        (rint(sqrt(variance)) / 10).alias("std_score"),
        F.min(score).alias("min_score"),
        *[
            (rint(quartiles[index]) / 10).alias(name)
            for index, name in enumerate(QUARTILES)
        ],
        F.max(score).alias("max_score"),
    ]
