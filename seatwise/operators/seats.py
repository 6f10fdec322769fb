"""Detect mismatches between licensed seats and actual usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def find_seat_mismatches(
    companies: DataFrame, recent_usage: DataFrame, n_months: int, min_utilization: float
) -> DataFrame:
    """Find accounts that were under- or over-licensed throughout their latest ``n_months``, with the MRR impact.

    An account that always had more active users than seats is a ``true_up`` to its minimum user count. One
    whose seat utilization was always below ``min_utilization`` is a ``downsize_risk`` to its maximum. Using
    the count closest to the licensed seats prevents a single bad value from triggering a finding. Seats are
    valued at the account's current price per seat.
    """
    seats = col("seats_licensed")
    min_users = col("fewest")
    max_users = col("most")
    usage_stats = (
        recent_usage.filter(col("active_users") >= 0)
        .groupBy("company_id")
        .agg(
            count("*").alias("n_months"),
            F.min("active_users").alias("fewest"),
            F.max("active_users").alias("most"),
        )
        .filter(col("n_months") == n_months)
    )
    seat_gap = col("seats_needed") - seats
    return (
        companies.filter(seats > 0)
        .join(usage_stats, "company_id")
        .withColumn(
            "seats_needed",
            when(min_users > seats, min_users).when(
                max_users < seats * min_utilization, max_users
            ),
        )
        .dropna(subset="seats_needed")
        .select(
            "company_id",
            when(seat_gap > 0, "true_up").otherwise("downsize_risk").alias("finding"),
            seats,
            "seats_needed",
            seat_gap.alias("seat_gap"),
            (col("mrr") / seats * seat_gap + 0.0).alias("mrr_effect"),
        )
    )
