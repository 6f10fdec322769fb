"""Matching of slow-support incidents with late-payment incidents for the same account and month."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    hour,
    lit,
    minute,
    to_date,
    unix_date,
    when,
)

from seatwise.functions.aggregates import total
from seatwise.functions.logic import flag
from seatwise.operators.deliveries import delivered
from seatwise.operators.lifecycle import is_late_payment, is_slow_support
from seatwise.operators.relational import (
    explode_cases,
    join_skewed_lookup,
    with_running_sums,
)
from seatwise.session import checkpointed
from seatwise.settings import LifecycleRules
from seatwise.sources.schemas import ACCOUNT_MONTH_KEY, BILLING, SUPPORT


def filter_incidents(deliveries: DataFrame, rules: LifecycleRules) -> DataFrame:
    """Return the deliveries that report slow support or a late payment."""
    return deliveries.filter(is_slow_support(rules) | is_late_payment(rules)).select(
        *ACCOUNT_MONTH_KEY,
        delivered(SUPPORT).alias("is_support"),
        coalesce(SUPPORT.version, BILLING.version).alias("loaded_at"),
        "avg_resolution_hours",
        "payment_delay_days",
    )


def count_incident_pairs(incidents: DataFrame, max_gap: timedelta) -> DataFrame:
    """Count pairs of support and billing incidents loaded within ``max_gap`` of each other, per account and month.

    A join would grow quadratically for a high-volume account, so pairs are counted without being materialized.
    Usually all of a month's incidents fall within the gap, and the result is the product of the two counts.
    ``incidents`` must be deduplicated, and is scanned again for the remaining months.
    """
    is_support = col("is_support")
    all_within_gap = col("all_close")
    months = incidents.groupBy(*ACCOUNT_MONTH_KEY).agg(
        (count_if(is_support) * count_if(~is_support)).alias("n_matches"),
        *_max_severity_aggregates(),
        (F.max("loaded_at") <= F.min("loaded_at") + lit(max_gap)).alias("all_close"),
    )
    candidates = checkpointed(months.filter(col("n_matches") > 0))
    sweep_input = _filter_by_account_months(
        incidents, candidates.filter(~all_within_gap)
    )
    return (
        candidates.filter(all_within_gap)
        .drop("all_close")
        .unionByName(_count_pairs_by_sweep(sweep_input, max_gap))
    )


def _filter_by_account_months(incidents: DataFrame, months: DataFrame) -> DataFrame:
    """Filter incidents to the given distinct account-months, using a skew-aware join to handle hot keys."""
    return join_skewed_lookup(
        incidents,
        months.select(ACCOUNT_MONTH_KEY),
        ACCOUNT_MONTH_KEY,
        _to_epoch_minutes(col("loaded_at")),
    )


def _count_pairs_by_sweep(incidents: DataFrame, max_gap: timedelta) -> DataFrame:
    """Count pairs with a sweep line over intervals extending ``max_gap`` before and after each incident's load time.

    An incident's match count is the running count of the other feed's open intervals at its load time.
    """
    loaded_at = col("loaded_at")
    is_support = col("is_support")
    # On timestamp ties, intervals open first and close last, which makes both bounds inclusive.
    phases = {
        1: {"at": loaded_at - lit(max_gap), "change": lit(1)},
        2: {"at": loaded_at, "change": lit(0)},
        3: {"at": loaded_at + lit(max_gap), "change": lit(-1)},
    }
    change = col("change")
    events = incidents.select("*", explode_cases("phase", phases)).withColumns(
        {
            "support_change": change * flag(is_support),
            "billing_change": change * flag(~is_support),
        }
    )
    sum_columns = {"open_support": "support_change", "open_billing": "billing_change"}
    running_counts = with_running_sums(
        events,
        ACCOUNT_MONTH_KEY,
        ["at", "phase"],
        _to_epoch_minutes(col("at")),
        sum_columns,
    )
    return (
        running_counts.withColumn(
            "partners",
            when(is_support, col("open_billing")).otherwise(col("open_support")),
        )
        .filter((change == 0) & (col("partners") > 0))
        .groupBy(*ACCOUNT_MONTH_KEY)
        .agg(
            total("partners", is_support).alias("n_matches"),
            *_max_severity_aggregates(),
        )
    )


def _max_severity_aggregates() -> list[Column]:
    return [
        F.max("avg_resolution_hours").alias("worst_resolution_hours"),
        F.max("payment_delay_days").alias("worst_delay_days"),
    ]


def _to_epoch_minutes(timestamp: Column) -> Column:
    return (
        unix_date(to_date(timestamp)).cast("long") * 24 + hour(timestamp)
    ) * 60 + minute(timestamp)
