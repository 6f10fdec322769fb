"""Upsell readiness and the action quadrant, derived from an account's stored health and churn probability."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from seatwise.functions.numeric import linear_rescale, round_even, weighted_sum
from seatwise.operators.accounts import is_active
from seatwise.settings import ExpansionRules

READY, NOT_READY = "Expansion-Ready", "Not Ready"

# Health table columns required by the rules in this module.
ACTION_INPUTS = (
    "seat_utilization",
    "avg_payment_delay",
    "payment_failures",
    "usage_trend_pct",
    "health_score",
    "is_churned",
)

# Recommended action -> (high health, high churn risk).
QUADRANTS = {
    "EXPAND": (True, False),
    "NURTURE": (True, True),
    "MONITOR": (False, False),
    "RESCUE": (False, True),
}


def with_actions(
    health: DataFrame, probability: Column, rules: ExpansionRules = ExpansionRules()
) -> DataFrame:
    """Add ``churn_probability``, ``expansion_score``, ``expansion_flag`` and ``action_quadrant``.

    Each rule uses the rounded output of the previous steps, so any row can be verified by hand.
    """
    return (
        health.withColumn("churn_probability", round_even(probability, 3))
        .withColumn("expansion_score", expansion_score(rules))
        .withColumns(
            {
                "expansion_flag": expansion_flag(rules),
                "action_quadrant": action_quadrant(rules),
            }
        )
    )


def expansion_score_components(rules: ExpansionRules) -> dict[str, Column]:
    """Return the five expansion score components, each scaled from 0 to 1."""
    delay_score = linear_rescale(col("avg_payment_delay"), rules.worst_delay_days, 0)
    return {
        "util": linear_rescale(col("seat_utilization"), rules.utilization_from, 1),
        "health": linear_rescale(col("health_score"), 0, 100),
        "trend": linear_rescale(
            col("usage_trend_pct"), -rules.trend_swing, rules.trend_swing
        ),
        "billing": when(col("payment_failures") == 0, delay_score).otherwise(
            rules.billing_after_failure
        ),
        "lowrisk": linear_rescale(col("churn_probability"), 1, 0),
    }


@cache
def expansion_score(rules: ExpansionRules) -> Column:
    """Compute the weighted sum of the components, scaled from 0 to 100 and rounded to one decimal."""
    terms = [
        (getattr(rules.weights, name), component)
        for name, component in expansion_score_components(rules).items()
    ]
    return round_even(weighted_sum(terms) * 100.0, 1)


@cache
def expansion_flag(rules: ExpansionRules) -> Column:
    """Flag an account as expansion-ready if it is active and its score meets the threshold."""
    return when(
        is_active() & (col("expansion_score") >= rules.ready_from), READY
    ).otherwise(NOT_READY)


@cache
def action_quadrant(rules: ExpansionRules) -> Column:
    """Return the quadrant name for an account's health score and churn probability."""
    is_healthy = col("health_score") >= rules.high_health_from
    is_high_risk = col("churn_probability") >= rules.high_risk_from
    return coalesce(
        *[
            when((is_healthy == health) & (is_high_risk == risk), name)
            for name, (health, risk) in QUADRANTS.items()
        ]
    )


def is_expansion_ready() -> Column:
    return col("expansion_flag") == READY
