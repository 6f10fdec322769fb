"""Account health scoring: four dimensions from 0 to 100, their weighted sum, and a segment."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when, zeroifnull

from seatwise.functions.logic import argmin_name
from seatwise.functions.numeric import linear_rescale, round_even, weighted_sum
from seatwise.operators.features import account_features
from seatwise.settings import HealthRules, HealthWeights
from seatwise.sources.schemas import DOUBLE, FEATURES_HEALTH

AT_RISK, STABLE, HEALTHY = SEGMENTS = ("At-Risk", "Stable", "Healthy")
DIMENSIONS = {
    "product": "product_health",
    "support": "support_health",
    "billing": "billing_health",
    "trend": "trend_health",
}
ZERO_FILLED_COLUMNS = ["seats_licensed", "mrr"]


def build_health_table(
    companies: DataFrame, months: DataFrame, rules: HealthRules = HealthRules()
) -> DataFrame:
    """Score every account from its account-months and return the result in the health table schema.

    Missing values default to 0, which yields perfect support and billing scores, so an account without any
    monthly rows scores 52.5 under the default rules.
    """
    return to_health_schema(
        with_health(account_features(companies, months, rules.recent_months), rules)
    )


def with_health(features: DataFrame, rules: HealthRules = HealthRules()) -> DataFrame:
    """Add the unrounded dimensions, the score and the segment to unrounded features."""
    return (
        features.withColumns(
            {
                "product_health": product_health(rules),
                "support_health": support_health(rules),
                "billing_health": billing_health(rules),
                "trend_health": trend_health(rules),
            }
        )
        .withColumn("health_score", health_score(rules.weights))
        .withColumn("health_segment", health_segment(col("health_score"), rules))
    )


def to_health_schema(scored: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the health table's columns in order, rounded to two decimals. The model trains on the rounded values."""
    return scored.select(*map(_output_column, FEATURES_HEALTH.columns), *extra_columns)


@cache
def product_health(rules: HealthRules) -> Column:
    """Score product health from seat utilization and feature adoption."""
    utilization_score = _points("seat_utilization", 0, 1)
    adoption_score = _points("avg_features_used", 0, rules.product_features)
    return weighted_sum(
        [
            (rules.utilization_weight, utilization_score),
            (rules.adoption_weight, adoption_score),
        ]
    )


@cache
def support_health(rules: HealthRules) -> Column:
    """Score support health from ticket resolution time and SLA breach rate."""
    resolution_score = _points(
        "avg_resolution_hours",
        rules.worst_resolution_hours,
        rules.best_resolution_hours,
    )
    sla_score = _points("sla_breach_rate", 1, 0)
    return weighted_sum(
        [
            (rules.resolution_weight, resolution_score),
            (rules.service_level_weight, sla_score),
        ]
    )


@cache
def billing_health(rules: HealthRules) -> Column:
    """Score billing health from payment delays and payment failures."""
    delay_score = _points("avg_payment_delay", rules.worst_delay_days, 0)
    failure_score = when(
        col("payment_failures") > 0, float(rules.points_after_failure)
    ).otherwise(100.0)
    return weighted_sum(
        [(rules.delay_weight, delay_score), (rules.failure_weight, failure_score)]
    )


@cache
def trend_health(rules: HealthRules) -> Column:
    """Score the trend in active users. A flat trend scores 50."""
    return _points("usage_trend_pct", -rules.trend_swing, rules.trend_swing)


@cache
def health_score(weights: HealthWeights) -> Column:
    """Compute the weighted sum of the dimensions, rounded to one decimal."""
    terms = [
        (getattr(weights, dimension), col(column))
        for dimension, column in DIMENSIONS.items()
    ]
    return round_even(weighted_sum(terms), 1)


def health_segment(score: Column, rules: HealthRules) -> Column:
    return (
        when(score < rules.stable_from, AT_RISK)
        .when(score < rules.healthy_from, STABLE)
        .otherwise(HEALTHY)
    )


def weakest_dimension() -> Column:
    """Return the name of a row's lowest-scoring dimension."""
    return argmin_name(
        {dimension: col(column) for dimension, column in DIMENSIONS.items()}
    )


def is_at_risk() -> Column:
    return col("health_segment") == AT_RISK


def _points(feature: str, worst_value: float, best_value: float) -> Column:
    return linear_rescale(col(feature), worst_value, best_value) * 100.0


@cache
def _output_column(name: str) -> Column:
    if FEATURES_HEALTH.types[name] == DOUBLE:
        return round_even(col(name), 2).alias(name)
    return zeroifnull(name).alias(name) if name in ZERO_FILLED_COLUMNS else col(name)
