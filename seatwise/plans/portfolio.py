"""Portfolio-level health reports. None of them requires the churn model."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from seatwise.operators import health_reports
from seatwise.operators.accounts import churn_by_category
from seatwise.operators.features import account_features
from seatwise.operators.health import with_health
from seatwise.plans.stages import load_companies, load_health, load_months
from seatwise.settings import DEFAULTS, HealthWeights, Settings

# Alternative health dimension weights to compare with the configured weights.
ALTERNATIVE_WEIGHTS = {
    "equal": {"product": 0.25, "support": 0.25, "billing": 0.25, "trend": 0.25},
    "product_led": {"product": 0.55, "support": 0.15, "billing": 0.15, "trend": 0.15},
    "no_trend": {"product": 0.45, "support": 0.30, "billing": 0.25, "trend": 0.0},
}


def churn_by_tier_and_size(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare churn by plan tier and, separately, by company size."""
    return churn_by_category(
        load_companies(spark, input_dir), ["plan_tier", "company_size"]
    )


def health_score_distribution(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the mean, standard deviation, min, max and exact quartiles of the health score."""
    return health_reports.score_distribution(load_health(spark, input_dir, settings))


def health_churn_validation(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that churned accounts score lower than retained accounts."""
    return health_reports.validate_scores_against_churn(
        load_health(spark, input_dir, settings)
    )


def segment_summary(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize accounts, revenue and churn by health segment."""
    return health_reports.segment_summary(load_health(spark, input_dir, settings))


def revenue_at_risk(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the monthly and annual revenue of At-Risk accounts."""
    return health_reports.revenue_at_risk(load_health(spark, input_dir, settings))


def health_drivers(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the lowest-scoring health dimension for each industry, size, region and tier."""
    return health_reports.dimension_means(load_health(spark, input_dir, settings))


def peer_health_ranks(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each active account by health score among active accounts of the same industry and size."""
    return health_reports.peer_ranks(load_health(spark, input_dir, settings))


def health_weight_sensitivity(
    spark: SparkSession,
    input_dir: str,
    *,
    alternatives: Mapping[str, Mapping[str, float]] = ALTERNATIVE_WEIGHTS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare segments under alternative dimension weights. The ``base`` scenario uses the configured weights."""
    rules = settings.health
    features = account_features(
        load_companies(spark, input_dir),
        load_months(spark, input_dir),
        rules.recent_months,
    )
    scenarios = {
        "base": rules.weights,
        **{name: HealthWeights(**weights) for name, weights in alternatives.items()},
    }
    return health_reports.weight_sensitivity(
        with_health(features, rules), scenarios, rules
    )


def account_cards(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Format each account's key metrics as text for call sheets and account tools."""
    return health_reports.account_cards(load_health(spark, input_dir, settings))
