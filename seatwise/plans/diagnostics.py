"""Diagnostic reports for maintainers of the churn model and its features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seatwise.model import collinearity, evaluation, validation
from seatwise.model.clustering import with_clusters
from seatwise.model.training import fit_per_group
from seatwise.operators.health import DIMENSIONS
from seatwise.plans.stages import load_health, load_model
from seatwise.session import checkpointed
from seatwise.settings import DEFAULTS, Settings
from seatwise.sources.schemas import FEATURES

COMPANY_SIZES = ("SMB", "Mid", "Enterprise")


def feature_correlations(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise correlations between the seven features."""
    correlations = collinearity.compute_correlations(
        load_health(spark, input_dir, settings), list(FEATURES)
    )
    return correlations.filter(col("feature_a") != col("feature_b"))


def feature_vif(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute variance inflation factors (VIF) for all seven features and for the subset used by the model."""
    feature_sets = {"candidates": list(FEATURES), "model": settings.model.features}
    return collinearity.compute_vif(
        load_health(spark, input_dir, settings), feature_sets
    )


def prune_collinear_features(
    spark: SparkSession,
    input_dir: str,
    *,
    max_vif: float = 2.5,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Iteratively drop the most collinear feature until the rest are within ``max_vif``, for interpretability."""
    return collinearity.prune(
        load_health(spark, input_dir, settings), list(FEATURES), max_vif
    )


def churn_cross_validation(
    spark: SparkSession,
    input_dir: str,
    *,
    c_values: Sequence[float] = (0.001, 0.01, 0.1, 0.5, 10),
    n_folds: int = 5,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run cross-validation to compare regularization strengths and measure AUC variability."""
    return validation.cross_validate(
        load_health(spark, input_dir, settings), c_values, n_folds, settings.model
    )


def churn_threshold_sweep(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the flagged test accounts and true positives at each churn probability threshold."""
    return evaluation.threshold_sweep(load_model(spark, input_dir, settings).held_out())


def churn_calibration(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare predicted and observed churn to show how much class balancing overstates risk."""
    return evaluation.compute_calibration(
        load_model(spark, input_dir, settings).held_out()
    )


def churn_model_comparison(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the small, explainable model's ranking performance with a larger feature set and a random forest."""
    return validation.compare_models(
        load_health(spark, input_dir, settings), list(FEATURES), settings.model
    )


def churn_drivers_by_size(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit one model per company size to check whether churn drivers differ between small and large accounts."""
    return fit_per_group(
        load_health(spark, input_dir, settings),
        "company_size",
        COMPANY_SIZES,
        settings.model,
    )


def account_clusters(
    spark: SparkSession, input_dir: str, *, k: int = 3, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster accounts by their health dimensions to cross-check the rule-based segments."""
    health = load_health(spark, input_dir, settings)
    accounts = checkpointed(
        health.select(
            "company_id", "health_segment", "health_score", *DIMENSIONS.values()
        )
    )
    clustered = with_clusters(accounts, k, settings.model.seed)
    return clustered.select("company_id", "health_segment", "cluster_no", "distance")
