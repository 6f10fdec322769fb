"""Business acceptance checks for a trained churn model and the accompanying health scores."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, Row

from seatwise.model import evaluation
from seatwise.model.split import TEST_FOLD
from seatwise.model.training import Trained
from seatwise.operators.action_reports import risk_by_segment
from seatwise.operators.health import SEGMENTS
from seatwise.operators.health_reports import (
    validate_scores_against_churn,
    segment_summary,
)
from seatwise.session import map_concurrently, create_literal_df
from seatwise.sources.schemas import ACCEPTANCE_CHECKS

# Expected coefficient signs: 1 if higher values should increase churn risk, -1 if they should decrease it.
EXPECTED_SIGNS = {
    "seat_utilization": -1,
    "avg_features_used": -1,
    "avg_resolution_hours": 1,
    "sla_breach_rate": 1,
    "avg_payment_delay": 1,
    "payment_failures": 1,
    "usage_trend_pct": -1,
}


def run_acceptance_checks(trained: Trained, scored_df: DataFrame) -> DataFrame:
    """Return one row per check with its sample size, metric value and pass/fail result. A missing value fails.

    Coefficients must have the expected signs, the held-out AUC must meet its target, and health must correlate
    with churn as expected. Churn rate and predicted probability must both decrease from each segment to the next.
    """
    spark = scored_df.sparkSession
    summaries = [
        trained.model.importance(spark),
        evaluation.metrics(trained.held_out(), trained.rules.target_auc),
        validate_scores_against_churn(scored_df),
        segment_summary(scored_df),
        risk_by_segment(scored_df),
    ]
    importances, (test_metrics,), (validation,), segment_churn, segment_risk = (
        map_concurrently(spark, lambda summary: summary.collect(), summaries)
    )
    n_training = trained.cells.without(TEST_FOLD).class_sizes.total()
    n_total = trained.cells.class_sizes.total()
    rows = [
        (
            f"sign_{row.feature}",
            n_training,
            row.coefficient,
            row.coefficient * EXPECTED_SIGNS[row.feature] > 0,
        )
        for row in importances
        if row.feature in EXPECTED_SIGNS
    ]
    rows += [
        (
            "test_auc",
            test_metrics.n_test,
            test_metrics.roc_auc,
            test_metrics.meets_target,
        ),
        (
            "health_correlation",
            n_total,
            validation.correlation,
            validation.in_expected_range,
        ),
        (
            "churn_gradient",
            n_total,
            *_check_monotonic_decrease(segment_churn, "churn_rate"),
        ),
        (
            "probability_gradient",
            n_total,
            *_check_monotonic_decrease(segment_risk, "mean_probability"),
        ),
    ]
    return create_literal_df(spark, rows, ACCEPTANCE_CHECKS.schema).coalesce(1)


def _check_monotonic_decrease(
    segments: list[Row], metric: str
) -> tuple[float | None, bool]:
    """Return the metric's smallest decrease between adjacent segments, to three decimals, and whether it is positive."""
    by_segment = {row.health_segment: row[metric] for row in segments}
    if len(by_segment) < len(SEGMENTS):
        return None, False
    min_decrease = round(
        min(
            by_segment[worse] - by_segment[better]
            for worse, better in pairwise(SEGMENTS)
        ),
        3,
    )
    return min_decrease, min_decrease > 0
