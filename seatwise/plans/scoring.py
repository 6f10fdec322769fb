"""The scoring job, which builds the health table from accounts and monthly feeds, and its intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwise.operators import features, health_reports
from seatwise.operators.accounts import is_active
from seatwise.plans.stages import load_companies, load_health, load_months
from seatwise.plans.text_reports import publish_summaries
from seatwise.session import run_concurrently
from seatwise.settings import DEFAULTS, Settings
from seatwise.sources.files import write_csv, write_parquet
from seatwise.sources.folders import resolve_output_folder
from seatwise.sources.schemas import BILLING, FEATURES, SUPPORT, USAGE

HEALTH_TABLE = "features_health.csv"
# Multiline CSV is not splittable and cannot be pruned, so downstream stages and reports read a Parquet copy.
HEALTH_COPY = "features_health.parquet"
HEALTH_REPORT = "health_report.txt"


def features_health(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score every account from 0 to 100, write the health table and publish a summary report.

    The report covers the score distribution, segments, validation against actual churn and revenue at
    risk. Returns the table as written.
    """
    folder = resolve_output_folder(spark, input_dir, output_dir)
    health = write_parquet(
        load_health(spark, input_dir, settings), folder / HEALTH_COPY
    )
    summaries = {
        "Score distribution": health_reports.score_distribution(health),
        "Segments": health_reports.segment_summary(health),
        "Score against churn": health_reports.validate_scores_against_churn(health),
        "Revenue at risk": health_reports.revenue_at_risk(health),
    }
    stored, _ = run_concurrently(
        spark,
        lambda: write_csv(health, folder / HEALTH_TABLE),
        lambda: publish_summaries(summaries, folder / HEALTH_REPORT),
    )
    return stored


def account_features(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each account's seven recent-activity features, unrounded."""
    companies = load_companies(spark, input_dir)
    months = load_months(spark, input_dir)
    return features.account_features(
        companies, months, settings.health.recent_months
    ).select("company_id", *FEATURES)


def recent_usage_rows(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the usage rows in each account ID's scoring window, ranked from most recent."""
    return features.recent_usage(
        load_months(spark, input_dir, USAGE), settings.health.recent_months
    )


def usage_features(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate recent product usage and the active user trend per account ID."""
    return features.usage_summary(
        load_months(spark, input_dir, USAGE), settings.health.recent_months
    )


def support_features(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate recent tickets, resolution time and SLA breaches per account ID."""
    return features.support_summary(
        load_months(spark, input_dir, SUPPORT), settings.health.recent_months
    )


def billing_features(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate recent payment delays and failures per account ID."""
    return features.billing_summary(
        load_months(spark, input_dir, BILLING), settings.health.recent_months
    )


def score_coverage(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report feature coverage per active account to gauge score reliability, as missing data gets a perfect score."""
    active = load_companies(spark, input_dir).filter(is_active())
    months = load_months(spark, input_dir)
    return features.compute_feature_coverage(
        active, months, settings.health.recent_months, settings.calendar.last_month
    )
