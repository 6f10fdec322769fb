"""Account lifecycle and revenue jobs: cohorts, cancellations, pricing and revenue movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwise.operators import cohorts, lifecycle, revenue
from seatwise.operators.accounts import compare_with_list_price
from seatwise.operators.agreements import reconcile_billing
from seatwise.operators.deliveries import union_deliveries
from seatwise.plans.stages import load_companies, load_months
from seatwise.settings import DEFAULTS, Settings
from seatwise.sources.files import write_parquet
from seatwise.sources.folders import resolve_output_folder
from seatwise.sources.inputs import read_feeds, read_table
from seatwise.sources.schemas import (
    ACCOUNT_MONTH_KEY,
    BILLING,
    CANCELLATIONS,
    CHURN_LABEL,
    PLAN_HISTORY,
    PLAN_PRICES,
    USAGE,
)

RELABELLED_COMPANIES = "relabelled_companies.parquet"


def account_month_spine(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a date spine with one row per account for each month of its lifetime."""
    return lifecycle.month_spine(load_companies(spark, input_dir), settings.calendar)


def signup_cohort_retention(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute account and revenue retention over time for each monthly signup cohort."""
    return lifecycle.cohort_retention(
        load_companies(spark, input_dir), settings.calendar
    )


def survival_by_tier(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute survival curves by plan tier, accounting for right-censored accounts."""
    return lifecycle.compute_survival_curves(
        load_companies(spark, input_dir), "plan_tier", settings.calendar
    )


def churn_pressure(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each account's rule-based monthly churn hazard from engagement, support and payment metrics."""
    companies = load_companies(spark, input_dir)
    months = load_months(spark, input_dir)
    return lifecycle.compute_monthly_churn_hazard(companies, months, settings.lifecycle)


def truncate_at_cancellation(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Drop each account's usage rows after the month of its first valid cancellation."""
    companies = load_companies(spark, input_dir)
    months = load_months(spark, input_dir, USAGE)
    cancellations = read_table(spark, input_dir, CANCELLATIONS)
    truncated_usage = lifecycle.cut_off_at_cancellation(
        companies, months, cancellations, settings.lifecycle
    )
    return truncated_usage.select(*ACCOUNT_MONTH_KEY, *USAGE.measures, "end_month")


def derive_churn_labels(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Derive churn labels from cancellation notices, write the relabelled accounts and flag changed labels."""
    folder = resolve_output_folder(spark, input_dir, output_dir)
    cancellations = read_table(spark, input_dir, CANCELLATIONS)
    relabelled = lifecycle.label_from_cancellations(
        load_companies(spark, input_dir), cancellations, settings.lifecycle
    )
    stored = write_parquet(relabelled, folder / RELABELLED_COMPANIES)
    return stored.select(
        "company_id", *CHURN_LABEL, "notice_id", "reason", "label_changed"
    )


def list_price_mrr(
    spark: SparkSession, input_dir: str, *, band_pct: int = 15
) -> DataFrame:
    """Identify accounts whose MRR is outside the ``band_pct`` tolerance around the list price of their seats."""
    prices = read_table(spark, input_dir, PLAN_PRICES)
    return compare_with_list_price(load_companies(spark, input_dir), prices, band_pct)


def cohort_priors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each account's prior probabilities of being healthy, declining or problematic, given size and tier."""
    priors = cohorts.with_priors(load_companies(spark, input_dir))
    return priors.select("company_id", *[f"p_{cohort}" for cohort in cohorts.COHORTS])


def assign_cohort(spark: SparkSession, input_dir: str, *, seed: int = 42) -> DataFrame:
    """Sample a cohort for each account from its priors, deterministically for a given ``seed``."""
    priors = cohorts.with_priors(load_companies(spark, input_dir))
    return cohorts.with_cohort(priors, seed).select("company_id", "cohort")


def mrr_movements(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each month's MRR change into new business, expansion, contraction and churn."""
    return revenue.compute_revenue_bridge(
        _load_revenue(spark, input_dir, settings), settings.calendar
    )


def revenue_retention(
    spark: SparkSession,
    input_dir: str,
    *,
    span_months: int = 12,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute monthly gross and net revenue retention to show whether upsells offset churn."""
    return revenue.compute_revenue_retention(
        _load_revenue(spark, input_dir, settings), settings.calendar, span_months
    )


def billing_reconciliation(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile invoices against contracted revenue to find underbilling and overbilling."""
    deliveries = union_deliveries(read_feeds(spark, input_dir, [BILLING, PLAN_HISTORY]))
    return reconcile_billing(
        load_companies(spark, input_dir), deliveries, settings.calendar
    )


def _load_revenue(spark: SparkSession, input_dir: str, settings: Settings) -> DataFrame:
    companies = load_companies(spark, input_dir)
    months = load_months(spark, input_dir, BILLING)
    return revenue.monthly_revenue(companies, months, settings.calendar)
