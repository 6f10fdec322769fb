"""Reports that combine health scores with the churn model to find upsell opportunities and prioritize outreach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwise.operators import action_reports
from seatwise.operators.accounts import is_active
from seatwise.operators.features import recent_usage
from seatwise.operators.health import DIMENSIONS
from seatwise.operators.seats import find_seat_mismatches
from seatwise.plans.stages import (
    load_companies,
    load_final_with_model,
    load_final,
    load_months,
)
from seatwise.plans.text_reports import publish_summaries
from seatwise.settings import DEFAULTS, Settings
from seatwise.sources.files import write_parquet
from seatwise.sources.folders import resolve_output_folder
from seatwise.sources.inputs import read_table
from seatwise.sources.schemas import COMPANY_UPDATES, USAGE

EXPLANATIONS_TABLE = "account_explanations.parquet"
QUADRANT_REPORT = "active_quadrants_report.txt"


def executive_overview(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return mean health, churn, revenue at risk and upsell revenue in one row."""
    return action_reports.overview(
        load_final(spark, input_dir, settings, "health_segment")
    )


def expansion_components(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each account's expansion score into its five components."""
    return action_reports.expansion_score_breakdown(
        load_final(spark, input_dir, settings), settings.expansion
    )


def expansion_summary(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the count and revenue of upsell-ready accounts, and the score distribution."""
    return action_reports.upsell_summary(load_final(spark, input_dir, settings))


def quadrant_summary(
    spark: SparkSession,
    input_dir: str,
    *,
    active_only: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarize accounts, revenue and churn by action quadrant.

    With ``active_only``, churned accounts are excluded, so only revenue that can still be retained is counted.
    """
    accounts = load_final(spark, input_dir, settings)
    return action_reports.summarize_by_quadrant(
        accounts.filter(is_active()) if active_only else accounts
    )


def probability_by_segment(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize churn probability by health segment to check that the model agrees with the rule-based segments."""
    return action_reports.risk_by_segment(
        load_final(spark, input_dir, settings, "health_segment")
    )


def churn_risk_reasons(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the active accounts most likely to churn, each with its top risk driver."""
    accounts, model = load_final_with_model(spark, input_dir, settings)
    return action_reports.riskiest_accounts(
        accounts, model.contributions(), settings.lists.riskiest_accounts
    )


def active_account_explanations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write per-feature churn risk contributions and a quadrant report, both for active accounts only."""
    folder = resolve_output_folder(spark, input_dir, output_dir)
    accounts, model = load_final_with_model(spark, input_dir, settings)
    explanations = action_reports.explain_churn_predictions(
        accounts, model.intercept, model.contributions()
    )
    stored = write_parquet(explanations, folder / EXPLANATIONS_TABLE)
    quadrants = stored.select(
        "action_quadrant", "quadrant_accounts", "quadrant_mrr"
    ).distinct()
    publish_summaries(
        {"Active accounts by quadrant": quadrants.orderBy("action_quadrant")},
        folder / QUADRANT_REPORT,
    )
    return stored


def expansion_targets(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the top upsell targets."""
    accounts = load_final(spark, input_dir, settings, "company_name", "plan_tier")
    return action_reports.upsell_targets(accounts, settings.lists.upsell_targets)


def account_action_list(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the accounts to contact this week in each quadrant, with the reason for outreach."""
    accounts = load_final(
        spark, input_dir, settings, "company_name", *DIMENSIONS.values()
    )
    return action_reports.contact_list(accounts, settings.lists.contacts_per_quadrant)


def action_outcomes(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the quadrants and upsell flags against churn, expansion and contraction in later account updates."""
    updates = read_table(spark, input_dir, COMPANY_UPDATES)
    return action_reports.summarize_action_outcomes(
        load_final(spark, input_dir, settings),
        load_companies(spark, input_dir),
        updates,
    )


def seat_adjustments(
    spark: SparkSession,
    input_dir: str,
    *,
    idle_below: float = 0.5,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List active accounts that consistently use more seats than licensed, or far fewer, with the MRR impact."""
    active_accounts = load_companies(spark, input_dir).filter(is_active())
    n_months = settings.health.recent_months
    return find_seat_mismatches(
        active_accounts,
        recent_usage(load_months(spark, input_dir, USAGE), n_months),
        n_months,
        idle_below,
    )
