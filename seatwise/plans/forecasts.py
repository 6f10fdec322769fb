"""Forecasting jobs that train the churn model on point-in-time snapshots from an earlier month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from seatwise.model.forecasting import (
    compute_expected_losses,
    forecast,
    build_snapshot,
    score_upsell,
)
from seatwise.operators import revenue
from seatwise.operators.accounts import is_active
from seatwise.operators.agreements import with_seats_as_of
from seatwise.operators.expansion import ACTION_INPUTS
from seatwise.operators.health import build_health_table
from seatwise.operators.ranking import roc_auc
from seatwise.plans.stages import load_companies, load_months
from seatwise.plans.text_reports import publish_summaries
from seatwise.session import checkpointed, map_concurrently
from seatwise.settings import DEFAULTS, Settings
from seatwise.sources.folders import resolve_output_folder
from seatwise.sources.schemas import BILLING, PLAN_HISTORY

BACKTEST_REPORT = "backtest_report.txt"
EXPANSION_REPORT = "expansion_backtest_report.txt"


def churn_forecast_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    horizon: int = 6,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backtest the churn model on the calendar's last ``horizon`` months, training on the preceding period.

    Returns each account's actual outcome and predicted probability, and reports the forecast's AUC.
    """
    folder = resolve_output_folder(spark, input_dir, output_dir)
    companies = load_companies(spark, input_dir)
    months = load_months(spark, input_dir)
    train_month = settings.calendar.month(-2 * horizon)
    test_month = settings.calendar.month(-horizon)
    snapshots = [
        build_snapshot(companies, months, month, horizon, settings).select(
            "company_id", "churned_later", *settings.model.features
        )
        for month in (train_month, test_month)
    ]
    predictions = forecast(
        *map_concurrently(spark, checkpointed, snapshots), settings.model
    )
    auc = roc_auc(
        predictions.dropna(subset="probability"),
        col("probability"),
        col("churned_later") == 1,
    )
    publish_summaries(
        {f"Trained on {train_month:%Y-%m}, tested on {test_month:%Y-%m}": auc},
        folder / BACKTEST_REPORT,
    )
    return predictions.select("company_id", "churned_later", "probability")


def expected_churn_loss(
    spark: SparkSession,
    input_dir: str,
    *,
    horizon: int = 6,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate the accounts and revenue that each health segment will lose in the next ``horizon`` months.

    The standard model's probabilities are inflated by class balancing and look-ahead bias, so they are unsuitable
    for budgeting. This model avoids both and trains on the latest period with known outcomes. It scores
    every active account in the health table, so the segment totals match the active portfolio.
    """
    companies = load_companies(spark, input_dir)
    months = load_months(spark, input_dir)
    train_snapshot = build_snapshot(
        companies, months, settings.calendar.month(-horizon), horizon, settings
    )
    current_health = build_health_table(
        companies.filter(is_active()), months, settings.health
    )
    return compute_expected_losses(
        forecast(train_snapshot, current_health, settings.model, balanced=False)
    )


def expansion_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    horizon: int = 6,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flag upsell targets as of ``horizon`` months ago and compare their invoiced revenue growth with other accounts.

    Scores, seats and the churn model are all as of that month. Returns each account in that snapshot with
    its revenue before and after, and reports growth for flagged and unflagged accounts.
    """
    folder = resolve_output_folder(spark, input_dir, output_dir)
    calendar = settings.calendar
    companies = load_companies(spark, input_dir)
    months = load_months(spark, input_dir)
    plans = load_months(spark, input_dir, PLAN_HISTORY)
    as_of_month = calendar.month(-horizon)
    columns = sorted(
        {
            "company_id",
            "seats_licensed",
            "churned_later",
            *settings.model.features,
            *ACTION_INPUTS,
        }
    )
    snapshots = [
        build_snapshot(
            with_seats_as_of(companies, plans, month), months, month, horizon, settings
        ).select(columns)
        for month in (calendar.month(-2 * horizon), as_of_month)
    ]
    predictions = forecast(
        *map_concurrently(spark, checkpointed, snapshots), settings.model
    )
    upsell_scores = score_upsell(predictions, settings.expansion)
    monthly_revenue = revenue.monthly_revenue(
        companies, load_months(spark, input_dir, BILLING), calendar
    )
    revenue_change = revenue.compare_revenue_between_months(
        monthly_revenue, as_of_month, calendar.last_month
    )
    accounts = checkpointed(
        upsell_scores.join(revenue_change, "company_id", "left").fillna(
            0, ["revenue_before", "revenue_after"]
        )
    )

    growth_by_flag = revenue.summarize_growth_by_group(accounts, "expansion_flag")
    title = f"Invoices from {as_of_month:%Y-%m} to {calendar.last_month:%Y-%m}"
    publish_summaries(
        {title: growth_by_flag.orderBy("expansion_flag")}, folder / EXPANSION_REPORT
    )
    growth_lookup = broadcast(growth_by_flag.drop("n_accounts"))
    joined = accounts.join(growth_lookup, "expansion_flag", "left")
    return joined.select(*accounts.columns, "group_growth", "group_grown_share")
