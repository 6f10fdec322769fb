"""Jobs that build and analyse the monthly history of account health."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from seatwise.operators import history, replay, trends
from seatwise.operators.accounts import has_churned, is_active
from seatwise.operators.deliveries import union_deliveries
from seatwise.operators.health import to_health_schema
from seatwise.operators.lifecycle import with_lifetime
from seatwise.plans.stages import is_stored, load_companies, load_months
from seatwise.session import run_concurrently
from seatwise.settings import DEFAULTS, Settings
from seatwise.sources.files import read_parquet, create_overwrite_writer, write_parquet
from seatwise.sources.folders import resolve_output_folder
from seatwise.sources.inputs import read_feeds, read_table
from seatwise.sources.schemas import (
    DETAILED_HISTORY,
    FEEDS,
    HEALTH_HISTORY,
    HISTORY_ACCOUNTS,
    PLAN_HISTORY,
)

HISTORY_TABLE = "health_history.parquet"
HISTORY_ACCOUNTS_TABLE = "history_accounts.parquet"


def monthly_health_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    month: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write every account's score for each month of its lifetime, partitioned by month.

    If ``month`` is given, only that partition is recomputed and overwritten. Returns the full stored history.
    Health dimensions and account lifetimes are also written, so history reports can use the output folder as input.
    """
    folder = resolve_output_folder(spark, input_dir, output_dir)
    companies = load_companies(spark, input_dir)
    table = folder / HISTORY_TABLE

    def write_scores() -> None:
        if month is None:
            scores = to_health_schema(
                _load_history(spark, input_dir, settings), "month"
            ).select(DETAILED_HISTORY.columns)
            # Rebalance to avoid small files and to split oversized month partitions across several files.
            create_overwrite_writer(
                scores.hint("rebalance", "month"), table, "month"
            ).parquet(table.path)
        else:
            month_start = month.replace(day=1)
            months = load_months(spark, input_dir)
            scores = history.health_as_of(
                companies, months, month_start, settings.health, settings.calendar
            )
            columns = [name for name in DETAILED_HISTORY.columns if name != "month"]
            write_parquet(scores.select(columns), table / f"month={month_start}")

    accounts = companies.select(HISTORY_ACCOUNTS.columns)
    run_concurrently(
        spark,
        write_scores,
        lambda: write_parquet(accounts, folder / HISTORY_ACCOUNTS_TABLE),
    )
    return read_parquet(table, HEALTH_HISTORY.schema).select(HEALTH_HISTORY.columns)


def health_score_changes(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each active account's latest month-over-month score change by health dimension."""
    active = load_companies(spark, input_dir).filter(is_active())
    calendar = settings.calendar
    last_two_months = [calendar.month(-1), calendar.last_month]
    scores = history.health_in_months(
        active,
        load_months(spark, input_dir),
        last_two_months,
        settings.health,
        calendar,
    )
    return history.score_changes(scores, calendar.last_month, settings.health.weights)


def weekly_alert_replay(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay every Monday's run on point-in-time data to show when At-Risk alerts were raised and cleared.

    Unlike the monthly history, this has no look-ahead bias: a correction only affects runs after its load
    time, and seat counts come from the plan history as of each run.
    """
    feeds = read_feeds(spark, input_dir, [*FEEDS, PLAN_HISTORY])
    return replay.find_alert_periods(
        replay.weekly_scores(load_companies(spark, input_dir), feeds, settings.health)
    )


def segment_transitions(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate accounts and revenue by month-over-month segment transition, including no change and churn."""
    return history.transitions(
        _load_history(spark, input_dir, settings), settings.calendar
    )


def forward_churn_by_segment(
    spark: SparkSession,
    input_dir: str,
    *,
    horizon: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each segment's churn rate over the next ``horizon`` months to validate it as an early warning."""
    return history.forward_churn(
        _load_history(spark, input_dir, settings), settings.calendar, horizon
    )


def warning_lead_time(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the lead time of the At-Risk warning, in months, for each churned account."""
    return history.compute_warning_lead_times(
        _load_history(spark, input_dir, settings, only=has_churned())
    )


def churn_lead_up(
    spark: SparkSession,
    input_dir: str,
    *,
    months_back: int = 6,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare the health dimensions of churned and retained accounts in the months before churn."""
    return trends.compute_pre_churn_trends(
        _load_history(spark, input_dir, settings), months_back
    )


def health_drift(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag months in which a health dimension's distribution drifted enough to warrant a rule and model review."""
    return trends.compute_dimension_drift(_load_history(spark, input_dir, settings))


def segment_forecast(
    spark: SparkSession,
    input_dir: str,
    *,
    months_ahead: int = 12,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Project currently active accounts and their revenue forward using historical segment transition rates."""
    return history.project_segments(
        _load_history(spark, input_dir, settings), settings.calendar, months_ahead
    )


def _load_history(
    spark: SparkSession, input_dir: str, settings: Settings, only: Column | None = None
) -> DataFrame:
    """Read the stored health history, or compute it from the feeds. ``only`` optionally filters the accounts."""
    has_history = is_stored(spark, input_dir, DETAILED_HISTORY)
    companies = (
        read_table(spark, input_dir, HISTORY_ACCOUNTS)
        if has_history
        else load_companies(spark, input_dir)
    )
    accounts = companies if only is None else companies.filter(only)
    if has_history:
        lifetimes = with_lifetime(accounts, settings.calendar)
        monthly_scores = read_table(spark, input_dir, DETAILED_HISTORY).join(
            lifetimes, "company_id"
        )
        return monthly_scores.filter(
            col("month").between(col("signup_date"), col("final_month"))
        )
    deliveries = union_deliveries(read_feeds(spark, input_dir))
    return history.health_history(
        accounts, deliveries, settings.health, settings.calendar
    )
