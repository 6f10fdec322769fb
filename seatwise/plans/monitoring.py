"""Input monitoring jobs: data volume, data quality and feed delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from seatwise.operators import quality, sketches
from seatwise.operators.accounts import portfolio_summary
from seatwise.operators.relational import merge_summaries, union_with_label
from seatwise.plans.stages import load_companies, load_months
from seatwise.session import map_concurrently
from seatwise.settings import DEFAULTS, Settings
from seatwise.sources.inputs import read_feeds, read_table
from seatwise.sources.schemas import USAGE


def source_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the inputs in one row: row counts, overall churn, mean revenue and a sample account."""
    portfolio = portfolio_summary(load_companies(spark, input_dir))
    feeds = {
        f"{feed.topic}_rows": df for feed, df in read_feeds(spark, input_dir).items()
    }
    summary = merge_summaries(
        portfolio, *[df.agg(count("*").alias(name)) for name, df in feeds.items()]
    )
    count_column, *other_columns = portfolio.columns
    return summary.select(count_column, *feeds, *other_columns)


def input_quality_audit(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows that violate the key, range and label constraints that scoring assumes."""
    return quality.run_quality_checks(
        load_companies(spark, input_dir),
        read_feeds(spark, input_dir),
        settings.lifecycle,
    )


def repair_account_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """List unmatched account IDs, whose feed rows scoring ignores, and suggest corrections."""
    return quality.find_unmatched_ids(
        load_companies(spark, input_dir), read_feeds(spark, input_dir)
    )


def history_gaps(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the ranges of months missing from each feed within each account's lifetime."""
    return quality.find_month_gaps(
        load_companies(spark, input_dir),
        read_feeds(spark, input_dir),
        settings.calendar,
    )


def feed_lateness(
    spark: SparkSession, input_dir: str, *, grace_days: int = 7
) -> DataFrame:
    """Report how much of each month's data arrived too late for the first weekly run or was restated."""
    feeds = read_feeds(spark, input_dir)
    return union_with_label(
        "table_name",
        {
            feed.name: quality.summarize_late_arrivals(df, grace_days)
            for feed, df in feeds.items()
        },
    )


def approx_metric_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate monthly quartiles of the raw metrics to detect outdated scoring thresholds."""
    return sketches.measure_quartiles(load_months(spark, input_dir))


def approx_active_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts that used the product in each month, quarter and year."""
    return sketches.estimate_active_accounts(read_table(spark, input_dir, USAGE))


def approx_heavy_senders(
    spark: SparkSession, input_dir: str, *, min_share: float = 0.02
) -> DataFrame:
    """Find each feed's heavy hitters: accounts with a large share of its delivered rows."""
    feeds = read_feeds(spark, input_dir)
    heavy_hitters = map_concurrently(
        spark, lambda df: sketches.find_heavy_hitters(df, min_share), feeds.values()
    )
    return union_with_label(
        "table_name", {feed.name: df for feed, df in zip(feeds, heavy_hitters)}
    )
