"""Recent-activity features, computed from each account's latest months in each feed.

"Latest" means the latest months present in a feed, regardless of age or gaps, so an account that churned
long ago is scored on its own final months.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from seatwise.functions.aggregates import total
from seatwise.functions.logic import any_of
from seatwise.functions.months import month_diff
from seatwise.functions.numeric import relative_change, safe_ratio
from seatwise.operators.deliveries import (
    delivered,
    get_available_feeds,
    get_available_measures,
)
from seatwise.operators.relational import alias_columns
from seatwise.sources.schemas import (
    ACCOUNT_MONTH_KEY,
    BILLING,
    FEEDS,
    SUPPORT,
    USAGE,
    Feed,
)


def recent_months(months: DataFrame, n: int) -> DataFrame:
    """Keep each account's ``n`` latest months per feed, ranked from 1 in ``<topic>_recency``.

    Feeds have different gaps, so if a month is recent for only some feeds, the other feeds' values are set to null.
    """
    return recent_months_by_group(months.repartition("company_id"), n, [])


def recent_months_by_group(
    months: DataFrame, n: int, within: Sequence[str]
) -> DataFrame:
    """Compute ``recent_months`` per account and the extra grouping columns in ``within``."""
    feeds = get_available_feeds(months)
    # IDs share a common prefix, which makes them slow to sort. Sorting by their hash first resolves most comparisons.
    account_window = Window.partitionBy(xxhash64("company_id"), "company_id", *within)
    recency_window = account_window.orderBy(desc("month")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    recency = {
        _recency_column_name(feed): count(feed.version).over(recency_window)
        for feed in feeds
    }
    ranked = months.withColumns(recency)
    masked_columns = {
        name: _value_if_recent(name, feed, n)
        for feed in feeds
        for name in (*get_available_measures(months, feed), feed.version)
    }
    return ranked.filter(any_of(col(name) <= n for name in recency)).withColumns(
        masked_columns
    )


@cache
def activity(feed: Feed) -> Mapping[str, Column]:
    """Return the aggregate expressions that summarize a feed's recent months. They also work over a window frame."""
    if feed is USAGE:
        month = when(delivered(USAGE), col("month"))
        return {
            "avg_active_users": avg("active_users"),
            "avg_logins": avg("logins"),
            "avg_features_used": avg("features_used"),
            "avg_key_actions": avg("key_action_count"),
            "first_active_users": min_by("active_users", month),
            "last_active_users": max_by("active_users", month),
        }
    if feed is SUPPORT:
        # Sum as doubles so that a single extreme count cannot overflow and fail scoring for all accounts.
        return {
            "avg_resolution_hours": avg("avg_resolution_hours"),
            "tickets": F.sum(col("tickets_raised").cast("double")),
            "breaches": F.sum(col("tickets_breached_sla").cast("double")),
        }
    return {
        "avg_payment_delay": avg("payment_delay_days"),
        "payment_failures": F.sum("payment_failed"),
    }


def activity_from_structs(feed: Feed, months: Sequence[Column]) -> Mapping[str, Column]:
    """Compute the ``activity`` metrics the features need from a row's nullable month structs, given newest first."""

    def sum_field(name: str) -> Column:
        return sum(zeroifnull(month[name].cast("double")) for month in months)

    def avg_field(name: str) -> Column:
        return try_divide(
            sum_field(name),
            sum(month[name].isNotNull().cast("int") for month in months),
        )

    if feed is USAGE:
        first = last = when(months[0]["month"].isNotNull(), months[0]["active_users"])
        for month in months[1:]:
            first = when(month["month"].isNotNull(), month["active_users"]).otherwise(
                first
            )
        means = {
            "avg_active_users": avg_field("active_users"),
            "avg_features_used": avg_field("features_used"),
        }
        return {**means, "first_active_users": first, "last_active_users": last}
    if feed is SUPPORT:
        sums = {
            "tickets": sum_field("tickets_raised"),
            "breaches": sum_field("tickets_breached_sla"),
        }
        return {"avg_resolution_hours": avg_field("avg_resolution_hours"), **sums}
    return {
        "avg_payment_delay": avg_field("payment_delay_days"),
        "payment_failures": sum_field("payment_failed").cast("long"),
    }


def summarize_activity(
    months: DataFrame, *extra_aggregates: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate every feed's ``activity`` per company ID, reusing the partitioning from ``recent_months``."""
    aggregates = [
        column
        for feed in get_available_feeds(months)
        for column in alias_columns(activity(feed))
    ]
    return months.groupBy("company_id", *within).agg(*aggregates, *extra_aggregates)


def rolling_activity(months: DataFrame, n: int) -> DataFrame:
    """Add each feed's rolling ``activity`` over its ``n`` latest months up to and including each account-month.

    Each feed's deliveries get a sequence number, and the window uses a range frame over it rather than a row frame.
    A month missing from the feed has the same sequence number, and therefore the same metrics, as the previous month.
    """
    account_window = Window.partitionBy("company_id")
    running_window = account_window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    numbered = months.withColumns(
        {f"{feed.topic}_no": count(feed.version).over(running_window) for feed in FEEDS}
    )
    rolling_columns = {}
    for feed in FEEDS:
        rolling_window = account_window.orderBy(desc(f"{feed.topic}_no")).rangeBetween(
            0, n - 1
        )
        rolling_columns |= {
            name: aggregate.over(rolling_window)
            for name, aggregate in activity(feed).items()
        }
    return numbered.withColumns(rolling_columns)


def with_features(accounts: DataFrame) -> DataFrame:
    """Derive the seven features from the ``activity`` columns and ``seats_licensed``, defaulting to 0."""
    return accounts.withColumns(dict(_feature_expressions()))


def account_features(companies: DataFrame, months: DataFrame, n: int) -> DataFrame:
    """Return every account with its unrounded features. Months with no matching account are ignored."""
    return with_features(
        companies.join(
            summarize_activity(recent_months(months, n)), "company_id", "left"
        )
    )


def recent_usage(months: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` latest usage rows per company ID, with ``recency`` 1 for the newest."""
    recency = col(_recency_column_name(USAGE)).cast("int").alias("recency")
    return _get_recent_feed_months(months, USAGE, n).select(
        *ACCOUNT_MONTH_KEY, recency, *USAGE.measures
    )


def usage_summary(months: DataFrame, n: int) -> DataFrame:
    """Summarize recent mean product usage and the active user trend per company ID."""
    summary = summarize_activity(_get_recent_feed_months(months, USAGE, n), _n_months())
    return summary.select(
        "company_id",
        "n_months",
        *activity(USAGE),
        _usage_trend().alias("usage_trend_pct"),
    )


def support_summary(months: DataFrame, n: int) -> DataFrame:
    """Summarize recent ticket counts, mean monthly resolution time and SLA breach rate per company ID."""
    counts = {
        "total_tickets": total("tickets_raised"),
        "total_breached": total("tickets_breached_sla"),
    }
    summary = summarize_activity(
        _get_recent_feed_months(months, SUPPORT, n), _n_months(), *alias_columns(counts)
    )
    breach_rate = _breach_rate().alias("sla_breach_rate")
    return summary.select(
        "company_id", "n_months", "avg_resolution_hours", *counts, breach_rate
    )


def billing_summary(months: DataFrame, n: int) -> DataFrame:
    """Summarize recent mean payment delay and failed payment count per company ID."""
    summary = summarize_activity(
        _get_recent_feed_months(months, BILLING, n),
        _n_months(),
        F.max("month").alias("last_month"),
    )
    failures = zeroifnull("payment_failures").alias("payment_failures")
    return summary.select(
        "company_id", "n_months", "last_month", "avg_payment_delay", failures
    )


def compute_feature_coverage(
    companies: DataFrame, months: DataFrame, n: int, as_of: date
) -> DataFrame:
    """Report the completeness and freshness of each account's feature inputs per feed, with an overall ``verdict``.

    Of a feed's ``n`` latest months used for scoring, only those with all required measures are counted.
    ``<topic>_months_behind`` is the age of the newest complete month, or null if there is none. The verdict is the
    first match among ``blind`` (a feed has no complete months), ``stale`` (a feed lags ``as_of`` by at least ``n``
    months), ``thin`` (a feed has fewer than ``n`` complete months) and ``full``.
    """
    counts = {
        f"{feed.topic}_months": count_if(_has_required_measures(feed)).cast("int")
        for feed in FEEDS
    }
    age = greatest(month_diff(col("month"), lit(as_of)), lit(0))
    lags = {
        f"{feed.topic}_months_behind": F.min(when(_has_required_measures(feed), age))
        for feed in FEEDS
    }
    coverage = (
        recent_months(months, n)
        .groupBy("company_id")
        .agg(*alias_columns(counts), *alias_columns(lags))
    )
    min_count = least(*counts)
    verdict = (
        when(min_count == 0, "blind")
        .when(greatest(*lags) >= n, "stale")
        .when(min_count < n, "thin")
    )
    accounts = (
        companies.select("company_id")
        .join(coverage, "company_id", "left")
        .fillna(0, list(counts))
    )
    return accounts.withColumn("verdict", verdict.otherwise("full"))


def _has_required_measures(feed: Feed) -> Column:
    """Return whether a month has all of the feed's scored measures. Support months with zero tickets need no others."""

    def both_not_null(first: str, second: str) -> Column:
        return isnotnull(first) & isnotnull(second)

    if feed is SUPPORT:
        tickets = col("tickets_raised")
        return (tickets == 0) | (
            (tickets > 0)
            & both_not_null("avg_resolution_hours", "tickets_breached_sla")
        )
    return (
        both_not_null("active_users", "features_used")
        if feed is USAGE
        else both_not_null("payment_delay_days", "payment_failed")
    )


@cache
def _feature_expressions() -> Mapping[str, Column]:
    passthrough_features = (
        "avg_features_used",
        "avg_resolution_hours",
        "avg_payment_delay",
        "payment_failures",
    )
    return {
        "seat_utilization": safe_ratio(col("avg_active_users"), col("seats_licensed")),
        "sla_breach_rate": _breach_rate(),
        "usage_trend_pct": _usage_trend(),
        **{name: zeroifnull(name) for name in passthrough_features},
    }


@cache
def _value_if_recent(name: str, feed: Feed, n: int) -> Column:
    return when(col(_recency_column_name(feed)) <= n, col(name))


def _get_recent_feed_months(months: DataFrame, feed: Feed, n: int) -> DataFrame:
    feed_months = months.filter(delivered(feed)).select(
        *ACCOUNT_MONTH_KEY, *feed.measures, feed.version
    )
    return recent_months(feed_months, n)


def _recency_column_name(feed: Feed) -> str:
    return f"{feed.topic}_recency"


def _n_months() -> Column:
    return count("*").cast("int").alias("n_months")


def _breach_rate() -> Column:
    return safe_ratio(col("breaches"), col("tickets"))


def _usage_trend() -> Column:
    return relative_change(col("first_active_users"), col("last_active_users"))
