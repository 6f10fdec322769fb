"""Deduplication of raw deliveries into one row per account and month.

A feed may deliver the same month many times, and the data may be heavily skewed toward one account. Downstream
operators work on account-months instead, where the rows per account are bounded by the number of calendar months.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from seatwise.operators.relational import union_by_name
from seatwise.operators.shares import repartition_with_skew_handling
from seatwise.sources.schemas import ACCOUNT_MONTH_KEY, FEEDS, PLAN_HISTORY, Feed

Feeds = Mapping[Feed, DataFrame]


def union_deliveries(feeds: Feeds) -> DataFrame:
    """Union all feeds into one table or stream. Each row populates only its own feed's measures and load time."""
    return union_by_name(
        df.withColumnRenamed("loaded_at", feed.version) for feed, df in feeds.items()
    )


def get_available_feeds(df: DataFrame) -> list[Feed]:
    """Return the feeds whose version column is present in a table of deliveries or account-months."""
    columns = set(df.columns)
    return [feed for feed in (*FEEDS, PLAN_HISTORY) if feed.version in columns]


def get_available_measures(df: DataFrame, feed: Feed) -> list[str]:
    """Return the feed's measure columns that are present in ``df``."""
    return [name for name in df.columns if name in feed.measures]


def delivered(feed: Feed) -> Column:
    """Return whether the feed has a row for this account-month."""
    return col(feed.version).isNotNull()


def latest_versions(deliveries: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep each feed's latest delivery, nulls included, per account, month and any extra keys in ``within``.

    The result has the same columns as the input, so it can be unioned with later deliveries and deduplicated again:
    batching, order and duplicates do not affect the result. Most deliveries are unique for their feed and month, so
    map-side aggregation of a large table would hold entire files in memory for no benefit. The table is first
    repartitioned by account into bounded partitions, which downstream joins and windows by account reuse.
    """
    deduplicate = partial(_deduplicate_deliveries, keys=[*ACCOUNT_MONTH_KEY, *within])
    return deduplicate(
        repartition_with_skew_handling(deliveries, "company_id", deduplicate)
    )


def account_months(feeds: Feeds) -> DataFrame:
    """Combine the feeds' latest versions into one row per account-month, using a single shuffle instead of joins."""
    return latest_versions(union_deliveries(feeds))


def filter_by_load_time(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Keep rows loaded from ``start`` (inclusive) to ``end`` (exclusive). ``None`` leaves that side unbounded."""
    if start is not None:
        df = df.filter(is_loaded_since(start))
    if end is not None:
        df = df.filter(~is_loaded_since(end))
    return df


def is_loaded_since(timestamp: datetime) -> Column:
    return col("loaded_at") >= lit(timestamp.isoformat()).cast("timestamp_ntz")


def _deduplicate_deliveries(deliveries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep each feed's latest delivery per key.

    Unlike ``max_by`` on a struct, one ``max_by`` per measure uses a hash aggregate, which reduces hot keys early.
    """
    aggregates = [
        _latest(name, feed)
        for feed in get_available_feeds(deliveries)
        for name in (*get_available_measures(deliveries, feed), feed.version)
    ]
    return deliveries.groupBy(*keys).agg(*aggregates)


@cache
def _latest(name: str, feed: Feed) -> Column:
    return (F.max(name) if name == feed.version else max_by(name, feed.version)).alias(
        name
    )
