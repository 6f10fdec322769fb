"""Build SCD Type 2 account history from the account table and its updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    substring_index,
    when,
)

from seatwise.functions.logic import flag
from seatwise.operators.relational import last_row_per_key
from seatwise.session import checkpointed
from seatwise.sources.schemas import COMPANIES, COMPANY_UPDATES

# Non-null key derived from a record's change timestamp.
MOMENT_COLUMN = "moment"

_ACCOUNT_HOUR_KEY = ["company_id", "hour"]


def number_versions(records: DataFrame) -> DataFrame:
    """Deduplicate by account and ``MOMENT_COLUMN``, and set ``version_no`` and ``valid_to`` on changed records.

    Timestamp ties are broken by the highest update id. Updates can be heavily skewed towards one account, so
    records are compared within each hour, and the account-level window sorts only one summary row per hour.
    """
    changed_at = col("changed_at")
    attributes = struct(*COMPANIES.columns[1:])
    keys = {MOMENT_COLUMN: coalesce(changed_at.cast("string"), lit(""))}
    keys["hour"] = substring_index(keys[MOMENT_COLUMN], ":", 1)
    deduped = last_row_per_key(
        records.select(COMPANY_UPDATES.columns),
        ["company_id", "changed_at"],
        ["update_id"],
    )
    hour_window = Window.partitionBy(_ACCOUNT_HOUR_KEY).orderBy(changed_at)
    has_changed = col("differs")
    # ``differs`` is null for the first record of each hour, which is resolved from the hourly summaries below.
    flagged = checkpointed(
        deduped.withColumns(keys)
        .withColumn("differs", attributes != lag(attributes).over(hour_window))
        .withColumn("changes_in_hour", count_if(has_changed).over(hour_window))
        .withColumn(
            "next_in_hour",
            _min_following_time(when(has_changed, changed_at), _ACCOUNT_HOUR_KEY),
        )
    )

    account_window = Window.partitionBy("company_id").orderBy(changed_at)
    opens_version = col("opens_version")
    hourly_summaries = (
        flagged.groupBy(_ACCOUNT_HOUR_KEY)
        .agg(
            F.min(changed_at).alias("changed_at"),
            min_by(attributes, struct(changed_at)).alias("first"),
            max_by(attributes, struct(changed_at)).alias("last"),
            count_if(has_changed).alias("changes"),
            F.min(when(has_changed, changed_at)).alias("first_change"),
        )
        .withColumn(
            "opens_version", ~col("first").eqNullSafe(lag("last").over(account_window))
        )
        .select(
            *_ACCOUNT_HOUR_KEY,
            opens_version,
            (
                F.sum(flag(opens_version) + col("changes")).over(account_window)
                - col("changes")
            ).alias("first_no"),
            _min_following_time(
                when(opens_version, changed_at).otherwise(col("first_change")),
                ["company_id"],
            ).alias("next_later"),
        )
    )
    is_new_version = coalesce(has_changed, opens_version)
    return flagged.join(hourly_summaries, _ACCOUNT_HOUR_KEY).select(
        *COMPANY_UPDATES.columns,
        MOMENT_COLUMN,
        when(is_new_version, col("first_no") + col("changes_in_hour"))
        .cast("int")
        .alias("version_no"),
        when(is_new_version, coalesce("next_in_hour", "next_later")).alias("valid_to"),
    )


def to_scd2_versions(numbered_records: DataFrame) -> DataFrame:
    """Return one SCD Type 2 row per version, with inclusive ``valid_from`` and exclusive ``valid_to``."""
    return numbered_records.filter(col("version_no").isNotNull()).select(
        "company_id",
        "version_no",
        *COMPANIES.columns[1:],
        col("changed_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def _min_following_time(timestamp: Column, keys: list[str]) -> Column:
    """Return the minimum ``timestamp`` of later rows. Sorts descending, as Spark recomputes shrinking frames."""
    later_window = (
        Window.partitionBy(keys)
        .orderBy(desc("changed_at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.min(timestamp).over(later_window)
