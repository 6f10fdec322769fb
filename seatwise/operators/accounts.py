"""Account table updates and summary metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_if,
    lit,
    min_by,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from seatwise.functions.aggregates import rounded_mean
from seatwise.functions.numeric import round_even
from seatwise.functions.text import money_text, percent_text
from seatwise.operators.relational import join_skewed_lookup, last_row_per_key
from seatwise.sources.schemas import COMPANIES, COMPANY_UPDATES

EDIT_ORDER = ["changed_at", "update_id"]

_NUM_SALT_BUCKETS = 1024


def has_churned() -> Column:
    return col("is_churned") == 1


def is_active() -> Column:
    return col("is_churned") == 0


def account_counts() -> list[Column]:
    """Return the ``n_companies`` and ``n_churned`` aggregate expressions."""
    return [count("*").alias("n_companies"), count_if(has_churned()).alias("n_churned")]


def churn_rate() -> Column:
    """Return the unrounded churn rate from the ``account_counts`` columns, or null for an empty group."""
    return try_divide("n_churned", "n_companies")


def account_salt() -> Column:
    """Return a salt that distributes accounts sharing a skewed key, such as plan tier, across partitions."""
    return pmod(xxhash64("company_id"), lit(_NUM_SALT_BUCKETS))


def to_baseline_edits(companies: DataFrame) -> DataFrame:
    """Convert the account table to baseline edit records that sort before any real edit."""
    return companies.withColumns(
        {name: lit(None).cast(COMPANY_UPDATES.types[name]) for name in EDIT_ORDER}
    )


def is_edit() -> Column:
    """Return whether a record is a real edit rather than a baseline from ``to_baseline_edits``."""
    return col("update_id").isNotNull()


def latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each account by ``changed_at``, breaking ties by ``update_id``."""
    return last_row_per_key(edits, ["company_id"], EDIT_ORDER)


def update_by_key(
    companies: DataFrame, updates: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``columns`` with the values in ``updates``, including nulls, and add a ``matched`` flag.

    ``updates`` must have at most one row per account. Updates for unknown accounts are ignored.
    """
    joined = companies.join(
        updates.select("company_id", struct(*columns).alias("new")),
        "company_id",
        "left",
    )
    is_matched = col("new").isNotNull()
    updated_columns = {
        name: when(is_matched, col("new")[name]).otherwise(col(name))
        for name in columns
    }
    return joined.withColumns({**updated_columns, "matched": is_matched}).drop("new")


def with_merge_action(merged: DataFrame, original: DataFrame) -> DataFrame:
    """Add a ``merge_action`` column marking each merged account as inserted, updated or unchanged."""
    record = struct(*COMPANIES.columns[1:])
    joined = merged.join(
        original.select("company_id", record.alias("before")), "company_id", "left"
    )
    before = col("before")
    action = (
        when(before.isNull(), "inserted")
        .when(before == record, "unchanged")
        .otherwise("updated")
    )
    return joined.select(*COMPANIES.columns, action.alias("merge_action"))


def unpivot_categories(
    accounts: DataFrame, categories: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot the category columns into ``dimension`` and ``group_value``, dropping null values."""
    unpivoted = accounts.unpivot(
        list(id_columns), list(categories), "dimension", "group_value"
    )
    return unpivoted.filter(col("group_value").isNotNull())


def churn_by_category(companies: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Compute account counts and churn rate for each value of each category in a single pass."""
    grouped = unpivot_categories(companies, categories, ["is_churned"]).groupBy(
        "dimension", "group_value"
    )
    return grouped.agg(*account_counts()).withColumn(
        "churn_rate", round_even(churn_rate(), 3)
    )


def portfolio_summary(companies: DataFrame) -> DataFrame:
    """Return one row with the account count, overall churn rate, mean MRR and first account by id."""
    return companies.agg(
        count("*").alias("n_companies"),
        avg("is_churned").alias("churn_rate"),
        avg("mrr").alias("avg_mrr"),
        percent_text(rounded_mean(col("is_churned"), 3)).alias("churn_rate_text"),
        money_text(round_even(avg("mrr"), 0)).alias("avg_mrr_text"),
        F.min("company_id").alias("first_company_id"),
        min_by("company_name", "company_id").alias("first_company_name"),
    )


def compare_with_list_price(
    companies: DataFrame, prices: DataFrame, tolerance_pct: int
) -> DataFrame:
    """Compare each account's MRR with its seats' list price and flag gaps larger than ``tolerance_pct`` percent."""
    priced = (
        join_skewed_lookup(companies, prices, ["plan_tier"], account_salt(), "left")
        .withColumn("list_mrr", col("seats_licensed") * col("price_per_seat"))
        .withColumn("mrr_gap", col("mrr") - col("list_mrr"))
    )
    # Use decimals to keep the percentage exact at the tolerance boundary.
    list_mrr = col("list_mrr").cast("decimal(19,0)")
    scaled_gap = col("mrr_gap").cast("decimal(19,0)") * 100
    return priced.select(
        "company_id",
        "mrr",
        "price_per_seat",
        "list_mrr",
        "mrr_gap",
        when(list_mrr > 0, call_function("div", scaled_gap, list_mrr)).alias("gap_pct"),
        when(list_mrr > 0, F.abs(scaled_gap) > list_mrr * tolerance_pct).alias(
            "outside_band"
        ),
    )
