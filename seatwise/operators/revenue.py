"""Monthly recurring revenue (MRR) metrics derived from invoices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from seatwise.functions.aggregates import total
from seatwise.functions.months import month_offsets
from seatwise.operators.lifecycle import with_lifetime
from seatwise.operators.relational import union_by_name
from seatwise.settings import Calendar


def monthly_revenue(
    companies: DataFrame, account_months: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return previous-month (``opening``) and current-month (``closing``) revenue per account and month.

    Revenue is forward-filled from the latest positive invoice, so a missing invoice or a credit note is not
    mistaken for churn. Rows run from the first month with revenue through the month after the account's
    final month, where ``closing`` is 0.
    """
    month = col("month")
    signup_date = col("signup_date")
    final_month = col("final_month")
    amount = col("invoice_amount")
    account_window = Window.partitionBy("company_id").orderBy("month")
    invoices = (
        account_months.filter(amount > 0)
        .withColumns(
            {
                "next_month": lead(month).over(account_window),
                "previous": lag(amount).over(account_window),
            }
        )
        .join(with_lifetime(companies, calendar), "company_id")
        .filter(month <= final_month)
    )
    has_next_invoice = col("next_month") <= final_month
    start_month = greatest(month, signup_date)
    end_month = when(has_next_invoice, add_months("next_month", -1)).otherwise(
        add_months(final_month, 1)
    )
    revenue_month = add_months(start_month, "step")
    opening = (
        when(col("step") > 0, amount)
        .when(month > signup_date, zeroifnull("previous"))
        .otherwise(0)
    )
    return invoices.withColumn(
        "step", explode(month_offsets(start_month, end_month))
    ).select(
        "company_id",
        revenue_month.alias("month"),
        opening.alias("opening"),
        when(revenue_month <= final_month, amount).otherwise(0).alias("closing"),
    )


def compute_revenue_bridge(revenue: DataFrame, calendar: Calendar) -> DataFrame:
    """Break down each calendar month's MRR change into new, expansion, contraction and churned MRR."""
    opening = col("opening")
    closing = col("closing")
    return (
        _pad_to_calendar(revenue, calendar)
        .withColumn("change", F.abs(closing - opening))
        .groupBy("month")
        .agg(
            total("opening").alias("opening_mrr"),
            total("change", opening == 0).alias("new_mrr"),
            total("change", (opening > 0) & (closing > opening)).alias("expansion_mrr"),
            total("change", (closing > 0) & (closing < opening)).alias(
                "contraction_mrr"
            ),
            total("change", closing == 0).alias("churned_mrr"),
            total("closing").alias("closing_mrr"),
        )
    )


def compute_revenue_retention(
    revenue: DataFrame, calendar: Calendar, lookback_months: int
) -> DataFrame:
    """Compute monthly gross and net revenue retention for accounts that were paying ``lookback_months`` earlier.

    Gross retention caps each account at its starting revenue; net retention includes expansion.
    The first ``lookback_months`` months of the calendar are omitted.
    """
    month, closing = col("month"), col("closing")
    # An account's rows are consecutive months, so a row offset is equivalent to a month offset.
    future_revenue = lead(closing, lookback_months, 0).over(
        Window.partitionBy("company_id").orderBy(month)
    )
    revenue_pairs = (
        revenue.withColumn("now", future_revenue)
        .filter(closing > 0)
        .withColumns(
            {"month": add_months(month, lookback_months), "kept": least(closing, "now")}
        )
    )
    return (
        _pad_to_calendar(revenue_pairs, calendar)
        .filter(month >= add_months(lit(calendar.first_month), lookback_months))
        .groupBy(month)
        .agg(
            count(closing).alias("n_accounts"),
            count_if(col("now") > 0).alias("n_retained"),
            total("closing").alias("starting_mrr"),
            total("now").alias("current_mrr"),
            try_divide(total("kept"), total("closing")).alias("gross_retention"),
            try_divide(total("now"), total("closing")).alias("net_retention"),
        )
    )


def compare_revenue_between_months(
    revenue: DataFrame, start_month: date, end_month: date
) -> DataFrame:
    """Return ``revenue_before`` and ``revenue_after`` for accounts with revenue in either month."""
    month = col("month")
    by_account = revenue.filter(month.isin(start_month, end_month)).groupBy(
        "company_id"
    )
    return by_account.agg(
        total("closing", month == start_month).alias("revenue_before"),
        total("closing", month == end_month).alias("revenue_after"),
    )


def summarize_growth_by_group(accounts: DataFrame, group_column: str) -> DataFrame:
    """Compute total revenue growth and the share of accounts that grew, per group of previously paying accounts."""
    before = col("revenue_before")
    after = col("revenue_after")
    paying_by_group = accounts.filter(before > 0).groupBy(group_column)
    return paying_by_group.agg(
        count("*").alias("n_accounts"),
        (F.sum(after) / F.sum(before) - 1).alias("group_growth"),
        (count_if(after > before) / count("*")).alias("group_grown_share"),
    )


def _pad_to_calendar(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Filter to the calendar range and add a placeholder row per month so that every month is present."""
    in_range = df.filter(
        col("month").between(calendar.first_month, calendar.last_month)
    )
    return union_by_name([in_range, _calendar_months(df.sparkSession, calendar)])


def _calendar_months(spark: SparkSession, calendar: Calendar) -> DataFrame:
    first_month = lit(calendar.first_month)
    offsets = spark.tvf.explode(
        month_offsets(first_month, lit(calendar.last_month))
    ).toDF("step")
    return offsets.select(add_months(first_month, "step").alias("month"))
