"""Point-in-time contract terms from plan history, and their reconciliation against billing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnotnull, isnull, last, max_by, when, zeroifnull

from seatwise.operators.deliveries import delivered, latest_versions
from seatwise.operators.lifecycle import final_month, month_spine
from seatwise.operators.relational import union_by_name
from seatwise.settings import Calendar
from seatwise.sources.schemas import ACCOUNT_MONTH_KEY, BILLING


def with_seats_as_of(companies: DataFrame, plans: DataFrame, month: date) -> DataFrame:
    """Set ``seats_licensed`` to each account's latest non-null plan value as of ``month``, defaulting to 0."""
    plans_with_seats = plans.filter(
        (col("month") <= month) & isnotnull("seats_licensed")
    )
    seats = plans_with_seats.groupBy("company_id").agg(
        max_by("seats_licensed", "month").alias("seats_licensed")
    )
    return (
        companies.drop("seats_licensed")
        .join(seats, "company_id", "left")
        .fillna(0, ["seats_licensed"])
    )


def reconcile_billing(
    companies: DataFrame, deliveries: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return account-months where the invoiced amount differs from the amount due, classified by ``finding``.

    Checks every month that is within an account's lifetime or has an invoice. The amount due is the forward-filled
    contracted MRR within the lifetime, and 0 outside it. ``deliveries`` contains billing and plan history. The
    month spine is unioned in as empty deliveries so that it shares their shuffle.
    """
    lifetimes = companies.select(
        "company_id", "signup_date", final_month(calendar).alias("final_month")
    )
    running_window = (
        Window.partitionBy("company_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    in_lifetime = (
        col("month").between(col("signup_date"), col("final_month")).eqNullSafe(True)
    )
    due = col("due_amount")
    invoiced = col("invoice_amount")
    difference = col("difference")
    finding = (
        when(isnull("final_month"), "unknown_account")
        .when(~in_lifetime, "outside_lifetime")
        .when(due.isNull(), "no_plan")
        .when(invoiced.isNull(), "not_invoiced")
        .when(difference < 0, "under_billed")
        .otherwise("over_billed")
    )
    return (
        latest_versions(
            union_by_name(
                [deliveries, month_spine(companies, calendar).select(ACCOUNT_MONTH_KEY)]
            )
        )
        .withColumn("agreed", last("mrr", ignorenulls=True).over(running_window))
        .join(lifetimes, "company_id", "left")
        .filter(in_lifetime | delivered(BILLING))
        .withColumn("due_amount", when(in_lifetime, col("agreed")).otherwise(0))
        .withColumn("difference", zeroifnull(invoiced) - due)
        .filter(~difference.eqNullSafe(0))
        .select(*ACCOUNT_MONTH_KEY, due, invoiced, difference, finding.alias("finding"))
    )
