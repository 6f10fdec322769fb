"""Account lifecycle operators: month spine, retention, cancellations and churn hazard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    least,
    lit,
    product,
    sequence,
    when,
)

from seatwise.functions.aggregates import total
from seatwise.functions.logic import flag
from seatwise.functions.months import month_diff, month_offsets
from seatwise.functions.numeric import clamp, safe_ratio, weighted_sum
from seatwise.operators.accounts import has_churned
from seatwise.operators.deliveries import delivered
from seatwise.operators.relational import first_row_per_key, alias_columns
from seatwise.settings import Calendar, LifecycleRules
from seatwise.sources.schemas import ACCOUNT_MONTH_KEY, USAGE


def final_month(calendar: Calendar) -> Column:
    """Return the earlier of the account's churn month (if churned) and the calendar's last month."""
    return least(lit(calendar.last_month), when(has_churned(), col("churn_month")))


def churns_in(month: Column) -> Column:
    """Return whether the account churned in ``month``; never null."""
    return has_churned() & col("churn_month").eqNullSafe(month)


def churns_within(month: Column, horizon: int) -> Column:
    """Return whether the account churned 1 to ``horizon`` months after ``month``; never null."""
    months_to_churn = month_diff(month, col("churn_month"))
    return has_churned() & coalesce(months_to_churn.between(1, horizon), lit(False))


def meets_min_tenure(rules: LifecycleRules) -> Column:
    """Return whether the account has reached the minimum tenure by ``month``."""
    return month_diff(col("signup_date"), col("month")) >= rules.minimum_tenure_months


def is_slow_support(rules: LifecycleRules) -> Column:
    return col("avg_resolution_hours") > rules.slow_support_hours


def is_late_payment(rules: LifecycleRules) -> Column:
    return col("payment_delay_days") > rules.late_payment_days


def with_lifetime(companies: DataFrame, calendar: Calendar) -> DataFrame:
    """Add ``final_month`` and keep accounts that were active in at least one month."""
    accounts = companies.withColumn("final_month", final_month(calendar))
    return accounts.filter(col("signup_date") <= col("final_month"))


def month_spine(companies: DataFrame, calendar: Calendar) -> DataFrame:
    """Generate one row per account and month, from signup through its final month."""
    offsets = explode(month_offsets(col("signup_date"), final_month(calendar)))
    month = add_months("signup_date", "months_since_signup")
    return companies.withColumn("months_since_signup", offsets).select(
        "company_id",
        month.alias("month"),
        "months_since_signup",
        churns_in(month).alias("is_churn_month"),
    )


def cohort_retention(companies: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute retained accounts and MRR by signup cohort and months since signup.

    Accounts with identical lifetimes are pre-aggregated, so the exploded row count is bounded by the calendar.
    """
    signup = col("signup_date")
    tenure = col("months_since_signup")
    final_tenure = col("last_age")
    lifetimes = (
        with_lifetime(companies, calendar)
        .groupBy(
            signup,
            month_diff(signup, col("final_month")).alias("last_age"),
            churns_in(col("final_month")).alias("leaves"),
        )
        .agg(count("*").alias("n"), total("mrr").alias("mrr"))
    )
    return (
        lifetimes.withColumn(
            "months_since_signup",
            explode(month_offsets(signup, lit(calendar.last_month))),
        )
        .groupBy(signup, tenure)
        .agg(
            total("n").alias("cohort_size"),
            total("n", tenure <= final_tenure).alias("n_active"),
            total("n", col("leaves") & (tenure == final_tenure)).alias("n_leaving"),
            total("mrr", tenure <= final_tenure).alias("active_mrr"),
        )
        .withColumn("retention", col("n_active") / col("cohort_size"))
    )


def compute_survival_curves(
    companies: DataFrame, category: str, calendar: Calendar
) -> DataFrame:
    """Compute a Kaplan-Meier survival curve for each value of ``category``.

    Active accounts are right-censored at their current tenure, so survival is not overstated for groups with
    many new accounts. Churned accounts with no ``churn_month`` have an unknown tenure and would be mistaken for
    survivors, so they are excluded from the curve and counted per category in ``n_undated_leavers``.
    """
    signup = col("signup_date")
    tenure = col("months_since_signup")
    final_tenure = col("last_age")
    missing_churn_month = has_churned() & isnull("churn_month")
    lifetimes = (
        with_lifetime(companies.dropna(subset=category), calendar)
        .groupBy(category, month_diff(signup, col("final_month")).alias("last_age"))
        .agg(
            count_if(~missing_churn_month).alias("n"),
            count_if(churns_in(col("final_month"))).alias("leavers"),
            count_if(missing_churn_month).alias("undated"),
        )
    )
    cumulative_window = Window.partitionBy(category).orderBy(tenure)
    return (
        lifetimes.withColumn(
            "months_since_signup", explode(sequence(lit(0), final_tenure))
        )
        .groupBy(category, tenure)
        .agg(
            total("n").alias("n_observed"),
            total("leavers", tenure == final_tenure).alias("n_leaving"),
            total("undated").alias("n_undated_leavers"),
        )
        .withColumn(
            "n_undated_leavers", F.max("n_undated_leavers").over(cumulative_window)
        )
        .filter(col("n_observed") > 0)
        .withColumn("hazard", col("n_leaving") / col("n_observed"))
        .withColumn("survival", product(1 - col("hazard")).over(cumulative_window))
    )


def compute_monthly_churn_hazard(
    companies: DataFrame, account_months: DataFrame, rules: LifecycleRules
) -> DataFrame:
    """Compute a rule-based churn hazard for each account-month that has usage data and meets the minimum tenure.

    ``problem_account`` flags accounts with a failed payment in any month.
    """
    has_failed_payment = (
        F.max("payment_failed").over(Window.partitionBy("company_id")) == 1
    )
    signals = {
        "engagement": clamp(safe_ratio(col("active_users"), col("seats_licensed"))),
        "slow_support": flag(is_slow_support(rules)),
        "late_payment": flag(is_late_payment(rules)),
    }
    friction_count = col("slow_support") + col("late_payment") + col("problem_account")
    terms = [
        (rules.disengagement_pressure, 1 - col("engagement")),
        (rules.friction_pressure, friction_count),
    ]
    return (
        account_months.withColumn("problem_account", flag(has_failed_payment))
        .join(companies, "company_id")
        .filter(delivered(USAGE) & meets_min_tenure(rules))
        .select(*ACCOUNT_MONTH_KEY, *alias_columns(signals), "problem_account")
        .withColumn("pressure", weighted_sum(terms))
    )


def first_valid_notices(
    companies: DataFrame, cancellations: DataFrame, rules: LifecycleRules
) -> DataFrame:
    """Return each account's earliest notice that meets the minimum tenure, breaking ties by lowest ``notice_id``.

    All columns of ``cancellations`` are preserved. Notices are deduplicated per account-month before
    the join, so repeated web form submissions from one account do not cause skew.
    """
    deduped = first_row_per_key(cancellations, ACCOUNT_MONTH_KEY, ["notice_id"])
    valid = deduped.join(
        companies.select("company_id", "signup_date"), "company_id"
    ).filter(meets_min_tenure(rules))
    return first_row_per_key(valid.drop("signup_date"), ["company_id"], ["month"])


def cut_off_at_cancellation(
    companies: DataFrame,
    account_months: DataFrame,
    cancellations: DataFrame,
    rules: LifecycleRules,
) -> DataFrame:
    """Keep each known account's rows through its first valid cancellation month, added as ``end_month``."""
    notices = first_valid_notices(
        companies, cancellations.select(*ACCOUNT_MONTH_KEY, "notice_id"), rules
    )
    end_months = companies.join(notices, "company_id", "left").select(
        "company_id", col("month").alias("end_month")
    )
    end_month = col("end_month")
    return account_months.join(end_months, "company_id").filter(
        end_month.isNull() | (col("month") <= end_month)
    )


def label_from_cancellations(
    companies: DataFrame, cancellations: DataFrame, rules: LifecycleRules
) -> DataFrame:
    """Derive churn labels from each account's first valid notice, adding the notice columns and ``label_changed``."""
    notices = first_valid_notices(
        companies,
        cancellations.select(*ACCOUNT_MONTH_KEY, "notice_id", "reason"),
        rules,
    )
    month = col("month")
    label = flag(month.isNotNull())
    label_changed = (label != col("is_churned")) | ~month.eqNullSafe(col("churn_month"))
    return (
        companies.join(notices, "company_id", "left")
        .withColumn("label_changed", label_changed)
        .withColumns({"is_churned": label, "churn_month": month})
        .drop("month")
    )
