"""Monthly point-in-time health scores and the churn analyses built on them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    when,
)

from seatwise.functions.aggregates import total
from seatwise.functions.logic import argmax_name
from seatwise.functions.months import month_diff, month_offsets
from seatwise.functions.numeric import round_even
from seatwise.operators.accounts import is_active
from seatwise.operators.deliveries import latest_versions
from seatwise.operators.features import (
    recent_months_by_group,
    rolling_activity,
    summarize_activity,
    with_features,
)
from seatwise.operators.health import (
    DIMENSIONS,
    SEGMENTS,
    build_health_table,
    is_at_risk,
    with_health,
)
from seatwise.operators.lifecycle import (
    final_month,
    churns_in,
    churns_within,
    with_lifetime,
)
from seatwise.operators.relational import union_by_name
from seatwise.session import create_literal_df
from seatwise.settings import Calendar, HealthRules, HealthWeights

CHURNED = "Churned"
STATES = (*SEGMENTS, CHURNED)


def health_as_of(
    companies: DataFrame,
    account_months: DataFrame,
    month: date,
    rules: HealthRules,
    calendar: Calendar,
) -> DataFrame:
    """Build the health table for accounts active in ``month``, using only data up to and including it."""
    active_in_month = lit(month).between(col("signup_date"), final_month(calendar))
    return build_health_table(
        companies.filter(active_in_month),
        account_months.filter(col("month") <= month),
        rules,
    )


def health_history(
    companies: DataFrame, deliveries: DataFrame, rules: HealthRules, calendar: Calendar
) -> DataFrame:
    """Score every month of each account's lifetime, using only data up to and including that month.

    Rows include the account columns and the unrounded features and dimensions. The full history needs
    the same two shuffles as a single scoring run: each delivered month is scored once with rolling
    windows, then forward-filled over months with no deliveries.
    """
    accounts = with_lifetime(companies, calendar)
    # Add an empty delivery at signup so every account has an initial month to score and forward-fill from.
    signups = accounts.select("company_id", col("signup_date").alias("month"))
    month, end = col("month"), col("final_month")
    next_delivery = lead(month).over(Window.partitionBy("company_id").orderBy(month))
    months = (
        latest_versions(union_by_name([deliveries, signups]))
        .join(accounts, "company_id")
        .filter(month <= end)
    )
    rolling = rolling_activity(
        months.withColumn("next_month", next_delivery), rules.recent_months
    )
    lifetime_activity = rolling.filter(month >= col("signup_date"))
    fill_end_month = least(add_months("next_month", -1), end)
    return (
        with_health(with_features(lifetime_activity), rules)
        .withColumn("step", explode(month_offsets(month, fill_end_month)))
        .withColumn("month", add_months(month, "step"))
    )


def health_in_months(
    companies: DataFrame,
    account_months: DataFrame,
    as_of: Sequence[date],
    rules: HealthRules,
    calendar: Calendar,
) -> DataFrame:
    """Return the ``health_history`` rows for the ``as_of`` months without scoring the full history."""
    accounts = with_lifetime(companies, calendar)
    as_of_col = col("as_of")
    # Add an ID-only placeholder row so accounts with no deliveries are still scored.
    by_account = union_by_name(
        [account_months, accounts.select("company_id")]
    ).repartition("company_id")
    exploded = by_account.withColumn("as_of", explode(lit(list(as_of))))
    snapshots = exploded.filter(isnull("month") | (col("month") <= as_of_col))
    summary = summarize_activity(
        recent_months_by_group(snapshots, rules.recent_months, ["as_of"]),
        within=["as_of"],
    )
    active = summary.join(accounts, "company_id").filter(
        as_of_col.between(col("signup_date"), col("final_month"))
    )
    return with_health(with_features(active), rules).withColumnRenamed("as_of", "month")


def score_changes(history: DataFrame, month: date, weights: HealthWeights) -> DataFrame:
    """Compute each account's month-over-month score change at ``month`` and each dimension's contribution.

    ``main_cause`` is the dimension with the largest absolute contribution, or null if all are zero.
    Accounts in their first month have no previous score and are excluded.
    """
    window = Window.partitionBy("company_id").orderBy("month")
    contributions = {
        f"{dimension}_points": round_even(
            (col(name) - lag(name).over(window)) * getattr(weights, dimension), 2
        )
        for dimension, name in DIMENSIONS.items()
    }
    magnitudes = {dimension: F.abs(f"{dimension}_points") for dimension in DIMENSIONS}
    return (
        history.filter(month_diff(col("month"), lit(month)).between(0, 1))
        .withColumns(
            {"previous_score": lag("health_score").over(window), **contributions}
        )
        .dropna(subset="previous_score")
        .select(
            "company_id",
            "previous_score",
            "health_score",
            round_even(col("health_score") - col("previous_score"), 1).alias(
                "score_change"
            ),
            *contributions,
            when(greatest(*magnitudes.values()) > 0, argmax_name(magnitudes)).alias(
                "main_cause"
            ),
        )
    )


def with_next_state(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Add ``to_state``: the next month's segment or Churned; null in the calendar's last month."""
    next_state = lead("health_segment", 1, CHURNED).over(
        Window.partitionBy("company_id").orderBy("month")
    )
    return history.withColumn(
        "to_state", when(col("month") < calendar.last_month, next_state)
    )


def transitions(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Aggregate account counts and MRR by month, source segment and destination state."""
    return (
        with_next_state(history, calendar)
        .filter(col("to_state").isNotNull())
        .groupBy("month", col("health_segment").alias("from_segment"), "to_state")
        .agg(count("*").alias("n_accounts"), total("mrr").alias("total_mrr"))
    )


def forward_churn(history: DataFrame, calendar: Calendar, horizon: int) -> DataFrame:
    """Compute churn over the next ``horizon`` months for each month and segment.

    Months whose horizon extends past the calendar are excluded because their outcome is not yet known.
    """
    month = col("month")
    will_churn = churns_within(month, horizon)
    return (
        history.filter(
            (add_months(month, horizon) <= calendar.last_month) & ~churns_in(month)
        )
        .groupBy(month, "health_segment")
        .agg(
            count("*").alias("n_accounts"),
            count_if(will_churn).alias("n_churned"),
            (count_if(will_churn) / count("*")).alias("churn_rate"),
            total("mrr", will_churn).alias("churned_mrr"),
        )
    )


def compute_warning_lead_times(history: DataFrame) -> DataFrame:
    """Compute how often and for how long each churned account was At-Risk before churning."""
    month = col("month")
    churn_month = col("churn_month")
    months_to_churn = month_diff(month, churn_month)
    at_risk = (months_to_churn > 0) & is_at_risk()
    not_at_risk = (months_to_churn > 0) & ~is_at_risk()
    # The final At-Risk streak starts after the last month in another segment, or at signup if there is none.
    lead_months = coalesce(
        F.min(when(not_at_risk, months_to_churn)) - 1, F.max(months_to_churn)
    )
    return (
        history.filter(churns_in(col("final_month")))
        .groupBy("company_id", churn_month)
        .agg(
            F.max(when(months_to_churn == 1, col("health_score"))).alias("last_score"),
            F.min(when(at_risk, month)).alias("first_at_risk_month"),
            count_if(at_risk).cast("int").alias("n_at_risk_months"),
            lead_months.alias("lead_months"),
        )
    )


def project_segments(
    history: DataFrame, calendar: Calendar, months_ahead: int
) -> DataFrame:
    """Forecast accounts and MRR per state from pooled historical monthly transition rates.

    A single aggregation (at most 15 rows) yields both the transition counts and the last month's active
    accounts. The four-state Markov chain then needs one 4x4 matrix multiplication per month.
    """
    counts = (
        with_next_state(history, calendar)
        .filter(col("to_state").isNotNull() | is_active())
        .groupBy("health_segment", "to_state")
        .agg(count("*"), total("mrr"))
    )
    transition_counts, state_totals = np.zeros((len(STATES), len(STATES))), np.zeros(
        (len(STATES), 2)
    )
    for segment, to_state, n_accounts, mrr in counts.collect():
        if to_state is None:
            state_totals[STATES.index(segment)] = n_accounts, mrr
        else:
            transition_counts[STATES.index(segment), STATES.index(to_state)] = (
                n_accounts
            )
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    rows = []
    for step in range(months_ahead + 1):
        rows += [
            (step, state, *expected)
            for state, expected in zip(STATES, state_totals.tolist())
        ]
        state_totals = transition_matrix.T @ state_totals
    schema = (
        "months_ahead int, state string, expected_accounts double, expected_mrr double"
    )
    return create_literal_df(history.sparkSession, rows, schema)
