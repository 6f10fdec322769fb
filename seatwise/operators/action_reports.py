"""Summaries and ranked lists over the final account table, for executives, sales and customer success."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_max,
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    try_divide,
    when,
)

from seatwise.functions.aggregates import (
    exact_mean,
    rounded_mean,
    score_summary_stats,
    total,
)
from seatwise.functions.logic import literal_map, argmax_name
from seatwise.functions.numeric import annualize, round_even
from seatwise.operators.accounts import (
    EDIT_ORDER,
    has_churned,
    is_active,
    latest_edits,
    update_by_key,
)
from seatwise.operators.expansion import (
    QUADRANTS,
    expansion_score_components,
    is_expansion_ready,
)
from seatwise.operators.health import SEGMENTS, is_at_risk, weakest_dimension
from seatwise.operators.relational import alias_columns, union_by_name, top_rows
from seatwise.session import create_literal_df
from seatwise.settings import ExpansionRules

# Prefixes for the contribution columns of the standard features. Other features use their full name.
_SHORT_NAMES = {
    "seat_utilization": "utilization",
    "avg_resolution_hours": "resolution",
    "avg_payment_delay": "delay",
}


def overview(accounts: DataFrame) -> DataFrame:
    """Return the headline metrics as a single row."""
    return accounts.agg(
        count("*").alias("n_accounts"),
        exact_mean(col("health_score"), 1).alias("mean_health"),
        avg("is_churned").alias("churn_rate"),
        count_if(is_at_risk()).alias("n_at_risk"),
        annualize(total("mrr", is_at_risk())).alias("at_risk_arr"),
        count_if(is_expansion_ready()).alias("n_expansion_ready"),
        annualize(total("mrr", is_expansion_ready())).alias("expansion_arr"),
    )


def expansion_score_breakdown(accounts: DataFrame, rules: ExpansionRules) -> DataFrame:
    """Return each account's expansion score and its unrounded components."""
    components = [
        column.alias(f"{name}_component")
        for name, column in expansion_score_components(rules).items()
    ]
    return accounts.select("company_id", *components, "expansion_score")


def upsell_summary(accounts: DataFrame) -> DataFrame:
    """Summarize expansion-ready accounts, their revenue, and the expansion score distribution over all accounts."""
    return accounts.agg(
        count("*").alias("n_accounts"),
        count_if(is_expansion_ready()).alias("n_ready"),
        total("mrr", is_expansion_ready()).alias("ready_mrr"),
        annualize(total("mrr", is_expansion_ready())).alias("ready_arr"),
        *score_summary_stats(col("expansion_score")),
    )


def summarize_by_quadrant(accounts: DataFrame) -> DataFrame:
    """Aggregate account count, revenue and churn rate for all four quadrants, including empty ones."""
    placeholders = create_literal_df(
        accounts.sparkSession, [(name,) for name in QUADRANTS], "action_quadrant string"
    )
    return (
        union_by_name([accounts, placeholders])
        .groupBy("action_quadrant")
        .agg(
            count("is_churned").alias("n_companies"),
            total("mrr").alias("total_mrr"),
            round_even(avg("is_churned"), 2).alias("churn_rate"),
        )
    )


def risk_by_segment(accounts: DataFrame) -> DataFrame:
    """Rank health segments by mean churn probability, highest first."""
    mean_probability = rounded_mean(col("churn_probability"), 3).alias(
        "mean_probability"
    )
    segments = accounts.groupBy("health_segment").agg(
        count("*").alias("n_companies"), mean_probability
    )
    return top_rows(
        segments,
        [desc("mean_probability"), asc("health_segment")],
        len(SEGMENTS),
        "risk_rank",
    )


def riskiest_accounts(
    accounts: DataFrame, contributions: Mapping[str, Column], limit: int
) -> DataFrame:
    """Return the active accounts most likely to churn, each with the feature contributing most to its log-odds."""
    sort_order = [desc("churn_probability"), asc("company_id")]
    return top_rows(
        accounts.filter(is_active()), sort_order, limit, "risk_rank"
    ).select(
        "risk_rank",
        "company_id",
        "mrr",
        "churn_probability",
        argmax_name(contributions).alias("reason"),
        array_max(array(*contributions.values())).alias("contribution"),
    )


def explain_churn_predictions(
    accounts: DataFrame, baseline: float, contributions: Mapping[str, Column]
) -> DataFrame:
    """Decompose each active account's churn log-odds into ``baseline`` plus per-feature contributions.

    Each row also includes its quadrant's active account count and revenue. The totals for the four quadrants are
    collected first and looked up in a literal map, which avoids shuffling the accounts by quadrant.
    """
    active_accounts = accounts.filter(is_active())
    quadrant = col("action_quadrant")
    quadrant_rows = summarize_by_quadrant(active_accounts).collect()
    quadrant_totals = {
        name: literal_map({row.action_quadrant: row[metric] for row in quadrant_rows})[
            quadrant
        ].cast("long")
        for name, metric in {
            "quadrant_accounts": "n_companies",
            "quadrant_mrr": "total_mrr",
        }.items()
    }
    return active_accounts.select(
        "company_id",
        "mrr",
        "health_score",
        *contributions,
        "churn_probability",
        lit(baseline).alias("baseline"),
        *[
            column.alias(f"{_SHORT_NAMES.get(name, name)}_contribution")
            for name, column in contributions.items()
        ],
        argmax_name(contributions).alias("reason"),
        quadrant,
        *alias_columns(quadrant_totals),
    )


def upsell_targets(accounts: DataFrame, limit: int) -> DataFrame:
    """Return the top expansion-ready accounts by expansion score, breaking ties by highest MRR."""
    sort_order = [desc("expansion_score"), desc("mrr"), asc("company_id")]
    return top_rows(
        accounts.filter(is_expansion_ready()), sort_order, limit, "target_rank"
    ).select(
        "target_rank",
        "company_id",
        "company_name",
        "plan_tier",
        "mrr",
        annualize(col("mrr")).alias("arr"),
        "seat_utilization",
        "expansion_score",
        "action_quadrant",
    )


def contact_list(accounts: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` active accounts by MRR per quadrant, with their weakest dimension as the reason.

    Spark applies the rank filter within each task before the shuffle, for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, which avoids sorting an entire quadrant.
    """
    rank_window = Window.partitionBy("action_quadrant").orderBy(
        desc("mrr"), asc("company_id")
    )
    ranked = accounts.filter(is_active()).withColumn(
        "contact_rank", row_number().over(rank_window)
    )
    return ranked.filter(col("contact_rank") <= limit).select(
        "action_quadrant",
        "contact_rank",
        "company_id",
        "company_name",
        "mrr",
        "health_score",
        "churn_probability",
        weakest_dimension().alias("reason"),
    )


def summarize_action_outcomes(
    accounts: DataFrame, companies: DataFrame, edits: DataFrame
) -> DataFrame:
    """Summarize churn and revenue outcomes of active accounts by recommended action, based on later ``edits``.

    Churned accounts have a current MRR of 0. Revenue is compared only where it is known both before and after;
    other accounts count toward ``n_unknown_revenue``. This requires ``companies``, because the final account
    table stores unknown revenue as 0.
    """
    recommendations = accounts.filter(is_active()).select(
        "company_id", "action_quadrant", "expansion_flag"
    )
    starting_accounts = recommendations.join(companies, "company_id").withColumn(
        "before", col("mrr")
    )
    updates = latest_edits(edits.select("company_id", "is_churned", "mrr", *EDIT_ORDER))
    mrr_change = col("after") - col("before")
    rates = {
        "churn_rate": col("n_left") / col("n_accounts"),
        "upsell_rate": try_divide(
            "n_grown", col("n_accounts") - col("n_unknown_revenue")
        ),
        "net_retention": try_divide("current_mrr", "starting_mrr"),
    }
    return (
        update_by_key(starting_accounts, updates, ["is_churned", "mrr"])
        .withColumn("after", when(is_active(), col("mrr")).otherwise(0))
        .groupBy("action_quadrant", "expansion_flag")
        .agg(
            count("*").alias("n_accounts"),
            count_if(has_churned()).alias("n_left"),
            count_if(is_active() & (mrr_change > 0)).alias("n_grown"),
            count_if(is_active() & (mrr_change < 0)).alias("n_shrunk"),
            count_if(mrr_change.isNull()).alias("n_unknown_revenue"),
            total("before", mrr_change.isNotNull()).alias("starting_mrr"),
            total("after", mrr_change.isNotNull()).alias("current_mrr"),
        )
        .withColumns(rates)
    )
