"""Summary reports and score validation for the account health table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    floor,
    lit,
    nullif,
    rint,
    sqrt,
    struct,
    try_divide,
    when,
)

from seatwise.functions.aggregates import (
    co_moment,
    exact_mean,
    score_summary_stats,
    total,
)
from seatwise.functions.logic import argmin_name
from seatwise.functions.numeric import annualize, to_fixed_point, round_even
from seatwise.functions.text import date_text, decimal_text, money_text, percent_text
from seatwise.operators.accounts import (
    account_counts,
    account_salt,
    unpivot_categories,
    churn_rate,
    has_churned,
    is_active,
)
from seatwise.operators.health import (
    DIMENSIONS,
    HEALTHY,
    SEGMENTS,
    health_score,
    health_segment,
    is_at_risk,
)
from seatwise.operators.ranking import roc_auc
from seatwise.operators.relational import (
    explode_cases,
    join_skewed_lookup,
    merge_summaries,
    top_rows,
)
from seatwise.session import checkpointed
from seatwise.settings import HealthRules, HealthWeights

CATEGORIES = ("industry", "company_size", "region", "plan_tier")

# Expected range of the correlation between health score and churn.
EXPECTED_CORRELATION = (-0.7, -0.4)


def score_distribution(health: DataFrame) -> DataFrame:
    """Return a single row of health score summary statistics."""
    return health.agg(
        count("*").alias("n_accounts"), *score_summary_stats(col("health_score"))
    )


def segment_summary(health: DataFrame) -> DataFrame:
    """Aggregate accounts, MRR and churn per segment, with churn lift relative to the Healthy segment."""
    segments = health.groupBy("health_segment").agg(
        *account_counts(), total("mrr").alias("total_mrr")
    )
    ranked = top_rows(
        segments,
        [desc("n_companies"), asc("health_segment")],
        len(SEGMENTS),
        "size_rank",
    )
    healthy_rate = F.max(when(col("health_segment") == HEALTHY, churn_rate())).over(
        Window.partitionBy()
    )
    return ranked.select(
        "health_segment",
        "size_rank",
        "n_companies",
        "n_churned",
        "total_mrr",
        round_even(churn_rate(), 3).alias("churn_rate"),
        try_divide(churn_rate(), healthy_rate).alias("churn_lift"),
    )


def revenue_at_risk(health: DataFrame) -> DataFrame:
    """Return the count, MRR and ARR of all At-Risk accounts and of the active subset."""
    return health.filter(is_at_risk()).agg(
        count("*").alias("n_at_risk"),
        total("mrr").alias("mrr_at_risk"),
        annualize(total("mrr")).alias("arr_at_risk"),
        count_if(is_active()).alias("n_active_at_risk"),
        total("mrr", is_active()).alias("active_mrr_at_risk"),
        annualize(total("mrr", is_active())).alias("active_arr_at_risk"),
    )


def validate_scores_against_churn(health: DataFrame) -> DataFrame:
    """Check that low scores indicate churn, using mean score per label, point-biserial correlation and AUC.

    All metrics are derived from a histogram of accounts by score and label, which has at most 2,002 rows.
    """
    tenths, n = col("tenths"), col("count")
    histogram = health.groupBy(
        to_fixed_point(col("health_score"), 1).alias("tenths"), "is_churned"
    ).count()

    def mean_score(condition: Column) -> Column:
        return (
            rint(try_divide(total("points", condition), total("count", condition))) / 10
        )

    n_accounts = total("count")
    n_churned = total("count", has_churned())
    score_sum = total("points")
    covariance = co_moment(
        n_accounts, score_sum, n_churned, total("points", has_churned())
    )
    score_variance = co_moment(
        n_accounts, score_sum, score_sum, F.sum(n * tenths * tenths)
    )
    label_variance = co_moment(n_accounts, n_churned, n_churned, n_churned)
    correlation = round_even(
        try_divide(covariance, sqrt(score_variance * label_variance)), 3
    )
    stats = histogram.withColumn("points", n * tenths).agg(
        total("count", is_active()).alias("n_retained"),
        n_churned.alias("n_churned"),
        mean_score(is_active()).alias("mean_score_retained"),
        mean_score(has_churned()).alias("mean_score_churned"),
        correlation.alias("correlation"),
    )
    in_range = coalesce(col("correlation").between(*EXPECTED_CORRELATION), lit(False))
    auc = roc_auc(histogram, risk=1 - tenths / 1000, outcome=has_churned(), weight=n)
    return merge_summaries(stats.withColumn("in_expected_range", in_range), auc)


def dimension_means(
    health: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return the mean of each health dimension and the weakest dimension for each category value."""
    means = {
        dimension: exact_mean(col(column), 2)
        for dimension, column in DIMENSIONS.items()
    }
    unpivoted = unpivot_categories(
        health, categories, [*DIMENSIONS.values(), "health_score"]
    )
    return unpivoted.groupBy("dimension", "group_value").agg(
        count("*").alias("n_companies"),
        *[mean.alias(f"mean_{dimension}") for dimension, mean in means.items()],
        exact_mean(col("health_score"), 1).alias("mean_score"),
        argmin_name(means).alias("weakest"),
    )


def peer_ranks(
    health: DataFrame, peer_columns: Sequence[str] = ("industry", "company_size")
) -> DataFrame:
    """Rank each active account among its active peers, adding the group's size and exact median score.

    Peer groups can be heavily skewed, so the windows run over each group's score histogram (at most
    1,001 rows) and the result is joined back to the accounts.
    """
    active = health.filter(is_active())
    accounts = checkpointed(
        active.select(
            "company_id", "health_score", struct(*peer_columns).alias("peers")
        )
    )
    peer_window = Window.partitionBy("peers")
    score = col("health_score")
    n_peers = col("n_peers")
    rank = col("peer_rank")
    n_tied = col("count")

    def score_at(position: Column) -> Column:
        return F.min(when(rank <= position, score)).over(peer_window)

    median = (score_at(floor((n_peers + 1) / 2)) + score_at(floor(n_peers / 2) + 1)) / 2
    score_ranks = (
        accounts.groupBy("peers", "health_score")
        .count()
        .withColumn("n_peers", F.sum(n_tied).over(peer_window))
        .withColumn(
            "peer_rank",
            F.sum(n_tied).over(peer_window.orderBy(score.desc())) - n_tied + 1,
        )
        .withColumn("peer_median", median)
    )
    ranked = join_skewed_lookup(
        accounts, score_ranks.drop("count"), ["peers", "health_score"], account_salt()
    )
    return ranked.select(
        "company_id", "health_score", "n_peers", "peer_rank", "peer_median"
    )


def weight_sensitivity(
    scored: DataFrame, scenarios: Mapping[str, HealthWeights], rules: HealthRules
) -> DataFrame:
    """Summarize segments under each weight scenario, counting accounts reassigned from another segment.

    ``scored`` is the output of ``with_health``, so its dimensions are unrounded.
    """
    scores = {
        name: {"score": health_score(weights)} for name, weights in scenarios.items()
    }
    return (
        scored.select(
            "is_churned",
            "mrr",
            col("health_segment").alias("current"),
            explode_cases("scenario", scores),
        )
        .withColumn("health_segment", health_segment(col("score"), rules))
        .groupBy("scenario", "health_segment")
        .agg(
            *account_counts(),
            total("mrr").alias("total_mrr"),
            count_if(col("health_segment") != col("current")).alias("n_moved_in"),
        )
    )


def account_cards(health: DataFrame) -> DataFrame:
    """Format each account's key metrics for display."""
    return health.select(
        "company_id",
        concat_ws(" ", nullif("company_name", lit("")), "company_id").alias("title"),
        date_text(col("signup_date")).alias("signup_text"),
        money_text(col("mrr")).alias("mrr_text"),
        percent_text(col("seat_utilization")).alias("utilization_text"),
        concat_ws(" ", "health_segment", decimal_text(col("health_score"), 1)).alias(
            "health_text"
        ),
    )
