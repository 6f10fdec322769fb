"""Churn forecasting from point-in-time snapshots.

The standard model's features include a churned account's final months, so it only explains churn
retrospectively. A snapshot has no data after its as-of month, so a model trained on one is predictive.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sqrt, when

from seatwise.functions.aggregates import total
from seatwise.functions.logic import flag
from seatwise.functions.numeric import annualize
from seatwise.model.training import AggregatedSamples
from seatwise.operators.expansion import NOT_READY, with_actions
from seatwise.operators.history import health_as_of
from seatwise.operators.lifecycle import churns_in, churns_within
from seatwise.settings import ExpansionRules, ModelRules, Settings


def build_snapshot(
    companies: DataFrame,
    months: DataFrame,
    as_of: date,
    horizon: int,
    settings: Settings,
) -> DataFrame:
    """Build the point-in-time health table for accounts still active at the end of the ``as_of`` month.

    ``churned_later`` is 1 for accounts that churned within ``horizon`` months.
    """
    month = lit(as_of)
    health = health_as_of(
        companies.filter(~churns_in(month)),
        months,
        as_of,
        settings.health,
        settings.calendar,
    )
    return health.withColumn("churned_later", flag(churns_within(month, horizon)))


def forecast(
    train_df: DataFrame, scoring_df: DataFrame, rules: ModelRules, balanced: bool = True
) -> DataFrame:
    """Train on one snapshot and add ``probability`` to another, or null if ``train_df`` is missing a class.

    The probabilities sum to the expected number of churned accounts only when ``balanced`` is False.
    """
    samples = AggregatedSamples.of(train_df, rules.features, label="churned_later")
    if not samples.has_both_classes:
        return scoring_df.withColumn("probability", lit(None).cast("double"))
    return scoring_df.withColumn(
        "probability", samples.fit(samples.scaling(), rules, balanced).probability()
    )


def score_upsell(accounts: DataFrame, rules: ExpansionRules) -> DataFrame:
    """Compute the expansion score and flag for a forecast snapshot. The score is null if ``probability`` is null.

    Every account was active at snapshot time, so the current churn label is ignored.
    """
    probability = col("probability")
    return with_actions(
        accounts.withColumn("is_churned", lit(0)), probability, rules
    ).select(
        "company_id",
        "seats_licensed",
        "health_score",
        probability,
        when(probability.isNotNull(), col("expansion_score")).alias("expansion_score"),
        when(probability.isNotNull(), col("expansion_flag"))
        .otherwise(NOT_READY)
        .alias("expansion_flag"),
    )


def compute_expected_losses(accounts: DataFrame) -> DataFrame:
    """Compute expected churn and revenue loss per health segment from each account's ``probability``.

    ``mrr_loss_std`` is the standard deviation of the MRR loss, assuming accounts churn independently.
    """
    probability = col("probability")
    mrr = col("mrr")
    return accounts.groupBy("health_segment").agg(
        count("*").alias("n_accounts"),
        total("mrr").alias("total_mrr"),
        F.sum(probability).alias("expected_leavers"),
        F.sum(probability * mrr).alias("expected_mrr_loss"),
        annualize(F.sum(probability * mrr)).alias("expected_arr_loss"),
        sqrt(F.sum(probability * (1 - probability) * mrr * mrr)).alias("mrr_loss_std"),
    )
