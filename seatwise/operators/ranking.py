"""Distributed ROC AUC for measuring how well a risk score ranks churned accounts above retained ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    try_divide,
    when,
)

RISKS_PER_BAND = 1024


def roc_auc(
    df: DataFrame,
    risk: Column,
    outcome: Column,
    weight: Column | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact area under the ROC curve per group as ``roc_auc``; null if either class is absent.

    AUC is the fraction of positive-negative pairs that are concordant (the positive has the higher ``risk``),
    with ties counting as half. To avoid materializing pairs or sorting all scores in one task, equal scores
    are aggregated first. Concordant pairs are then counted within bands of adjacent scores, then across bands.
    """
    row_weight = (lit(1) if weight is None else weight).cast("double")
    positives = col("positives")
    negatives = col("negatives")
    partials = df.groupBy(*by, risk.alias("risk")).agg(
        F.sum(when(outcome, row_weight).otherwise(0.0)).alias("positives"),
        F.sum(when(outcome, 0.0).otherwise(row_weight)).alias("negatives"),
    )
    partials = with_bands(
        partials.withColumn("wins", positives * negatives / 2), [*by, "risk"]
    )
    totals = _merge_auc_partials(
        _merge_auc_partials(partials, [*by, "band"], "risk"), by, "band"
    )
    return totals.select(
        *by, try_divide("wins", positives * negatives).alias("roc_auc")
    )


def with_bands(distinct_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a ``band`` ID that increases with ``order_by``, with at most ``RISKS_PER_BAND`` rows per band.

    The limit holds regardless of skew. Range partitioning samples the values to choose its boundaries,
    and row IDs increase monotonically across partitions.
    """
    sorted_df = distinct_df.repartitionByRange(*order_by).sortWithinPartitions(
        *order_by
    )
    return sorted_df.withColumn(
        "band", call_function("div", monotonically_increasing_id(), lit(RISKS_PER_BAND))
    )


def _merge_auc_partials(
    partials: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Sum ordered partial counts, adding the pairs of each partial's positives and all prior negatives to ``wins``."""
    prior_negatives = F.sum("negatives").over(
        Window.partitionBy(*keys).orderBy(order_by)
    ) - col("negatives")
    adjusted = partials.withColumn(
        "wins", col("wins") + col("positives") * prior_negatives
    )
    return adjusted.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("positives", "negatives", "wins")]
    )
