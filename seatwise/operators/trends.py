"""Pre-churn trends and portfolio-wide drift in the health dimensions.

Both analyses aggregate the history before comparing months, so the comparison scales with the number of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    ln,
    when,
)

from seatwise.functions.aggregates import exact_mean, total, weighted_mean
from seatwise.functions.months import month_diff
from seatwise.functions.numeric import round_even
from seatwise.operators.accounts import is_active
from seatwise.operators.health import DIMENSIONS
from seatwise.operators.lifecycle import churns_in
from seatwise.operators.relational import explode_cases

# Conventional thresholds for the population stability index (PSI).
SHIFTING_FROM, SHIFTED_FROM = 0.1, 0.25

_N_BANDS, _POINTS_PER_BAND = 10, 10
# Added to every band's count to keep the PSI finite when a band is empty.
_SMOOTHING = 0.5


def compute_pre_churn_trends(history: DataFrame, lookback_months: int) -> DataFrame:
    """Compare each dimension's mean for churned and active accounts over the ``lookback_months`` before churn.

    Each churned account is compared with the scores of still-active accounts in the same calendar month,
    so a portfolio-wide dip is not mistaken for a churn signal.
    """
    months_to_churn = when(
        churns_in(col("final_month")), month_diff(col("month"), col("churn_month"))
    )
    means = [
        exact_mean(col(column), 2).alias(dimension)
        for dimension, column in DIMENSIONS.items()
    ]
    is_retained = isnull("months_before_leaving")
    n_accounts = col("n")
    retained_mean = F.max(when(is_retained, col("mean"))).over(
        Window.partitionBy("month", "dimension")
    )
    return (
        history.filter(is_active() | (months_to_churn <= lookback_months))
        .groupBy("month", months_to_churn.alias("months_before_leaving"))
        .agg(count("*").alias("n"), *means)
        .unpivot(
            ["month", "months_before_leaving", "n"],
            list(DIMENSIONS),
            "dimension",
            "mean",
        )
        .withColumn("stayer_mean", retained_mean)
        .dropna(subset=["months_before_leaving", "stayer_mean"])
        .groupBy("months_before_leaving", "dimension")
        .agg(
            total("n").alias("n_leavers"),
            weighted_mean(col("mean"), n_accounts).alias("leaver_mean"),
            weighted_mean(col("stayer_mean"), n_accounts).alias("stayer_mean"),
        )
        .withColumn("gap", col("leaver_mean") - col("stayer_mean"))
    )


def compute_dimension_drift(history: DataFrame) -> DataFrame:
    """Measure the drift of each dimension's monthly distribution from its distribution over all prior months.

    ``stability_index`` is the population stability index over ten-point bands. The first month has no
    baseline and is omitted.
    """
    bands = {
        dimension: {
            "band": least(
                floor(round_even(col(column), 2) / _POINTS_PER_BAND), lit(_N_BANDS - 1)
            )
        }
        for dimension, column in DIMENSIONS.items()
    }
    prior_window = (
        Window.partitionBy("dimension", "band")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    month_window = Window.partitionBy("dimension", "month")
    shares = {
        f"share_{period}": (col(period) + _SMOOTHING)
        / F.sum(col(period) + _SMOOTHING).over(month_window)
        for period in ("now", "before")
    }
    actual = col("share_now")
    expected = col("share_before")
    psi = col("stability_index")
    drift_status = (
        when(psi < SHIFTING_FROM, "stable")
        .when(psi < SHIFTED_FROM, "shifting")
        .otherwise("shifted")
    )
    return (
        history.select("month", explode_cases("dimension", bands))
        .groupBy("dimension", "month", col("band").alias("own_band"))
        .count()
        .withColumn("band", explode(lit(list(range(_N_BANDS)))))
        .repartition("dimension")
        .groupBy("dimension", "month", "band")
        .agg(total("count", col("own_band") == col("band")).alias("now"))
        .withColumn("before", F.sum("now").over(prior_window))
        .dropna(subset="before")
        .withColumns(shares)
        .groupBy("month", "dimension")
        .agg(
            F.sum("now").alias("n_accounts"),
            F.sum((actual - expected) * ln(actual / expected)).alias("stability_index"),
        )
        .withColumn("verdict", drift_status)
    )
