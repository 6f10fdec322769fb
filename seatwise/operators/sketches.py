"""Low-cost feed monitoring. Each task builds a fixed-size sketch, and only the sketches are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    date_format,
    explode,
    inline,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from seatwise.functions.aggregates import QUARTILES

MONITORED_MEASURES = (
    "active_users",
    "logins",
    "avg_resolution_hours",
    "invoice_amount",
    "payment_delay_days",
)

# Quartiles have a relative rank error of at most 1/1000; distinct counts have a standard error of 0.8%.
_QUARTILE_ACCURACY = 1000
_LOG2_SKETCH_ENTRIES = 14


def measure_quartiles(
    account_months: DataFrame, measures: Sequence[str] = MONITORED_MEASURES
) -> DataFrame:
    """Compute the exact count, min and max, and approximate quartiles per measure and month."""

    def summarize(column: str) -> Column:
        value = col(column).cast("double")
        quartiles = percentile_approx(
            value, list(QUARTILES.values()), _QUARTILE_ACCURACY
        )
        return struct(
            count(value).alias("n_values"),
            F.min(value).alias("min_value"),
            *[quartiles[i].alias(label) for i, label in enumerate(QUARTILES)],
            F.max(value).alias("max_value"),
        ).alias(column)

    stats = (
        account_months.groupBy("month")
        .agg(*map(summarize, measures))
        .unpivot("month", measures, "metric", "summary")
    )
    return stats.select("metric", "month", "summary.*").filter(col("n_values") > 0)


def estimate_active_accounts(usage: DataFrame) -> DataFrame:
    """Estimate the number of distinct ids with active users per month, quarter and year, and overall.

    Longer periods are unions of the monthly sketches. A theta sketch retains the smallest hashes it has
    seen, so estimates are unaffected by duplicates or row order.
    """
    monthly_sketches = (
        usage.filter(col("active_users") > 0)
        .groupBy("month")
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_agg(xxhash64("company_id"), _LOG2_SKETCH_ENTRIES).alias("ids"),
        )
    )
    periods = array(
        *[date_format("month", fmt) for fmt in ("yyyy-MM", "yyyy-'Q'Q", "yyyy")],
        lit("all"),
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            theta_sketch_estimate(theta_union_agg("ids", _LOG2_SKETCH_ENTRIES)).alias(
                "approx_accounts"
            ),
        )
    )


def find_heavy_hitters(df: DataFrame, min_share: float) -> DataFrame:
    """Return the ids that make up at least ``min_share`` of a feed's rows.

    A frequent-items sketch yields at most ``2 / min_share`` candidates with no false negatives. A second
    scan counts the candidates, which avoids a full shuffle by id.
    """
    candidate_ids = df.freqItems(["company_id"], min_share / 2).first()[0]
    candidate_id = when(col("company_id").isin(candidate_ids), col("company_id"))
    row_counts = df.groupBy(candidate_id.alias("company_id")).agg(
        count("*").alias("approx_rows")
    )
    return (
        row_counts.agg(
            F.sum("approx_rows").alias("table_rows"),
            collect_list(struct("*")).alias("tallies"),
        )
        .select("table_rows", inline("tallies"))
        .filter(
            col("company_id").isNotNull()
            & (col("approx_rows") >= col("table_rows") * min_share)
        )
        .select("company_id", "table_rows", "approx_rows")
    )
