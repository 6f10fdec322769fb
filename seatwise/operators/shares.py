"""Repartition by key so that the number of rows per task stays bounded as a table grows.

Spark sizes file splits and shuffle partitions by compressed bytes. Narrow numeric rows use many times that
in a hash aggregate or a chain of sorts, so these stages derive their partition count from the row count instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when, xxhash64, zeroifnull

from seatwise.operators.relational import union_by_name
from seatwise.session import estimate_size_bytes

ROWS_PER_TASK_SETTING = "spark.seatwise.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

_ESTIMATED_BYTES_PER_ROW = 32
_SAMPLES_PER_TASK = 200
_HOT_KEY_TASK_FRACTION = 0.5


def repartition_with_skew_handling(
    df: DataFrame, key: str, pre_aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition by ``key`` based on the estimated row count. Return small or streaming inputs as is, without a scan.

    Rows with hot keys first go through ``pre_aggregate``, which must preserve their semantics. Hot keys and the row
    count are estimated from a sample of the key column. Sampling only affects how rows are routed, never the result.
    """
    spark = df.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    if (
        df.isStreaming
        or estimate_size_bytes(df) <= _ESTIMATED_BYTES_PER_ROW * rows_per_task
    ):
        return df

    sample_fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    sample_counts = (
        df.select(key)
        .sample(sample_fraction, seed=0)
        .groupBy(xxhash64(key).alias("hash"))
        .count()
    )
    task_fraction = col("count") / (sample_fraction * rows_per_task)
    hot_key_hash = when(task_fraction >= _HOT_KEY_TASK_FRACTION, col("hash"))
    n_tasks, hot_hashes = sample_counts.agg(
        zeroifnull(F.sum(task_fraction)), collect_list(hot_key_hash)
    ).first()
    if hot_hashes:
        is_hot_key = xxhash64(key).isin(sorted(hot_hashes))
        df = union_by_name(
            [df.filter(~is_hot_key), pre_aggregate(df.filter(is_hot_key))]
        )
    parallelism = spark.sparkContext.defaultParallelism
    return df.repartition(parallelism * max(1, math.ceil(n_tasks / parallelism)), key)
