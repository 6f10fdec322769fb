"""General-purpose DataFrame operators that tolerate key skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)

from seatwise.session import fits_broadcast


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge one-row summaries with different columns into one row, without a join."""
    combined = union_by_name(summaries)
    return combined.agg(*[F.max(name).alias(name) for name in combined.columns])


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [column.alias(name) for name, column in columns.items()]


def explode_cases(
    label_col: str, cases: Mapping[object, Mapping[str, Column]]
) -> Column:
    """Build a generator column that emits one row per case: its key as ``label_col``, followed by its columns."""
    return inline(
        array(
            *[
                struct(lit(key).alias(label_col), *alias_columns(row))
                for key, row in cases.items()
            ]
        )
    )


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``."""
    return _select_row_per_key(df, keys, order_by, min_by)


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order_by``. Nulls sort first."""
    return _select_row_per_key(df, keys, order_by, max_by)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    """Select one row per key with an aggregate rather than a window, so hot keys are reduced before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    deduped = df.groupBy(*keys).agg(
        agg_fn(struct(*value_cols), struct(*order_by)).alias("winner")
    )
    return deduped.select(*keys, "winner.*")


def top_rows(
    df: DataFrame, order_by: Sequence[Column], limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1. Each task emits only its local top rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def join_skewed_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed DataFrame to ``lookup``, which must have one row per join key.

    The lookup is broadcast if its measured size is small enough. Otherwise the join is salted with ``salt``,
    a non-null expression on ``df``, and each lookup row is replicated once per salt value present for its key.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    salted = df.withColumn("salt", salt)
    salted_lookup = salted.select(*keys, "salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "salt"], how).drop("salt")


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk: Column,
    sums: Mapping[str, str],
) -> DataFrame:
    """Add running sums per key without sorting all of a key's rows in a single task.

    ``sums`` maps each output column to its source column. Rows tied on ``order_by`` get the same sum.
    ``chunk`` must be non-decreasing in ``order_by``: running sums are computed within each chunk, then
    offset by the totals of the preceding chunks.
    """
    chunked = df.withColumn("chunk", chunk)
    chunk_keys = [*keys, "chunk"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_offsets = (
        chunked.groupBy(*chunk_keys)
        .agg(*[F.sum(source).alias(name) for name, source in sums.items()])
        .withColumns(
            {
                name: coalesce(F.sum(name).over(preceding_window), lit(0))
                for name in sums
            }
        )
    )
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(*order_by)
    running_sums = {
        name: col(name) + F.sum(source).over(chunk_window)
        for name, source in sums.items()
    }
    return (
        chunked.join(chunk_offsets, chunk_keys).withColumns(running_sums).drop("chunk")
    )
