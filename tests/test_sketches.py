"""Tests that approximate monitoring metrics stay within tolerance of the exact values."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from seatwise.functions.aggregates import QUARTILES
from seatwise.functions.text import account_id
from seatwise.operators import sketches
from seatwise.plans.monitoring import (
    approx_active_accounts,
    approx_heavy_senders,
    approx_metric_quartiles,
)
from seatwise.sources.schemas import FEEDS, USAGE
from tests.awkward import awkward_tables
from tests.compare import assert_same_rows, collect_by_key
from tests.tables import month


def test_quartile_rank_error_is_within_one_percent(spark, awkward_dir, awkward):
    values = defaultdict(list)
    for row in awkward.records("merge_monthly_facts"):
        for name in sketches.MONITORED_MEASURES:
            if row[name] is not None:
                values[name, row["month"]].append(row[name])
    result = approx_metric_quartiles(spark, awkward_dir).collect()
    assert sorted((row.metric, row.month) for row in result) == sorted(values)
    for row in result:
        sorted_values = sorted(values[row.metric, row.month])
        assert (row.n_values, row.min_value, row.max_value) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        for name, quantile in QUARTILES.items():
            low, high = np.quantile(
                sorted_values, [quantile - 0.01, quantile + 0.01], method="inverted_cdf"
            )
            assert low <= row[name] <= high


def test_quartiles_are_accurate_on_large_partitioned_input(spark):
    months_df = spark.range(0, 300_000, 1, 12).select(
        lit(month(0)).alias("month"), col("id").alias("logins")
    )
    row = sketches.measure_quartiles(months_df, ["logins"]).first()
    assert [row.p25, row.p50, row.p75] == pytest.approx(
        [75_000, 150_000, 225_000], abs=600
    )


def test_active_accounts_per_period(cluster_like, awkward_dir):
    ids_by_period = defaultdict(list)
    for row in awkward_tables()[USAGE]:
        if (row["active_users"] or 0) > 0:
            day = row["month"]
            for period in (
                f"{day:%Y-%m}",
                f"{day.year}-Q{(day.month + 2) // 3}",
                str(day.year),
                "all",
            ):
                ids_by_period[period].append(row["company_id"])
    expected = [
        (period, len(ids), len(set(ids))) for period, ids in ids_by_period.items()
    ]
    assert_same_rows(
        approx_active_accounts(cluster_like, awkward_dir).collect(), expected
    )


def test_distinct_estimate_is_accurate_and_unaffected_by_duplicates_or_partitioning(
    spark,
):
    usage_df = spark.range(200_000).select(
        account_id(col("id")).alias("company_id"),
        lit(month(0)).alias("month"),
        lit(1).alias("active_users"),
    )
    estimate, estimate_with_duplicates = (
        collect_by_key(sketches.estimate_active_accounts(df), "period")[
            "all"
        ].approx_accounts
        for df in (usage_df.coalesce(1), usage_df.union(usage_df).repartition(7))
    )
    assert estimate == estimate_with_duplicates == pytest.approx(200_000, rel=0.03)


def test_heavy_hitters_match_exact_counts(spark, awkward_dir):
    expected = []
    for feed in FEEDS:
        counts = Counter(row["company_id"] for row in awkward_tables()[feed])
        expected += [
            (feed.name, id_, counts.total(), n)
            for id_, n in counts.items()
            if n >= 0.02 * counts.total()
        ]
    assert_same_rows(approx_heavy_senders(spark, awkward_dir).collect(), expected)


def test_finds_heavy_hitter_at_threshold_in_high_cardinality_input(spark):
    company_id = when(col("id") % 50 == 0, "at limit").when(
        col("id") % 60 == 1, "below"
    )
    df = spark.range(0, 100_000, 1, 9).select(
        company_id.otherwise(account_id(col("id"))).alias("company_id")
    )
    assert [tuple(row) for row in sketches.find_heavy_hitters(df, 0.02).collect()] == [
        ("at limit", 100_000, 2000)
    ]
    assert sketches.find_heavy_hitters(df, 0.5).isEmpty()
