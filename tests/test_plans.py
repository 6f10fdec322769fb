"""Tests for physical plan properties that determine whether jobs scale on a cluster."""

import re

import pytest
from pyspark.sql.functions import col, least, lit, spark_partition_id

from seatwise.catalog import JOBS
from seatwise.operators.action_reports import contact_list
from seatwise.operators.deliveries import filter_by_load_time
from seatwise.operators.relational import join_skewed_lookup
from seatwise.plans.stages import load_health, load_months
from seatwise.session import create_literal_df
from seatwise.settings import DEFAULTS
from seatwise.sources.inputs import read_table
from seatwise.sources.schemas import FEATURES_FINAL, USAGE
from tests.tables import account, make_delivery, make_df

# Maximum number of shuffles allowed for each lazy job when broadcast joins are disabled.
SHUFFLE_COUNTS = {
    "account_features": 3,
    "account_cards": 3,
    "usage_features": 2,
    "segment_summary": 4,
    "health_drivers": 4,
    "health_weight_sensitivity": 4,
    "churn_pressure": 3,
    "segment_transitions": 4,
    "warning_lead_time": 3,
    "health_drift": 5,
    "seat_adjustments": 3,
    "mrr_movements": 4,
    "billing_reconciliation": 3,
    "weekly_alert_replay": 3,
    "health_score_changes": 3,
    "history_gaps": 3,
    "account_month_spine": 0,
    "assign_cohort": 0,
}

# The JVM does not JIT-compile methods above this size; interpreting them is about ten times slower.
MAX_COMPILED_METHOD_BYTES = 8000


def get_query_plan(df, capsys, mode="formatted"):
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def static(spark):
    """Return a session with AQE and automatic broadcast joins disabled, so plans are final before execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_jobs_run_in_jvm_within_shuffle_limit(static, sample_dir, capsys, name):
    plan = get_query_plan(JOBS[name](static, sample_dir), capsys)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|Broadcast", plan)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        <= SHUFFLE_COUNTS[name]
    )


@pytest.mark.parametrize(
    "name", [*SHUFFLE_COUNTS, "input_quality_audit", "feature_correlations"]
)
def test_codegen_methods_are_below_jit_size_limit(static, sample_dir, capsys, name):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        get_query_plan(JOBS[name](static, sample_dir), capsys, "codegen"),
    )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_scoring_prunes_unused_columns(static, sample_dir, capsys):
    read_schemas = " ".join(
        re.findall(
            "ReadSchema: .*",
            get_query_plan(JOBS["segment_summary"](static, sample_dir), capsys),
        )
    )
    assert "active_users" in read_schemas
    assert not re.search(
        "logins|key_action_count|invoice_amount|company_name", read_schemas
    )


def test_selecting_health_ids_and_labels_skips_feed_scans(static, sample_dir, capsys):
    plan = get_query_plan(
        load_health(static, sample_dir, DEFAULTS).select("company_id", "is_churned"),
        capsys,
    )
    assert not re.search("_monthly|Exchange", plan)


def test_load_time_filter_is_pushed_down(static, sample_dir, capsys):
    filtered_df = filter_by_load_time(
        read_table(static, sample_dir, USAGE), make_delivery("A", 0)["loaded_at"], None
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(loaded_at",
        get_query_plan(filtered_df, capsys),
    )


def test_deliveries_are_partially_aggregated_before_first_shuffle(
    static, sample_dir, capsys
):
    plan = get_query_plan(load_months(static, sample_dir), capsys, "simple")
    assert re.search(
        r"Exchange hashpartitioning.*\n.*\) HashAggregate.*partial_max_by", plan
    )


def test_contact_list_applies_group_limit_before_shuffle(spark, capsys):
    final_df = make_df(
        spark, FEATURES_FINAL, [account(str(number)) for number in range(100)]
    ).repartition(2)
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_query_plan(contact_list(final_df, 25), capsys, "simple"),
    )


def test_skewed_join_salts_hot_key_when_lookup_is_not_broadcast(cluster_like):
    skewed_df = cluster_like.range(3000).withColumn(
        "key", least(col("id") % 100, lit(2))
    )
    lookup_df = create_literal_df(
        cluster_like, [(1, "rare"), (2, "busy")], "key bigint, label string"
    )
    joined_df = join_skewed_lookup(
        skewed_df, lookup_df, ["key"], col("id") % 64, "left"
    ).withColumn("task", spark_partition_id())
    assert dict(joined_df.groupBy("label").count().collect()) == {
        None: 30,
        "rare": 30,
        "busy": 2940,
    }
    assert max(count for _, count in joined_df.groupBy("task").count().collect()) < 1500
