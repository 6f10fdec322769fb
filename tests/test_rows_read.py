"""Tests that jobs avoid unnecessary reads, using the output row metrics of Spark's file scans."""

import re
from collections import Counter
from contextlib import contextmanager

import pytest

from seatwise.catalog import JOBS
from seatwise.sources.folders import Location
from seatwise.sources.keyed_table import BUCKETS_SETTING, DEFAULT_BUCKETS, KeyedTable
from seatwise.sources.schemas import (
    BILLING,
    COMPANIES,
    COMPANY_UPDATES,
    CSV_LINES,
    SUPPORT,
    USAGE,
)
from seatwise.sources.text_lines import stream_csv_lines
from seatwise.streaming.csv_ingest import CsvIngest
from tests.awkward import awkward_tables
from tests.tables import account, make_delivery, write_tables

ACCOUNT_IDS = [f"CUST_{number:04d}" for number in range(640)]


@pytest.fixture(scope="module")
def session(spark):
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return verbose_session


@contextmanager
def rows_scanned(spark, *folders):
    """Count the Parquet rows scanned inside the block, keyed by each folder name found in the scan path."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    counts = Counter()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return [
            execution.executionId()
            for execution in as_java(status_store.executionsList().takeRight(200))
        ]

    last_id = max(get_execution_ids(), default=-1)
    yield counts
    for execution_id in (
        execution_id for execution_id in get_execution_ids() if execution_id > last_id
    ):
        metric_values = {
            pair._1(): pair._2()
            for pair in as_java(status_store.executionMetrics(execution_id).toSeq())
        }
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet"):
                [metric] = [
                    metric
                    for metric in as_java(node.metrics())
                    if metric.name() == "number of output rows"
                ]
                row_count = int(
                    re.sub(r"\D", "", metric_values.get(metric.accumulatorId(), "0"))
                )
                counts.update(
                    {
                        folder: row_count
                        for folder in folders
                        if f"/{folder}" in node.desc()
                    }
                )


@pytest.mark.parametrize(
    "name", ["load_monthly_csv", "health_from_csv", "csv_quarantine"]
)
def test_csv_lines_are_scanned_twice(session, awkward_dir, name):
    with rows_scanned(session, "csv_lines") as rows_read:
        JOBS[name](session, awkward_dir).collect()
    assert 1.5 < rows_read["csv_lines"] / len(awkward_tables()[CSV_LINES]) <= 2


def test_streamed_csv_lines_are_scanned_twice(spark, awkward_dir, tmp_path):
    query = CsvIngest(Location(spark, str(tmp_path))).start(
        stream_csv_lines(spark, awkward_dir)
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * len(
        awkward_tables()[CSV_LINES]
    )


@pytest.mark.parametrize(
    "name, state",
    [
        ("stream_billing_totals", "records"),
        ("merge_monthly_facts", "account_months"),
        ("stream_friction_months", "incidents"),
    ],
)
def test_single_month_batch_reads_only_state_for_that_month(
    session, tmp_path, name, state
):
    def run_batch(month_offsets, days_after):
        late_payments = [
            make_delivery(company_id, n, days_after, payment_delay_days=20)
            for company_id in ACCOUNT_IDS
            for n in month_offsets
        ]
        input_dir = write_tables(
            tmp_path / "in", {BILLING: late_payments, USAGE: [], SUPPORT: []}
        )
        JOBS[name](session, input_dir, str(tmp_path / "out"))

    run_batch(range(-20, 0), 1)
    layer_names = [path.name for path in (tmp_path / "out").glob(f"**/{state}/rows-*")]
    with rows_scanned(session, *layer_names) as rows_read:
        run_batch([-5], 2)
    assert rows_read.total() == len(ACCOUNT_IDS)


@pytest.mark.parametrize(
    "name",
    [
        "stream_health_scores",
        "stream_usage_drop_alerts",
        "stream_churn_by_tier",
        "incremental_health_refresh",
        "upsert_companies",
        "account_version_history",
    ],
)
def test_two_account_batch_prunes_buckets_and_skips_processed_files(
    session, tmp_path, name
):
    def run_batch(company_ids, days_after):
        usage = [
            make_delivery(company_id, 0, days_after, active_users=days_after)
            for company_id in company_ids
        ]
        updates = [
            account(row["company_id"], update_id=n, changed_at=row["loaded_at"])
            for n, row in enumerate(usage)
        ]
        input_dir = write_tables(
            tmp_path / "in",
            {USAGE: usage, SUPPORT: [], BILLING: [], COMPANY_UPDATES: updates},
        )
        JOBS[name](session, input_dir, str(tmp_path / "out"))

    write_tables(tmp_path / "in", {COMPANIES: map(account, ACCOUNT_IDS)})
    run_batch(ACCOUNT_IDS, 1)
    layer_dirs = [
        path
        for path in (tmp_path / "out").glob("**/rows-*")
        if list(path.glob("key_part=*"))
    ]
    stored_row_count = sum(
        session.read.parquet(str(path)).count() for path in layer_dirs
    )
    with rows_scanned(
        session, USAGE.name, COMPANY_UPDATES.name, *(path.name for path in layer_dirs)
    ) as rows_read:
        run_batch(ACCOUNT_IDS[:2], 20)
    assert rows_read.pop(USAGE.name, 0) + rows_read.pop(COMPANY_UPDATES.name, 0) < 20
    assert 0 < rows_read.total() <= 3 * stored_row_count / DEFAULT_BUCKETS


def test_keyed_table_retains_initial_bucket_count(spark, tmp_path):
    KeyedTable(Location(spark, str(tmp_path)), ["id"]).replace(spark.range(100))
    other_session = spark.newSession()
    other_session.conf.set(BUCKETS_SETTING, "5")
    assert (
        KeyedTable(Location(other_session, str(tmp_path)), ["id"])
        .lookup(other_session.range(3))
        .count()
        == 3
    )
