"""Tests that streaming jobs reach the same state regardless of batching, ordering, duplicates or restarts."""

import os

import pytest

from seatwise.catalog import JOBS
from seatwise.errors import OutputError
from seatwise.settings import HealthRules, LifecycleRules, Settings
from seatwise.sources.folders import Location
from seatwise.sources.schemas import (
    BILLING,
    COMPANIES,
    COMPANY_UPDATES,
    CSV_LINES,
    FEEDS,
    SUPPORT,
    USAGE,
)
from seatwise.sources.text_lines import LANDING_FOLDER, stream_csv_lines
from seatwise.streaming.csv_ingest import QUARANTINE, CsvIngest, stream_csv_ingest
from seatwise.streaming.friction import stream_friction_months
from seatwise.streaming.job import Pacing
from seatwise.streaming.running_totals import (
    stream_billing_totals,
    stream_churn_by_tier,
)
from seatwise.streaming.usage_alerts import stream_usage_drop_alerts
from tests.awkward import awkward_tables
from tests.compare import assert_matches, assert_same_rows
from tests.stops import stopped_at_record
from tests.tables import account, make_delivery, make_csv_header, month, write_tables

STREAMED_TABLES = {
    "stream_health_scores": FEEDS,
    "stream_usage_drop_alerts": [USAGE],
    "stream_billing_totals": [BILLING],
    "stream_friction_months": [SUPPORT, BILLING],
    "stream_churn_by_tier": [COMPANY_UPDATES],
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_handles_out_of_order_batches_restarts_and_duplicates(
    spark, awkward, tmp_path, name
):
    input_dir = write_tables(tmp_path / "in", {COMPANIES: awkward_tables()[COMPANIES]})

    def write_batch(row_slice):
        write_tables(
            tmp_path / "in",
            {
                table: awkward_tables()[table][row_slice]
                for table in STREAMED_TABLES[name]
            },
        )

    def run_job():
        return JOBS[name](
            spark,
            input_dir,
            str(tmp_path / "out"),
            pacing=Pacing(max_files_per_batch=1),
        )

    write_batch(slice(0, None, 3))
    write_batch(slice(1, None, 3))
    # The second commit ends the first micro-batch, or the second micro-batch for a single-table job.
    with stopped_at_record(2):
        run_job()
    run_job()
    write_batch(slice(2, None, 3))
    write_batch(slice(0, 40))
    with stopped_at_record(2):
        run_job()
    assert_matches(run_job(), awkward[name])


@pytest.mark.parametrize("name", [*STREAMED_TABLES, "stream_csv_ingest"])
def test_stream_without_input_files_returns_empty_result(spark, tmp_path, name):
    input_dir = write_tables(tmp_path / "in", {COMPANIES: []})
    for table in STREAMED_TABLES.get(name, [CSV_LINES]):
        (tmp_path / "in" / f"{table.name}.parquet").mkdir()
    assert JOBS[name](spark, input_dir, str(tmp_path / "out")).collect() == []


def test_stream_processes_files_regardless_of_age(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", {BILLING: [make_delivery("A", 0)]})
    output_dir = str(tmp_path / "out")
    stream_billing_totals(spark, input_dir, output_dir)
    processed_files = set((tmp_path / "in").glob("*/*"))
    write_tables(tmp_path / "in", {BILLING: [make_delivery("B", 0)]})
    (backdated_file,) = set((tmp_path / "in").glob("*/*")) - processed_files
    os.utime(backdated_file, (1_000_000, 1_000_000))
    assert stream_billing_totals(spark, input_dir, output_dir).first().n_invoices == 2


def test_alerts_are_created_updated_and_retracted(spark, tmp_path):
    def ingest_and_get_alerts(*rows):
        alerts_df = stream_usage_drop_alerts(
            spark, write_tables(tmp_path / "in", {USAGE: rows}), str(tmp_path / "out")
        )
        return [(row.month, row.baseline_month) for row in alerts_df.collect()]

    assert ingest_and_get_alerts(
        make_delivery("A", -5, active_users=10), make_delivery("A", 0, active_users=5)
    ) == [(month(0), month(-5))]
    assert ingest_and_get_alerts(
        make_delivery("A", -2, active_users=11), make_delivery("A", -1)
    ) == [(month(0), month(-2))]
    assert ingest_and_get_alerts(make_delivery("A", -2, 50, active_users=9)) == []


def test_friction_window_bounds_are_inclusive(cluster_like, tmp_path):
    def ingest_and_get_friction(tables):
        friction_df = stream_friction_months(
            cluster_like, write_tables(tmp_path / "in", tables), str(tmp_path / "out")
        )
        return [tuple(row)[2:] for row in friction_df.collect()]

    support_rows = [
        make_delivery("A", 0, 10, avg_resolution_hours=49.0),
        make_delivery("A", 0, 11, avg_resolution_hours=48.0),
    ]
    delays = {2.999999: 90, 3: 16, 10: 15, 17: 17, 17.000001: 99}
    billing_rows = [
        make_delivery("A", 0, days, payment_delay_days=delay)
        for days, delay in delays.items()
    ]
    assert ingest_and_get_friction({SUPPORT: support_rows, BILLING: []}) == []
    assert ingest_and_get_friction({SUPPORT: support_rows, BILLING: billing_rows}) == [
        (2, 49.0, 17)
    ]


def test_single_incident_pair_matches_only_within_max_gap(spark, tmp_path):
    load_days = {"at the gap": 8, "past the gap": 8.000001}
    support_rows = [
        make_delivery(name, 0, 1, avg_resolution_hours=49.0) for name in load_days
    ]
    billing_rows = [
        make_delivery(name, 0, days_after, payment_delay_days=16)
        for name, days_after in load_days.items()
    ]
    friction_df = stream_friction_months(
        spark, write_tables(tmp_path, {SUPPORT: support_rows, BILLING: billing_rows})
    )
    assert [tuple(row) for row in friction_df.collect()] == [
        ("at the gap", month(0), 1, 49.0, 16)
    ]


def test_tier_with_no_remaining_accounts_is_dropped(spark, tmp_path):
    update = {
        **account("A", plan_tier="Pro", mrr=7),
        "update_id": 1,
        "changed_at": make_delivery("A", 0)["loaded_at"],
    }
    input_dir = write_tables(
        tmp_path,
        {
            COMPANIES: [account("A", plan_tier="Basic", mrr=5)],
            COMPANY_UPDATES: [update],
        },
    )
    assert [tuple(row) for row in stream_churn_by_tier(spark, input_dir).collect()] == [
        ("Pro", 1, 0, 0.0, 7)
    ]


def test_ingest_writes_each_line_exactly_once_across_restart(spark, awkward, tmp_path):
    lines = awkward_tables()[CSV_LINES]
    output_dir = str(tmp_path / "out")
    for is_first in (True, False):
        batch = [
            line for line in lines if line["file_name"].startswith("a/") == is_first
        ]
        input_dir = write_tables(tmp_path / "in", {CSV_LINES: batch})
    with stopped_at_record(2):
        stream_csv_ingest(
            spark, input_dir, output_dir, pacing=Pacing(max_files_per_batch=1)
        )
    job = CsvIngest(Location(spark, output_dir) / "ingested")
    assert 0 < job.result().count() < len(awkward["stream_csv_ingest"])

    assert_matches(
        stream_csv_ingest(spark, input_dir, output_dir), awkward["stream_csv_ingest"]
    )
    assert_matches(job.table("companies"), awkward["load_companies_csv"])
    assert_matches(job.table(QUARANTINE), awkward["csv_quarantine"])


def test_running_ingest_discovers_new_csv_files(spark, tmp_path):
    def write_landing_file(folder_name, *lines):
        (tmp_path / LANDING_FOLDER / folder_name).mkdir(parents=True)
        (tmp_path / "upload").write_text(
            "\n".join([make_csv_header(BILLING), *lines]) + "\n"
        )
        (tmp_path / "upload").rename(
            tmp_path / LANDING_FOLDER / folder_name / "billing_monthly.csv"
        )

    write_landing_file("monday", "A,2025-01-01,1,1,0", "", "A,bad")
    job = CsvIngest(Location(spark, str(tmp_path / "out")))
    query = job.start(
        stream_csv_lines(spark, str(tmp_path)), Pacing(every="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        write_landing_file("tuesday")
        query.processAllAvailable()
    finally:
        query.stop()
    expected = [
        ("monday/billing_monthly.csv", 1, 1, 1),
        ("tuesday/billing_monthly.csv", 0, 0, 0),
    ]
    assert_same_rows(job.result().drop("feed").collect(), expected)


@pytest.mark.parametrize(
    "name", sorted(set(STREAMED_TABLES) - {"stream_churn_by_tier"})
)
def test_stream_rejects_restart_with_changed_rules(spark, tmp_path, name):
    input_dir = write_tables(
        tmp_path / "in", {table: [] for table in (COMPANIES, *FEEDS)}
    )
    JOBS[name](spark, input_dir, str(tmp_path / "out"))
    changed_settings = Settings(
        health=HealthRules(recent_months=6),
        lifecycle=LifecycleRules(late_payment_days=30),
    )
    with pytest.raises(OutputError, match="other rules"):
        JOBS[name](spark, input_dir, str(tmp_path / "out"), settings=changed_settings)
