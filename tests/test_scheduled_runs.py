"""Tests for jobs that persist their output, covering reruns, restarts and changing inputs."""

import random
from datetime import datetime, timedelta

import pytest

from seatwise.catalog import JOBS
from seatwise.errors import InputError
from seatwise.model.training import AggregatedSamples
from seatwise.plans.account_state import HealthStore
from seatwise.plans.dashboard import dashboard_dataset_refresh, read_dashboard_table
from seatwise.plans.history import monthly_health_history
from seatwise.plans.incremental import incremental_health_refresh
from seatwise.plans.modelling import FINAL_TABLE, IMPORTANCE_TABLE
from seatwise.plans.refresh import full_refresh, refresh_acceptance_checks
from seatwise.plans.scoring import HEALTH_TABLE
from seatwise.plans.updates import (
    account_version_history,
    merge_monthly_facts,
    upsert_companies,
)
from seatwise.settings import HealthRules, ModelRules, Settings
from seatwise.sources.files import read_csv
from seatwise.sources.folders import Location
from seatwise.sources.inputs import read_table
from seatwise.sources.keyed_table import KeyedTable
from seatwise.sources.schemas import (
    ACCOUNT_MONTH_KEY,
    BIGINT,
    BILLING,
    COMPANIES,
    COMPANY_UPDATES,
    FEATURE_IMPORTANCE,
    FEATURES_FINAL,
    FEATURES_HEALTH,
    FEEDS,
    SUPPORT,
    USAGE,
    Table,
)
from tests.awkward import awkward_tables
from tests.compare import (
    ExpectedResults,
    assert_matches,
    assert_same_rows,
    collect_by_key,
)
from tests.stops import stopped_at_record
from tests.tables import account, make_delivery, make_csv_header, month, write_tables


def get_part_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


@pytest.fixture(scope="module")
def refreshed(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("refreshed")
    full_refresh(spark, sample_dir, str(output_dir))
    return output_dir


def test_rerunning_completed_refresh_does_not_rewrite_files(
    spark, sample_dir, sample, refreshed
):
    mtimes_before = get_part_file_mtimes(refreshed)
    assert_matches(
        full_refresh(spark, sample_dir, str(refreshed)), sample["full_refresh"]
    )
    assert get_part_file_mtimes(refreshed) == mtimes_before


def test_feature_importance_is_stored_in_rank_order(sample, refreshed):
    (part_file,) = (refreshed / IMPORTANCE_TABLE).glob("part-*")
    header, *lines = part_file.read_text().splitlines()
    assert header.split(",") == FEATURE_IMPORTANCE.columns
    assert lines == [
        ",".join(map(str, row[:4]))
        for row in sample["churn_drivers"].order("driver_rank").fetchall()
    ]


@pytest.mark.parametrize(
    "name",
    [
        "segment_summary",
        "peer_health_ranks",
        "executive_overview",
        "account_action_list",
    ],
)
def test_reports_run_on_refresh_output(spark, sample, refreshed, name):
    assert_matches(JOBS[name](spark, str(refreshed)), sample[name])


def test_reports_use_saved_model_regardless_of_settings(
    spark, sample_dir, tmp_path, monkeypatch
):
    settings = Settings(model=ModelRules(c_value=0.001, seed=7))
    output_dir = str(tmp_path / "run")
    full_refresh(spark, sample_dir, output_dir, settings=settings)
    job_names = [
        "churn_risk_reasons",
        "active_account_explanations",
        "churn_model_metrics",
        "churn_predictions",
    ]
    expected = {
        name: JOBS[name](spark, sample_dir, settings=settings).collect()
        for name in job_names
    }

    monkeypatch.delattr(AggregatedSamples, "fit")
    for name in job_names:
        assert_same_rows(JOBS[name](spark, output_dir).collect(), expected[name])
    assert (
        refresh_acceptance_checks(
            spark, sample_dir, output_dir, settings=settings
        ).count()
        == 7
    )


def test_refresh_warns_on_flipped_coefficient_sign_and_still_publishes(
    spark, tmp_path, caplog
):
    # In this dataset, the accounts with the highest usage churn.
    tables = {
        COMPANIES: [account(f"A{n}", is_churned=int(n % 10 > 6)) for n in range(40)],
        USAGE: [make_delivery(f"A{n}", 0, active_users=n % 10) for n in range(40)],
        SUPPORT: [
            make_delivery(f"A{n}", 0, avg_resolution_hours=n % 10 * 1.0)
            for n in range(40)
        ],
        BILLING: [],
    }
    input_dir = write_tables(tmp_path / "in", tables)
    output_dir = str(tmp_path / "out")
    assert (
        collect_by_key(full_refresh(spark, input_dir, output_dir), "output_name")[
            "features_final"
        ].n_rows
        == 40
    )
    assert (
        "sign_seat_utilization" in caplog.text
        and "sign_avg_resolution_hours" not in caplog.text
    )
    checks = collect_by_key(
        refresh_acceptance_checks(spark, input_dir, output_dir), "check_name"
    )
    assert {name for name, check in checks.items() if check.passed} == {
        "sign_avg_resolution_hours",
        "test_auc",
    }
    assert tuple(checks["sign_avg_payment_delay"])[1:] == (30, 0.0, False)
    assert tuple(checks["churn_gradient"])[1:] == (40, None, False)


def test_history_reports_run_on_stored_history(spark, awkward_dir, awkward, tmp_path):
    monthly_health_history(spark, awkward_dir, str(tmp_path))
    monthly_health_history(spark, awkward_dir, str(tmp_path), month=month(-2))
    reports = [
        "segment_transitions",
        "forward_churn_by_segment",
        "warning_lead_time",
        "churn_lead_up",
        "health_drift",
    ]
    for name in [*reports, "segment_forecast"]:
        assert_matches(JOBS[name](spark, str(tmp_path)), awkward[name])


def test_reports_reject_partially_written_table(spark, tmp_path):
    (tmp_path / HEALTH_TABLE).mkdir()
    (tmp_path / HEALTH_TABLE / "part-0.csv").write_text(
        make_csv_header(FEATURES_HEALTH)
    )
    with pytest.raises(InputError, match="not written completely"):
        JOBS["segment_summary"](spark, str(tmp_path))


def test_reports_read_single_file_table(spark, sample, tmp_path):
    sample["features_health"].write_parquet(str(tmp_path / "features_health.parquet"))
    assert_matches(
        JOBS["segment_summary"](spark, str(tmp_path)), sample["segment_summary"]
    )


def test_refresh_resumes_and_overwrites_output_on_new_input(
    spark, sample_dir, sample, awkward_dir, awkward, tmp_path
):
    def assert_final_table_matches(expected):
        assert_matches(read_table(spark, str(tmp_path), FEATURES_FINAL), expected)
        assert_matches(
            read_csv(
                Location(spark, str(tmp_path / FINAL_TABLE)), FEATURES_FINAL.schema
            ),
            expected,
        )

    with stopped_at_record(2):
        full_refresh(spark, sample_dir, str(tmp_path))
    health_mtimes = get_part_file_mtimes(tmp_path / HEALTH_TABLE)
    next(iter(get_part_file_mtimes(tmp_path / FINAL_TABLE))).write_text("cut off")

    full_refresh(spark, sample_dir, str(tmp_path))
    assert get_part_file_mtimes(tmp_path / HEALTH_TABLE) == health_mtimes
    assert_final_table_matches(sample["features_final"])

    full_refresh(spark, awkward_dir, str(tmp_path))
    assert_final_table_matches(awkward["features_final"])


def test_refresh_writes_nothing_for_invalid_input_schema(spark, tmp_path):
    tables = {
        Table("companies", {"company_id": BIGINT}): [],
        **{feed: [] for feed in FEEDS},
    }
    with pytest.raises(InputError):
        full_refresh(
            spark, write_tables(tmp_path / "in", tables), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_dashboard_release_is_published_atomically(
    spark, sample_dir, sample, awkward_dir, tmp_path
):
    manifest = dashboard_dataset_refresh(spark, sample_dir, str(tmp_path)).collect()
    with stopped_at_record(1):
        dashboard_dataset_refresh(spark, awkward_dir, str(tmp_path))
    assert len({row.page for row in manifest}) == 5
    for row in manifest:
        assert (row.n_rows, row.n_columns) == sample[row.table_name].shape
        assert_matches(
            read_dashboard_table(spark, str(tmp_path), row.table_name),
            sample[row.table_name],
            1e-6,
        )


def test_incremental_refresh_matches_full_recompute(
    spark, awkward_dir, awkward, tmp_path
):
    cutoff = datetime(2025, 2, 4)
    previous_results = ExpectedResults(
        awkward_dir, {feed.name: f"loaded_at < '{cutoff}'" for feed in FEEDS}
    )
    previous_by_id = {
        row["company_id"]: row for row in previous_results.records("features_health")
    }
    updated_ids = {
        row["company_id"]
        for row in awkward.records("all_deliveries")
        if row["loaded_at"] >= cutoff
    }
    expected = []
    for current in awkward.records("features_health"):
        previous = previous_by_id[current["company_id"]]
        health_values = [
            row[name]
            for row in (previous, current)
            for name in ("health_score", "health_segment")
        ]
        newly_at_risk = (
            previous["health_segment"] != current["health_segment"] == "At-Risk"
        )
        expected.append(
            (
                current["company_id"],
                *health_values,
                current["company_id"] in updated_ids,
                newly_at_risk,
            )
        )
    assert any(row[-1] for row in expected)

    with stopped_at_record(2):
        incremental_health_refresh(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        incremental_health_refresh(spark, awkward_dir, str(tmp_path)).collect(),
        expected,
    )
    mtimes_before = get_part_file_mtimes(tmp_path)
    assert_same_rows(
        incremental_health_refresh(spark, awkward_dir, str(tmp_path)).collect(),
        expected,
    )
    assert get_part_file_mtimes(tmp_path) == mtimes_before

    store = HealthStore(
        Location(spark, str(tmp_path / "current_health")), HealthRules()
    )
    assert_matches(store.health().drop("latest_month"), awkward["features_health"])
    assert {
        row.company_id for row in store.table.last_written().collect()
    } == updated_ids
    with pytest.raises(ValueError, match="other rules"):
        HealthStore(
            Location(spark, str(tmp_path / "current_health")),
            HealthRules(recent_months=6),
        )


def test_incremental_refresh_handles_account_changes_and_lagging_feeds(spark, tmp_path):
    usage = [
        make_delivery(name, -1, active_users=5)
        for name in ("same", "resized", "removed", "added", "lagging")
    ]
    tables = {
        COMPANIES: [
            account(name) for name in ("same", "resized", "removed", "lagging")
        ],
        USAGE: [*usage, make_delivery("stranger", 0, 30)],
        SUPPORT: [],
        BILLING: [],
    }
    incremental_health_refresh(
        spark, write_tables(tmp_path / "first", tables), str(tmp_path / "out")
    )

    tables[COMPANIES] = [
        account("same"),
        account("resized", seats_licensed=5),
        account("added"),
        account("lagging"),
    ]
    tables[BILLING] = [make_delivery("lagging", 0, 10, payment_delay_days=30)]
    updated_dir = write_tables(tmp_path / "later", tables)
    result = collect_by_key(
        incremental_health_refresh(spark, updated_dir, str(tmp_path / "out"))
    )
    expected = {
        row["company_id"]: row["health_score"]
        for row in ExpectedResults(updated_dir).records("features_health")
    }
    assert {name: row.health_score for name, row in result.items()} == expected
    assert {name for name, row in result.items() if row.rescored} == {
        "resized",
        "added",
        "lagging",
    }
    assert result["added"].previous_score is None


def test_future_load_time_does_not_skip_subsequent_deliveries(spark, tmp_path):
    future_row = {**make_delivery("A", 0), "loaded_at": datetime(9000, 1, 1)}
    tables = {
        COMPANIES: [account("A"), account("B")],
        USAGE: [future_row],
        SUPPORT: [],
        BILLING: [],
    }
    input_dir = write_tables(tmp_path / "in", tables)
    output_dir = str(tmp_path / "out")
    incremental_health_refresh(spark, input_dir, output_dir)
    write_tables(tmp_path / "in", {USAGE: [make_delivery("B", 0, 20, active_users=10)]})
    assert collect_by_key(incremental_health_refresh(spark, input_dir, output_dir))[
        "B"
    ].rescored


def test_incremental_refresh_ingests_late_and_overwritten_files(
    spark, awkward, tmp_path
):
    input_dir = tmp_path / "in put+"
    output_dir = tmp_path / "out"
    tables = awkward_tables()

    def refresh_and_read_health():
        incremental_health_refresh(spark, str(input_dir), str(output_dir))
        return (
            HealthStore(
                Location(spark, str(output_dir / "current_health")), HealthRules()
            )
            .health()
            .drop("latest_month")
        )

    def write_batch(batch_index):
        write_tables(input_dir, {feed: tables[feed][batch_index::3] for feed in FEEDS})

    write_tables(input_dir, {COMPANIES: tables[COMPANIES]})
    write_batch(0)
    with stopped_at_record(2):
        refresh_and_read_health()
    write_batch(1)
    refresh_and_read_health()
    write_batch(2)
    with stopped_at_record(1):
        refresh_and_read_health()
    assert_matches(refresh_and_read_health(), awkward["features_health"])

    write_tables(
        tmp_path / "other", {USAGE: [make_delivery("CUST_0002", 5, active_users=1)]}
    )
    next(input_dir.glob("usage*/*")).write_bytes(
        next((tmp_path / "other").glob("*/*")).read_bytes()
    )
    assert_matches(
        refresh_and_read_health(), ExpectedResults(str(input_dir))["features_health"]
    )


def test_incremental_refresh_ingests_late_csv_file(spark, tmp_path):
    tables = {COMPANIES: [account("A")], USAGE: [], SUPPORT: []}
    input_dir = write_tables(tmp_path / "in", tables)
    output_dir = str(tmp_path / "out")
    (tmp_path / "in" / "billing_monthly.csv").mkdir()
    for filename, line, score in (
        ("a.csv", "A,2025-01-01,1,0,0", 52.5),
        ("b.csv", "A,2024-12-01,1,30,0", 46.5),
    ):
        (tmp_path / "in" / "billing_monthly.csv" / filename).write_text(
            f"{make_csv_header(BILLING)}\n{line}\n"
        )
        assert (
            incremental_health_refresh(spark, input_dir, output_dir)
            .first()
            .health_score
            == score
        )


@pytest.mark.parametrize("name", ["upsert_companies", "account_version_history"])
def test_rerun_on_changed_accounts_matches_fresh_run(
    spark, awkward_dir, awkward, tmp_path, name
):
    initial_companies = [
        {**company, "mrr": 1} for company in awkward_tables()[COMPANIES][:100]
    ] + [account("gone since")]
    updates = awkward_tables()[COMPANY_UPDATES]
    input_dir = write_tables(
        tmp_path / "in", {COMPANIES: initial_companies, COMPANY_UPDATES: updates[:80]}
    )
    JOBS[name](spark, input_dir, str(tmp_path / "out"))
    updated_tables = {
        COMPANIES: awkward_tables()[COMPANIES],
        COMPANY_UPDATES: updates[80:],
    }
    assert_matches(
        JOBS[name](
            spark,
            write_tables(tmp_path / "later", updated_tables),
            str(tmp_path / "out"),
        ),
        awkward[name],
    )


def test_late_update_can_restore_and_collapse_versions(spark, tmp_path):
    def apply_update(update_id, day, mrr):
        update = {
            **account("A", mrr=mrr),
            "update_id": update_id,
            "changed_at": datetime(2025, 2, day),
        }
        input_dir = write_tables(tmp_path / "in", {COMPANY_UPDATES: [update]})
        rows = sorted(
            account_version_history(spark, input_dir, str(tmp_path / "out")).collect()
        )
        return [
            (row.version_no, row.mrr, row.valid_to and row.valid_to.day, row.is_current)
            for row in rows
        ]

    write_tables(tmp_path / "in", {COMPANIES: [account("A", mrr=5)]})
    assert apply_update(1, day=20, mrr=5) == [(1, 5, None, True)]
    assert apply_update(2, day=10, mrr=None) == [
        (1, 5, 10, False),
        (2, None, 20, False),
        (3, 5, None, True),
    ]
    assert apply_update(3, day=10, mrr=5) == [(1, 5, None, True)]


def test_hot_key_version_history_is_correct_across_hours_batches_and_restarts(
    cluster_like, tmp_path
):
    rng = random.Random(3)
    start = datetime(2025, 3, 9)
    updates = [
        account(
            "A",
            mrr=rng.choice([1, 1, 1, None]),
            update_id=n,
            changed_at=start + timedelta(minutes=minute),
        )
        for n, minute in enumerate(rng.choices(range(3000), k=300))
    ]
    input_dir = write_tables(tmp_path / "in", {COMPANIES: [account("A", mrr=1)]})
    output_dir = str(tmp_path / "out")
    for batch in (updates[150:], updates[:200]):
        write_tables(tmp_path / "in", {COMPANY_UPDATES: batch})
        with stopped_at_record(1):
            account_version_history(cluster_like, input_dir, output_dir)
        assert_matches(
            account_version_history(cluster_like, input_dir, output_dir),
            ExpectedResults(input_dir)["account_version_history"],
        )


def test_merge_monthly_facts_handles_out_of_order_batches_and_restarts(
    spark, awkward, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    cutoffs = [datetime(2024, 6, 1)]
    write_tables(input_dir, {feed: awkward_tables()[feed][::2] for feed in FEEDS})
    with stopped_at_record(2):
        merge_monthly_facts(spark, str(input_dir), output_dir, cutoffs=cutoffs)
    merge_monthly_facts(spark, str(input_dir), output_dir, cutoffs=cutoffs)
    assert (
        KeyedTable(
            Location(spark, output_dir) / "account_months", ACCOUNT_MONTH_KEY
        ).version
        == 2
    )

    write_tables(input_dir, {feed: awkward_tables()[feed][1::2] for feed in FEEDS})
    assert_matches(
        merge_monthly_facts(spark, str(input_dir), output_dir, cutoffs=[]),
        awkward["merge_monthly_facts"],
    )


def test_late_updates_do_not_overwrite_newer_updates(spark, awkward, tmp_path):
    updates = sorted(
        awkward_tables()[COMPANY_UPDATES],
        key=lambda update: update["changed_at"],
        reverse=True,
    )
    newer_dir, older_dir = (
        write_tables(
            tmp_path / name,
            {COMPANIES: awkward_tables()[COMPANIES], COMPANY_UPDATES: batch},
        )
        for name, batch in [("newer", updates[:70]), ("older", updates[60:])]
    )
    with stopped_at_record(2):
        upsert_companies(spark, newer_dir, str(tmp_path / "out"))
    upsert_companies(spark, newer_dir, str(tmp_path / "out"))
    assert_matches(
        upsert_companies(spark, older_dir, str(tmp_path / "out")),
        awkward["upsert_companies"],
    )


def test_history_rerun_overwrites_only_requested_month(
    spark, sample_dir, sample, awkward_dir, awkward, tmp_path
):
    monthly_health_history(spark, sample_dir, str(tmp_path))
    history_df = monthly_health_history(
        spark, awkward_dir, str(tmp_path), month=month(-3)
    )
    unchanged_rows = (
        sample["monthly_health_history"].filter(f"month <> '{month(-3)}'").fetchall()
    )
    replacement_rows = (
        awkward["monthly_health_history"].filter(f"month = '{month(-3)}'").fetchall()
    )
    assert_same_rows(history_df.collect(), unchanged_rows + replacement_rows)
