"""Tests that each job with a SQL specification returns the same result as that specification."""

import pytest

from seatwise.catalog import JOBS
from seatwise.sources.schemas import COMPANIES, FEEDS
from seatwise.specifications import build_query, statements, resolve_dependencies
from tests.awkward import awkward_tables
from tests.compare import ExpectedResults, assert_matches, assert_same_rows
from tests.tables import write_tables

JOBS_WITH_SPECS = [name for name in JOBS if name in statements()]

# These jobs return unrounded optimizer output, so they need a looser tolerance.
MODEL_JOBS = {
    "active_account_explanations",
    "churn_calibration",
    "churn_model_fit",
    "churn_predictions",
    "churn_risk_reasons",
}


@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_job_matches_spec_on_edge_case_data(cluster_like, awkward_dir, awkward, name):
    assert len(awkward[name]) > 0
    assert_matches(
        JOBS[name](cluster_like, awkward_dir),
        awkward[name],
        1e-6 if name in MODEL_JOBS else 1e-12,
    )


@pytest.mark.parametrize(
    "name",
    [
        "features_final",
        "monthly_health_history",
        "csv_quarantine",
        "list_price_mrr",
        "stream_billing_totals",
    ],
)
def test_job_matches_spec_on_sample_data(spark, sample_dir, sample, name):
    assert_matches(JOBS[name](spark, sample_dir), sample[name])


@pytest.mark.parametrize(
    "name",
    ["features_final", "input_quality_audit", "export_source_csv", "mrr_movements"],
)
def test_job_matches_spec_on_empty_feeds(spark, tmp_path, name):
    input_dir = write_tables(
        tmp_path,
        {COMPANIES: awkward_tables()[COMPANIES], **{feed: [] for feed in FEEDS}},
    )
    assert_matches(JOBS[name](spark, input_dir), ExpectedResults(input_dir)[name])


def test_every_sql_statement_is_used_by_a_job():
    assert {
        step for name in JOBS_WITH_SPECS for step in resolve_dependencies(name)
    } == set(statements())


def test_standalone_query_matches_stepwise_execution(sample_dir, sample):
    result = ExpectedResults(sample_dir).db.sql(build_query("account_action_list"))
    assert_same_rows(result.fetchall(), sample["account_action_list"].fetchall())
