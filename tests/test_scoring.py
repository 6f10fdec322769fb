"""Tests for the health and expansion scoring rules against hand-calculated results."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import add_months, col, lit, when

from seatwise.operators import health_reports
from seatwise.operators.action_reports import summarize_by_quadrant
from seatwise.operators.deliveries import account_months
from seatwise.operators.expansion import with_actions
from seatwise.operators.health import DIMENSIONS, health_segment, build_health_table
from seatwise.operators.seats import find_seat_mismatches
from seatwise.operators.trends import compute_dimension_drift
from seatwise.plans.scoring import HEALTH_REPORT, HEALTH_TABLE, features_health
from seatwise.session import checkpointed, create_literal_df
from seatwise.settings import HealthRules, HealthWeights
from seatwise.sources.schemas import (
    COMPANIES,
    FEATURES_FINAL,
    FEATURES_HEALTH,
    FEEDS,
    USAGE,
)
from tests.compare import assert_matches, assert_same_rows, collect_by_key
from tests.tables import account, make_delivery, make_df, month

MEASURES = [
    "active_users",
    "features_used",
    "tickets_raised",
    "avg_resolution_hours",
    "tickets_breached_sla",
    "payment_delay_days",
    "payment_failed",
]
OUTPUT_COLUMNS = [
    "seat_utilization",
    "sla_breach_rate",
    "usage_trend_pct",
    *DIMENSIONS.values(),
    "health_score",
]

# case name: (licensed seats, MEASURES values per month (oldest first), expected OUTPUT_COLUMNS values)
CASES = {
    "oldest month is ignored": (
        100,
        [
            (10, 1, 9, 90, 9, 29, 1),
            (80, 9, 2, 10, 0, 0, 0),
            (85, 10, 3, 12, 0, 3, 0),
            (90, 11, 5, 14, 1, 6, 0),
        ],
        [0.85, 0.1, 0.12, 84.42, 89.12, 94, 62.5, 84.2],
    ),
    "lower clamps": (
        50,
        [
            (20, 4, 10, 80, 8, 25, 1),
            (10, 3, 10, 90, 9, 35, 0),
            (0, 2, 10, 100, 10, 45, 1),
        ],
        [0.2, 0.9, -1, 21.75, 5, 16, 0, 13.2],
    ),
    "one month, tie rounds to even": (
        20,
        [(10, 6, 0, 38, 0, 15, 0)],
        [0.5, 0, 0, 50, 75, 70, 50, 60.2],
    ),
    "trend from zero": (
        10,
        [(0, 0, 4, 4, 1, 0, 0), (10, 12, 4, 4, 1, 0, 0)],
        [0.5, 0.25, 0, 50, 87.5, 100, 50, 69.4],
    ),
    "no months": (10, [], [0, 0, 0, 0, 100, 100, 50, 52.5]),
    "only nulls": (None, [(None,) * 7], [0, 0, 0, 0, 100, 100, 50, 52.5]),
    "no seats": (0, [(5, 12, 1, 2, 0, 0, 0)], [0, 0, 0, 35, 100, 100, 50, 66.5]),
    "upper clamps": (
        10,
        [(10, 12, 0, 2, 0, 0, 0), (20, 12, 0, 2, 0, 0, 0)],
        [1.5, 0, 1, 100, 100, 100, 100, 100],
    ),
    "23 of 40 seats": (
        40,
        [(23, 6, 8, 21, 1, 6, 0)],
        [0.57, 0.12, 0, 54.88, 81.25, 88, 50, 67.4],
    ),
    "huge ticket counts": (
        10,
        [(10, 12, 2**62, 4, 2**61, 0, 0)] * 3,
        [1, 0.5, 0, 100, 75, 100, 50, 86.2],
    ),
}


def score(spark, accounts, deliveries, rules=HealthRules()):
    account_months_df = account_months(
        {feed: make_df(spark, feed, deliveries) for feed in FEEDS}
    )
    return build_health_table(
        make_df(spark, COMPANIES, accounts), account_months_df, rules
    )


@pytest.fixture(scope="module")
def scored(spark):
    accounts = [
        account(name, seats_licensed=seats) for name, (seats, _, _) in CASES.items()
    ]
    deliveries = [
        make_delivery(name, 5 * index - 40, **dict(zip(MEASURES, values)))
        for name, (_, months, _) in CASES.items()
        for index, values in enumerate(months)
    ]
    return collect_by_key(score(spark, accounts, deliveries[::-1]))


@pytest.mark.parametrize("name", CASES)
def test_health_scores_match_expected_values(scored, name):
    assert [scored[name][column] for column in OUTPUT_COLUMNS] == CASES[name][2]


def test_segment_boundaries(spark):
    scores_df = create_literal_df(
        spark, [(39.9,), (40.0,), (69.9,), (70.0,)], "score double"
    )
    segments = [
        row[0]
        for row in scores_df.select(
            health_segment(scores_df.score, HealthRules())
        ).collect()
    ]
    assert segments == ["At-Risk", "Stable", "Stable", "Healthy"]


def test_correction_replaces_entire_monthly_record(spark):
    versions = [
        make_delivery("A", 0, 9, active_users=None, features_used=6),
        make_delivery("A", 0, 1, active_users=10),
    ]
    row = score(spark, [account("A")], versions * 2).first()
    assert (row.seat_utilization, row.avg_features_used) == (0, 6)


def test_health_rules_are_configurable(spark):
    rules = replace(
        HealthRules(),
        recent_months=1,
        weights=HealthWeights(1, 0, 0, 0),
        healthy_from=60,
    )
    deliveries = [
        make_delivery("A", -1, active_users=0),
        make_delivery("A", 0, active_users=10),
    ]
    row = score(spark, [account("A")], deliveries, rules).first()
    assert (row.health_score, row.health_segment) == (65, "Healthy")


def test_expansion_and_quadrant_match_expected_values(spark):
    cases = [
        ((1.0, 100.0, 0.2, 0, 0.0, 0.0, 0), (100.0, "Expansion-Ready", "EXPAND")),
        ((1.0, 100.0, 0.2, 0, 0.0, 0.0, 1), (100.0, "Not Ready", "EXPAND")),
        ((0.75, 80.0, 0.0, 0, 15.0, 0.2, 0), (62.0, "Not Ready", "EXPAND")),
        ((0.9, 65.0, 0.1, 1, 0.0, 0.3996, 0), (67.2, "Expansion-Ready", "NURTURE")),
        ((0.9, 65.0, 0.1, 0, 30.0, 0.399, 0), (64.3, "Not Ready", "EXPAND")),
        ((0.5, 64.9, -0.2, 0, 0.0, 0.399, 0), (35.2, "Not Ready", "MONITOR")),
        ((0.2, 15.0, -1.0, 2, 35.0, 0.9, 1), (8.2, "Not Ready", "RESCUE")),
    ]
    schema = (
        "seat_utilization double, health_score double, usage_trend_pct double, payment_failures bigint, "
        "avg_payment_delay double, risk double, is_churned int"
    )
    actions_df = with_actions(
        create_literal_df(spark, [input_row for input_row, _ in cases], schema),
        col("risk"),
    )
    actual = actions_df.select(
        "expansion_score", "expansion_flag", "action_quadrant"
    ).collect()
    assert [tuple(row) for row in actual] == [expected for _, expected in cases]


def test_reports_handle_no_churned_or_at_risk_accounts(spark):
    health_df = checkpointed(score(spark, [account("A"), account("B")], []))
    assert tuple(health_reports.validate_scores_against_churn(health_df).first()) == (
        2,
        0,
        52.5,
        None,
        None,
        False,
        None,
    )
    assert tuple(health_reports.segment_summary(health_df).first()) == (
        "Stable",
        1,
        2,
        0,
        0,
        0,
        None,
    )
    assert set(health_reports.revenue_at_risk(health_df).first()) == {0}


def test_quadrant_summary_includes_empty_quadrants(spark):
    features_df = make_df(
        spark, FEATURES_FINAL, [account("A", mrr=5, action_quadrant="RESCUE")]
    )
    expected = [
        ("RESCUE", 1, 5, 0.0),
        *[(name, 0, 0, None) for name in ("EXPAND", "NURTURE", "MONITOR")],
    ]
    assert_same_rows(summarize_by_quadrant(features_df).collect(), expected)


def test_only_persistent_seat_mismatches_are_reported(spark):
    active_user_counts = {
        "over": [12, 9_000_000, 13],
        "once within": [12, 10, 13],
        "idle": [4, 0, 3],
        "once half used": [4, 5, 3],
        "too new": [20, 20],
        "faulty": [20, None, -1],
    }
    rows = [
        make_delivery(name, -months_ago, active_users=users)
        for name, counts in active_user_counts.items()
        for months_ago, users in enumerate(counts)
    ]
    companies_df = make_df(
        spark, COMPANIES, [account(name, mrr=3000) for name in active_user_counts]
    )
    expected = [
        ("over", "true_up", 10, 12, 2, 600.0),
        ("idle", "downsize_risk", 10, 4, -6, -1800.0),
    ]
    assert_same_rows(
        find_seat_mismatches(
            companies_df, make_df(spark, USAGE, rows), 3, 0.5
        ).collect(),
        expected,
    )


def test_drift_flags_only_shifted_dimension(spark):
    score_col = col("id") % 100 + 0.5
    is_latest = col("id") >= 200
    history_df = spark.range(300).withColumns(
        {
            "month": add_months(lit(month(-2)), (col("id") / 100).cast("int")),
            **dict.fromkeys(DIMENSIONS.values(), score_col),
            "billing_health": when(is_latest, score_col / 2).otherwise(score_col),
        }
    )
    verdicts = {
        (row.month, row.dimension): row.verdict
        for row in compute_dimension_drift(history_df).collect()
    }
    assert verdicts.pop((month(0), "billing")) == "shifted"
    assert list(verdicts.values()) == ["stable"] * 7


def test_scoring_job_writes_table_and_report(spark, sample_dir, sample, tmp_path):
    assert_matches(
        features_health(spark, sample_dir, str(tmp_path)), sample["features_health"]
    )
    for part_file in (tmp_path / HEALTH_TABLE).glob("part-*"):
        assert (
            part_file.read_text().splitlines()[0].split(",") == FEATURES_HEALTH.columns
        )
    (report_file,) = (tmp_path / HEALTH_REPORT).glob("part-*")
    tokens = report_file.read_text().split()
    assert str(sample.records("revenue_at_risk")[0]["mrr_at_risk"]) in tokens
    assert (
        f"{sample.records('health_churn_validation')[0]['correlation']:.3f}" in tokens
    )
