"""Tests for job boundary conditions, using small inputs and hand-calculated results."""

from datetime import date, datetime

import pytest

from seatwise.catalog import JOBS
from seatwise.operators.action_reports import summarize_action_outcomes
from seatwise.settings import Calendar, HealthRules, Settings
from seatwise.sources.schemas import (
    BILLING,
    CANCELLATIONS,
    COMPANIES,
    COMPANY_UPDATES,
    FEATURES_FINAL,
    FEEDS,
    PLAN_HISTORY,
    SUPPORT,
    USAGE,
)
from tests.compare import assert_same_rows
from tests.tables import account, make_delivery, make_df, month, write_tables

# Score each month independently: 52.5 with no data or ``make_on_time_payment``, 35.7 with ``make_failed_payment``.
MONTH_BY_MONTH = Settings(health=HealthRules(recent_months=1))
FOUR_MONTHS = Settings(calendar=Calendar(first_month=month(-3)))


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, tables, **options):
        input_dir = write_tables(
            tmp_path / name, {table: [] for table in (*FEEDS, PLAN_HISTORY)} | tables
        )
        return JOBS[name](spark, input_dir, **options).collect()

    return run_job


def since(company_id, signup_offset, **values):
    return account(company_id, signup_date=month(signup_offset), **values)


def make_churned_company(company_id, signup_offset, churn_offset, **values):
    return since(
        company_id,
        signup_offset,
        is_churned=1,
        churn_month=None if churn_offset is None else month(churn_offset),
        **values
    )


def make_failed_payment(company_id, offset, days_after=1):
    return make_delivery(
        company_id, offset, days_after, payment_delay_days=30, payment_failed=1
    )


def make_on_time_payment(company_id, offset, days_after=1):
    return make_delivery(
        company_id, offset, days_after, payment_delay_days=0, payment_failed=0
    )


def make_invoices(company_id, amounts):
    return [
        make_delivery(company_id, offset, invoice_amount=amount)
        for offset, amount in amounts.items()
    ]


def make_cancellation_notice(notice_id, company_id, offset, reason=None):
    fields = {
        "notice_id": notice_id,
        "company_id": company_id,
        "reason": reason,
        "received_at": datetime(2025, 1, 1),
    }
    return {**fields, "month": None if offset is None else month(offset)}


REVENUE_TABLES = {
    COMPANIES: [since("A", -3), make_churned_company("B", -3, -2)],
    BILLING: make_invoices("A", {-3: 100, -2: 150, -1: -20, 0: 120})
    + make_invoices("B", {-4: 40, 0: 999}),
}


def test_mrr_ignores_credit_notes_and_continues_through_churn_month(run):
    expected = [
        (month(-3), 0, 140, 0, 0, 0, 140),
        (month(-2), 140, 0, 50, 0, 0, 190),
        (month(-1), 190, 0, 0, 0, 40, 150),
        (month(0), 150, 0, 0, 30, 0, 120),
    ]
    assert_same_rows(
        run("mrr_movements", REVENUE_TABLES, settings=FOUR_MONTHS), expected
    )


def test_gross_retention_excludes_expansion(run):
    expected = [
        (month(-1), 2, 1, 140, 150, 100 / 140, 150 / 140),
        (month(0), 2, 1, 190, 120, 120 / 190, 120 / 190),
    ]
    assert_same_rows(
        run("revenue_retention", REVENUE_TABLES, span_months=2, settings=FOUR_MONTHS),
        expected,
    )


def test_lead_time_counts_consecutive_warning_months_before_churn(run):
    tables = {
        COMPANIES: [
            make_churned_company("A", -5, 0),
            make_churned_company("B", -2, 0),
            make_churned_company("C", 0, 0),
            make_churned_company("undated", -5, None),
        ],
        BILLING: [
            make_failed_payment("A", -5),
            make_on_time_payment("A", -4),
            make_failed_payment("A", -3),
            make_on_time_payment("A", 0),
            make_failed_payment("B", -2),
            make_on_time_payment("B", -1),
        ],
    }
    expected = [
        ("A", month(0), 35.7, month(-5), 4, 3),
        ("B", month(0), 52.5, month(-2), 1, 0),
        ("C", month(0), None, None, 0, 0),
    ]
    assert_same_rows(
        run("warning_lead_time", tables, settings=MONTH_BY_MONTH), expected
    )


def test_segment_forecast_applies_observed_transition_rates(run):
    tables = {
        COMPANIES: [
            since("A", -1, mrr=100),
            since("B", -1, mrr=60),
            make_churned_company("C", -2, -1, mrr=7),
            since("D", -1),
        ],
        BILLING: [make_failed_payment("A", 0), make_failed_payment("C", -1)],
    }
    totals_by_step = [
        {"At-Risk": (1, 100), "Stable": (2, 60), "Healthy": (0, 0), "Churned": (0, 0)},
        {"At-Risk": (1, 30), "Stable": (1, 30), "Healthy": (0, 0), "Churned": (1, 100)},
        {
            "At-Risk": (0.5, 15),
            "Stable": (0.5, 15),
            "Healthy": (0, 0),
            "Churned": (2, 130),
        },
    ]
    expected = [
        (n, state, *map(float, totals))
        for n, step in enumerate(totals_by_step)
        for state, totals in step.items()
    ]
    assert_same_rows(
        run("segment_forecast", tables, months_ahead=2, settings=MONTH_BY_MONTH),
        expected,
    )


def test_churned_accounts_are_compared_with_retained_accounts_in_same_month(run):
    tables = {
        COMPANIES: [make_churned_company("A", -3, -1), since("B", -2), since("C", -2)],
        BILLING: [
            make_failed_payment("A", -1),
            make_failed_payment("B", -2),
            make_on_time_payment("B", -1),
        ],
    }
    rows = [
        row
        for row in run("churn_lead_up", tables, settings=MONTH_BY_MONTH)
        if row.dimension == "billing"
    ]
    assert_same_rows(
        rows,
        [(0, "billing", 1, 16.0, 100.0, -84.0), (1, "billing", 1, 100.0, 58.0, 42.0)],
    )


def test_gaps_stay_within_account_lifetime_and_null_measures_count_as_present(run):
    tables = {
        COMPANIES: [
            make_churned_company("A", -6, -1),
            account("unborn", signup_date=None),
        ],
        USAGE: [make_delivery("A", offset) for offset in (-8, -4, -3, 0)]
        + [make_delivery("a", -5)],
        SUPPORT: [make_delivery("A", offset) for offset in range(-6, 0)],
    }
    expected = [
        (USAGE.name, "A", month(-6), month(-5), 2),
        (USAGE.name, "A", month(-2), month(-1), 2),
        (BILLING.name, "A", month(-6), month(-1), 6),
    ]
    assert_same_rows(run("history_gaps", tables), expected)


def test_lateness_starts_on_day_eight_and_duplicates_are_not_restatements(run):
    loads = [("A", 6.999), ("A", 6.999), ("B", 7), ("C", 1), ("C", 2), ("C", 30.5)]
    tables = {
        USAGE: [make_delivery(name, 0, days) for name, days in loads],
        BILLING: [make_delivery("A", 0, -2.5)],
    }
    expected = [
        (USAGE.name, month(0), 3, 1, 1, 3, 30),
        (BILLING.name, month(0), 1, 0, 0, 1, -3),
    ]
    assert_same_rows(run("feed_lateness", tables), expected)


def test_survival_censors_recent_signups_and_excludes_undated_churn(run):
    accounts = [
        make_churned_company("A", -9, -9),
        make_churned_company("B", -9, -8),
        since("C", 0),
        since("D", -2),
        make_churned_company("E", -9, None),
    ]
    expected = [
        ("Pro", 0, 4, 1, 1, 0.25, 0.75),
        ("Pro", 1, 2, 1, 1, 0.5, 0.375),
        ("Pro", 2, 1, 0, 1, 0.0, 0.375),
    ]
    tables = {
        COMPANIES: [{**row, "plan_tier": "Pro"} for row in accounts]
        + [since("no tier", -1)]
    }
    assert_same_rows(run("survival_by_tier", tables), expected)


def test_churn_pressure_starts_in_third_month_and_uses_exclusive_thresholds(run):
    tables = {
        COMPANIES: [since("A", -3), since("B", -2, seats_licensed=0)],
        USAGE: [
            make_delivery("A", n, active_users=users)
            for n, users in ((-2, 1), (-1, 4), (0, 25))
        ]
        + [make_delivery("B", 0)],
        SUPPORT: [
            make_delivery("A", -1, avg_resolution_hours=48.0),
            make_delivery("A", 0, avg_resolution_hours=48.1),
        ],
        BILLING: [
            make_delivery("A", n, payment_delay_days=days)
            for n, days in ((-1, 15), (0, 16))
        ]
        + [make_failed_payment("B", -9)],
    }
    expected = [
        ("A", month(-1), 0.4, 0, 0, 0, 0.03),
        ("A", month(0), 1.0, 1, 1, 0, 0.04),
        ("B", month(0), 0.0, 0, 0, 1, 0.07),
    ]
    assert_same_rows(run("churn_pressure", tables), expected)


CANCELLATION_TABLES = {
    COMPANIES: [
        since("A", -4),
        make_churned_company("B", -4, -1),
        make_churned_company("C", -4, 0),
    ],
    CANCELLATIONS: [
        *(
            make_cancellation_notice(1, "A", -3),
            make_cancellation_notice(5, "A", -2, "second"),
            make_cancellation_notice(4, "A", -2, "first"),
            make_cancellation_notice(2, "A", 0),
        ),
        *(
            make_cancellation_notice(6, "B", None),
            make_cancellation_notice(7, "C", 0),
            make_cancellation_notice(8, None, 0),
            make_cancellation_notice(9, "stranger", 0),
        ),
    ],
    USAGE: [
        make_delivery("A", -5),
        make_delivery("A", -2),
        make_delivery("A", -1),
        make_delivery("B", 0),
        make_delivery("stranger", 0),
    ],
}


def test_usage_is_truncated_after_first_valid_cancellation(run):
    actual = [
        (row.company_id, row.month, row.end_month)
        for row in run("truncate_at_cancellation", CANCELLATION_TABLES)
    ]
    assert_same_rows(
        actual,
        [
            ("A", month(-5), month(-2)),
            ("A", month(-2), month(-2)),
            ("B", month(0), None),
        ],
    )


def test_churn_labels_are_set_or_cleared_based_on_first_valid_notice(run):
    expected = [
        ("A", 1, month(-2), 4, "first", True),
        ("B", 0, None, None, None, True),
        ("C", 1, month(0), 7, None, False),
    ]
    assert_same_rows(run("derive_churn_labels", CANCELLATION_TABLES), expected)


def test_coverage_counts_non_null_values_instead_of_deliveries(run):
    names = ["full", "blank delays", "no hours", "no support", "old usage"]
    usage = {name: {"active_users": 1, "features_used": 1} for name in names}
    support = {name: {"tickets_raised": 0} for name in names if name != "no support"}
    support["no hours"] = {"tickets_raised": 2, "tickets_breached_sla": 0}
    billing = {name: {"payment_delay_days": 0, "payment_failed": 0} for name in names}
    billing["blank delays"] = {"payment_failed": 0}

    def make_history(measures, stale_accounts=()):
        lags = {
            name: range(3, 6) if name in stale_accounts else range(3)
            for name in measures
        }
        return [
            make_delivery(name, -lag, **values)
            for name, values in measures.items()
            for lag in lags[name]
        ]

    tables = {
        USAGE: make_history(usage, ["old usage"]),
        SUPPORT: make_history(support),
        BILLING: make_history(billing),
    }
    expected = [
        ("full", 3, 3, 3, 0, 0, 0, "full"),
        ("blank delays", 3, 3, 0, 0, 0, None, "blind"),
        ("no hours", 3, 0, 3, 0, None, 0, "blind"),
        ("no support", 3, 0, 3, 0, None, 0, "blind"),
        ("old usage", 3, 3, 3, 3, 0, 0, "stale"),
    ]
    assert_same_rows(
        run("score_coverage", {COMPANIES: map(account, names), **tables}), expected
    )


def test_mrr_change_to_or_from_null_is_not_expansion_or_contraction(spark):
    mrr_changes = {
        "grown": (10, 15),
        "shrunk": (20, 10),
        "filled": (None, 99),
        "cleared": (77, None),
        "left": (30, 30),
    }
    companies = [account(name, mrr=mrr) for name, (mrr, _) in mrr_changes.items()]
    action_fields = {"action_quadrant": "EXPAND", "expansion_flag": "Not Ready"}
    features = [{**row, "mrr": row["mrr"] or 0, **action_fields} for row in companies]
    updates = [
        account(name, mrr=mrr, is_churned=int(name == "left"), update_id=1)
        for name, (_, mrr) in mrr_changes.items()
    ]
    input_dfs = (
        make_df(spark, FEATURES_FINAL, features),
        make_df(spark, COMPANIES, companies),
        make_df(spark, COMPANY_UPDATES, updates),
    )
    assert_same_rows(
        summarize_action_outcomes(*input_dfs).collect(),
        [("EXPAND", "Not Ready", 5, 1, 1, 1, 2, 60, 25, 0.2, 1 / 3, 25 / 60)],
    )


def test_billing_reconciliation_reports_each_discrepancy_type(run):
    plans = [
        make_delivery("A", -4, mrr=1),
        make_delivery("A", -4, 9, mrr=100),
        make_delivery("A", -2),
        make_delivery("A", -1, mrr=150),
    ]
    tables = {
        COMPANIES: [make_churned_company("A", -5, -1)],
        PLAN_HISTORY: plans,
        BILLING: make_invoices("A", {-6: 0, -5: 100, -4: 100, -2: 130, -1: 100, 0: 150})
        + make_invoices("a", {0: -5}),
    }
    expected = [
        ("A", month(-5), None, 100, None, "no_plan"),
        ("A", month(-3), 100, None, -100, "not_invoiced"),
        ("A", month(-2), 100, 130, 30, "over_billed"),
        ("A", month(-1), 150, 100, -50, "under_billed"),
        ("A", month(0), 0, 150, 150, "outside_lifetime"),
        ("a", month(0), 0, -5, -5, "unknown_account"),
    ]
    assert_same_rows(run("billing_reconciliation", tables), expected)


def test_alert_replay_uses_only_data_loaded_before_midnight_cutoff(run):
    # Day offsets are relative to Saturday, 1 February 2025, so 2, 9, 16 and 23 are Mondays at midnight.
    tables = {
        COMPANIES: [account("A"), account("B")],
        BILLING: [
            make_failed_payment("A", 0, 1.99),
            make_on_time_payment("A", 0, 9),
            make_failed_payment("A", 0, 20),
            make_failed_payment("B", 0, 2),
            make_failed_payment("C", 0),
        ],
        SUPPORT: [make_delivery("A", 0, 3, avg_resolution_hours=72.0)],
        USAGE: [make_delivery("B", 0, active_users=10)],
        PLAN_HISTORY: [
            make_delivery("B", -1, 31 + 17, seats_licensed=10),
            make_delivery("B", 0, 24),
        ],
    }
    expected = [
        ("A", date(2025, 2, 3), date(2025, 2, 17), 35.7, 23.2),
        ("A", date(2025, 2, 24), None, 23.2, 23.2),
        ("B", date(2025, 2, 10), date(2025, 2, 24), 35.7, 35.7),
    ]
    assert_same_rows(run("weekly_alert_replay", tables), expected)


def test_quadrant_summary_can_exclude_churned_accounts(spark, tmp_path):
    features = [
        account("A", mrr=5, action_quadrant="RESCUE"),
        make_churned_company("B", -3, -1, mrr=70, action_quadrant="RESCUE"),
    ]
    input_dir = write_tables(tmp_path, {FEATURES_FINAL: features})
    (tmp_path / "features_final.parquet" / "_SUCCESS").touch()
    for options, expected_row in (
        ({}, ("RESCUE", 2, 75, 0.5)),
        ({"active_only": True}, ("RESCUE", 1, 5, 0.0)),
    ):
        assert expected_row in map(
            tuple, JOBS["quadrant_summary"](spark, input_dir, **options).collect()
        )
