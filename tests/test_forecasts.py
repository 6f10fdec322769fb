"""Tests comparing forecasts from point-in-time snapshots with brute-force implementations."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from seatwise.model.forecasting import forecast, score_upsell
from seatwise.plans.forecasts import (
    BACKTEST_REPORT,
    EXPANSION_REPORT,
    churn_forecast_backtest,
    expansion_backtest,
    expected_churn_loss,
)
from seatwise.settings import ExpansionRules, ModelRules
from seatwise.sources.schemas import FEEDS, PLAN_HISTORY
from tests.brute_force import (
    fit_logistic_regression,
    pairwise_auc,
    sigmoid,
    standardize,
    with_intercept,
)
from tests.compare import ExpectedResults, assert_same_rows
from tests.tables import month

RULES = ModelRules()


def build_snapshot(input_dir, as_of, seats_of_the_time=False):
    snapshot = ExpectedResults(
        input_dir, {feed.name: f"month <= '{as_of}'" for feed in (*FEEDS, PLAN_HISTORY)}
    )
    if seats_of_the_time:
        snapshot["latest_plans"].aggregate(
            "company_id AS id, arg_max(seats_licensed, month) AS seats"
        ).create("agreed")
        snapshot.db.execute(
            "UPDATE companies SET seats_licensed = (SELECT seats FROM agreed WHERE id = company_id)"
        )
    active_accounts = snapshot["account_month_spine"].filter(
        f"month = '{as_of}' AND NOT is_churn_month"
    )
    outcome_expr = f"if(is_churned = 1 AND date_diff('month', DATE '{as_of}', churn_month) BETWEEN 1 AND 6, 1, 0)"
    return (
        snapshot["features_health"]
        .join(active_accounts, "company_id")
        .select(f"*, {outcome_expr} AS outcome")
        .df()
    )


def predict_churn_probabilities(test_pdf, train_pdf, balanced):
    x_train, x_test = (
        pdf[list(RULES.features)].to_numpy() for pdf in (train_pdf, test_pdf)
    )
    coefficients = fit_logistic_regression(
        standardize(x_train, x_train), train_pdf.outcome.to_numpy(), balanced=balanced
    )
    return sigmoid(
        (with_intercept(standardize(x_test, x_train)) * coefficients).sum(axis=1)
    )


def test_churn_backtest_matches_brute_force(spark, awkward_dir, tmp_path):
    test_pdf = build_snapshot(awkward_dir, month(-6))
    probabilities = predict_churn_probabilities(
        test_pdf, build_snapshot(awkward_dir, month(-12)), balanced=True
    )

    result_df = churn_forecast_backtest(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        result_df.collect(),
        zip(test_pdf.company_id, test_pdf.outcome.tolist(), probabilities.tolist()),
        1e-6,
    )
    (report,) = (tmp_path / BACKTEST_REPORT).glob("part-*")
    assert (
        f"{pairwise_auc(probabilities, test_pdf.outcome.to_numpy()):.3f}"
        in report.read_text()
    )


def test_expected_losses_match_brute_force(spark, awkward_dir, awkward):
    active_pdf = awkward["features_health"].df().query("is_churned == 0")
    active_pdf = active_pdf.assign(
        chance=predict_churn_probabilities(
            active_pdf, build_snapshot(awkward_dir, month(-6)), balanced=False
        )
    )
    expected = []
    for segment, segment_pdf in active_pdf.groupby("health_segment"):
        probabilities = segment_pdf.chance.to_numpy()
        mrr = segment_pdf.mrr.to_numpy()
        loss = probabilities @ mrr
        loss_std = np.sqrt((probabilities * (1 - probabilities)) @ mrr**2)
        expected.append(
            (
                segment,
                len(segment_pdf),
                int(mrr.sum()),
                probabilities.sum(),
                loss,
                12 * loss,
                loss_std,
            )
        )
    assert_same_rows(expected_churn_loss(spark, awkward_dir).collect(), expected, 1e-6)


def test_expected_losses_cover_all_active_accounts(spark, awkward_dir, awkward):
    active_accounts = [
        row for row in awkward.records("companies") if not row["is_churned"]
    ]
    assert None in {row["signup_date"] for row in active_accounts}
    totals = (
        expected_churn_loss(spark, awkward_dir)
        .agg(F.sum("n_accounts"), F.sum("total_mrr"))
        .first()
    )
    assert tuple(totals) == (
        len(active_accounts),
        sum(row["mrr"] or 0 for row in active_accounts),
    )


def test_expansion_backtest_matches_brute_force(
    cluster_like, awkward_dir, awkward, tmp_path
):
    train_pdf, test_pdf = (
        build_snapshot(awkward_dir, month(offset), seats_of_the_time=True)
        for offset in (-12, -6)
    )
    test_pdf["probability"] = predict_churn_probabilities(
        test_pdf, train_pdf, balanced=True
    )
    score = (
        0.30 * np.clip((test_pdf.seat_utilization - 0.5) / 0.5, 0, 1)
        + 0.25 * (test_pdf.health_score / 100)
        + 0.20 * np.clip((test_pdf.usage_trend_pct + 0.2) / 0.4, 0, 1)
        + 0.10
        * np.where(
            test_pdf.payment_failures == 0,
            np.clip((30 - test_pdf.avg_payment_delay) / 30, 0, 1),
            0.3,
        )
        + 0.15 * (1 - test_pdf.probability.round(3))
    )
    test_pdf["expansion_score"] = (score * 100).round(1)
    test_pdf["expansion_flag"] = np.where(
        test_pdf.expansion_score >= 65, "Expansion-Ready", "Not Ready"
    )
    revenue = {
        (row["company_id"], row["month"]): row["revenue"]
        for row in awkward.records("account_revenue")
    }
    for name, offset in (("revenue_before", -6), ("revenue_after", 0)):
        test_pdf[name] = [
            revenue.get((company_id, month(offset)), 0)
            for company_id in test_pdf.company_id
        ]
    for name, paying_pdf in test_pdf.query("revenue_before > 0").groupby(
        "expansion_flag"
    ):
        before = paying_pdf.revenue_before
        after = paying_pdf.revenue_after
        growth_metrics = after.sum() / before.sum() - 1, (after > before).mean()
        test_pdf.loc[
            test_pdf.expansion_flag == name, ["group_growth", "group_grown_share"]
        ] = growth_metrics

    result_df = expansion_backtest(cluster_like, awkward_dir, str(tmp_path))
    assert_same_rows(
        result_df.collect(), test_pdf[result_df.columns].itertuples(index=False), 1e-6
    )
    (report,) = (tmp_path / EXPANSION_REPORT).glob("part-*")
    assert test_pdf.group_growth.nunique() == 2
    assert all(
        f"{growth:.3f}" in report.read_text() for growth in test_pdf.group_growth
    )


def test_accounts_with_null_probability_are_not_expansion_ready(awkward_health):
    scored_df = score_upsell(
        awkward_health.withColumn("probability", lit(None).cast("double")),
        ExpansionRules(),
    )
    assert {
        (row.expansion_score, row.expansion_flag) for row in scored_df.collect()
    } == {(None, "Not Ready")}


def test_unbalanced_probabilities_sum_to_churn_count(awkward_health):
    accounts_df = awkward_health.withColumn("churned_later", col("is_churned"))
    totals = (
        forecast(accounts_df, accounts_df, RULES, balanced=False)
        .agg(F.sum("probability"), F.sum("is_churned"))
        .first()
    )
    assert totals[0] == pytest.approx(totals[1])


def test_forecast_is_null_when_training_data_has_no_churn(awkward_health):
    no_churn_df = awkward_health.withColumn("churned_later", lit(0))
    assert (
        forecast(no_churn_df, no_churn_df, RULES).dropna(subset="probability").isEmpty()
    )
