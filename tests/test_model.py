"""Tests for churn model splitting, training and evaluation against brute-force reference implementations."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from seatwise.errors import InputError, MissingClassError
from seatwise.functions.logic import flag
from seatwise.functions.text import account_id
from seatwise.model import evaluation
from seatwise.model.churn_model import ChurnModel
from seatwise.model.evaluation import CONFUSION_CELLS
from seatwise.model.scaling import Scaling
from seatwise.model.split import TEST_FOLD, draw_split, allocate_test_counts
from seatwise.model.training import fit_per_group, train
from seatwise.model.validation import PRODUCTION_MODEL_NAME, compare_models
from seatwise.operators.accounts import is_active
from seatwise.operators.ranking import roc_auc, with_bands
from seatwise.plans.diagnostics import (
    COMPANY_SIZES,
    churn_cross_validation,
    churn_drivers_by_size,
    churn_model_comparison,
)
from seatwise.plans.modelling import MODEL_REPORT, churn_model_report
from seatwise.plans.stages import load_health
from seatwise.plans.stored_model import save_model, read_model
from seatwise.session import create_literal_df
from seatwise.settings import DEFAULTS, ModelRules
from seatwise.sources.folders import Location
from seatwise.sources.schemas import FEATURES
from tests.brute_force import (
    fit_logistic_regression,
    pairwise_auc,
    sigmoid,
    standardize,
    with_intercept,
)
from tests.compare import assert_same_rows, collect_by_key

RULES = ModelRules()
MODEL_FEATURES = list(RULES.features)
PREDICTIONS_SCHEMA = "is_churned int, prediction int, probability double"


def make_labelled_accounts(spark, num_accounts, churn_interval):
    churned = flag(col("id") % churn_interval == 0).alias("is_churned")
    return spark.range(num_accounts).select(
        account_id(col("id")).alias("company_id"), churned
    )


@pytest.mark.parametrize(
    "sizes, quotas",
    [
        ({0: 395, 1: 105}, {0: 99, 1: 26}),
        ({0: 2, 1: 2}, {0: 1, 1: 0}),
        ({0: 1, 1: 4}, {0: 0, 1: 2}),
        ({1: 1}, {1: 1}),
        ({}, {}),
    ],
)
def test_allocate_test_counts_uses_largest_remainder(sizes, quotas):
    assert allocate_test_counts(sizes, 0.25) == quotas


@pytest.mark.parametrize("n", [0, 1, 4, 30_001])
def test_split_and_folds_have_exact_sizes(spark, n):
    accounts_df = make_labelled_accounts(spark, n, 7)
    counts = (
        accounts_df.groupBy("is_churned", draw_split(accounts_df, RULES, 5).fold())
        .count()
        .collect()
    )
    sizes = Counter({(label, fold): count for label, fold, count in counts})
    for label, test_count in allocate_test_counts(
        Counter(int(i % 7 == 0) for i in range(n)), 0.25
    ).items():
        fold_sizes = [sizes[label, fold] for fold in range(1, 6)]
        assert sizes[label, TEST_FOLD] == test_count
        assert max(fold_sizes) - min(fold_sizes) <= 1
    assert sizes.total() == n


def test_split_depends_on_seed_but_not_partitioning_or_fold_count(spark):
    accounts_df = make_labelled_accounts(spark, 500, 4)

    def get_test_ids(split):
        return {row.company_id for row in accounts_df.where(split.is_test()).collect()}

    baseline_ids = get_test_ids(draw_split(accounts_df, RULES))
    assert (
        get_test_ids(draw_split(accounts_df.repartition(5), RULES, 3)) == baseline_ids
    )
    assert get_test_ids(draw_split(accounts_df, replace(RULES, seed=1))) != baseline_ids


def test_multi_pass_split_matches_single_pass(spark, monkeypatch):
    accounts_df = make_labelled_accounts(spark, 30_001, 7)
    single_pass_split = draw_split(accounts_df, RULES, 5)
    monkeypatch.setattr("seatwise.model.split.MAX_TICKETS_SORTED", 1)
    assert draw_split(accounts_df, RULES, 5) == single_pass_split
    with pytest.raises(InputError, match="repeats"):
        draw_split(
            make_labelled_accounts(spark, 8, 2).withColumn("company_id", lit("A")),
            RULES,
        )


def test_count_weighted_scaling_matches_expanded_rows(spark):
    values = 1e9 + np.array([0.01, 0.02, 0.5])
    counts = [1000, 1, 7]
    df = create_literal_df(spark, zip(values.tolist(), counts), "x double, n bigint")
    scaling = Scaling.measure(df, ["x"], col("n"))
    expanded_values = np.repeat(values, counts)
    assert scaling.means["x"] == pytest.approx(expanded_values.mean(), rel=1e-14)
    assert scaling.deviations["x"] == pytest.approx(expanded_values.std(), rel=1e-9)


@pytest.mark.parametrize("outlier", [1e3, 1e6, 1e15])
def test_training_converges_with_outlier_in_test_set(awkward_health, outlier):
    outlier_id = (
        awkward_health.where(draw_split(awkward_health, RULES).is_test())
        .first()
        .company_id
    )
    utilization = when(col("company_id") == outlier_id, outlier).otherwise(
        col("seat_utilization")
    )
    trained = train(
        awkward_health.withColumn("seat_utilization", utilization),
        replace(RULES, max_iterations=25),
    )
    pdf = trained.predictions().toPandas()
    features = pdf[MODEL_FEATURES].to_numpy()
    train_mask = ~pdf.is_test.to_numpy()
    weights = fit_logistic_regression(
        standardize(features, features)[train_mask],
        pdf.is_churned.to_numpy()[train_mask],
    )
    assert list(trained.model.terms.values()) == pytest.approx(weights, abs=1e-6)


@pytest.mark.parametrize(
    "rules", [RULES, replace(RULES, c_value=10, scale_on_training_rows=True)]
)
def test_training_converges_to_reference_solution(awkward_health, rules):
    trained = train(awkward_health, rules)
    pdf = trained.predictions().toPandas()
    features = pdf[MODEL_FEATURES].to_numpy()
    train_mask = ~pdf.is_test.to_numpy()
    scaled = standardize(
        features, features[train_mask] if rules.scale_on_training_rows else features
    )
    weights = fit_logistic_regression(
        scaled[train_mask], pdf.is_churned.to_numpy()[train_mask], rules.c_value
    )
    assert list(trained.model.terms.values()) == pytest.approx(weights, abs=1e-6)
    assert pdf.probability.to_numpy() == pytest.approx(
        sigmoid(with_intercept(scaled) @ weights), abs=1e-6
    )


def test_model_is_bitwise_identical_across_partitionings(
    cluster_like, awkward_dir, awkward_health
):
    cluster_health_df = load_health(cluster_like, awkward_dir, DEFAULTS)
    assert train(cluster_health_df, RULES).model == train(awkward_health, RULES).model


def test_constant_feature_has_zero_coefficient(awkward_health):
    model = train(
        awkward_health.withColumn("avg_payment_delay", lit(0.1)).repartition(7), RULES
    ).model
    assert model.scaling.deviations["avg_payment_delay"] == 0
    assert model.coefficients["avg_payment_delay"] == 0


def test_training_requires_both_classes(awkward_health):
    with pytest.raises(MissingClassError, match="0 churned"):
        train(awkward_health.where(is_active()), RULES)


def test_saved_model_round_trips_and_ranks_features(spark, tmp_path):
    scaling = Scaling(
        {"b": 1 / 3, "a": 1e-9, "c": 5.0}, {"b": 2.0, "a": 0.0, "c": 1e12}
    )
    model = ChurnModel(scaling, {"b": -0.5114, "a": 0.5106, "c": 0.0004}, 0.1)
    model_dir = Location(spark, str(tmp_path))
    save_model(model, model_dir)
    assert read_model(model_dir) == model
    assert [tuple(row) for row in model.importance(spark).collect()] == [
        ("a", 0.511, 0.511, "increases churn", 1),
        ("b", -0.511, 0.511, "decreases churn", 2),
        ("c", 0.0, 0.0, "decreases churn", 3),
    ]


@pytest.mark.parametrize("spread", [1, 1e-6])
def test_roc_auc_matches_pairwise_auc(spark, spread):
    rng = np.random.default_rng(3)
    risks = rng.integers(0, 41, 400) / 40 * spread
    labels = rng.integers(0, 2, 400)
    groups = rng.integers(0, 3, 400)
    df = create_literal_df(
        spark,
        zip(risks.tolist(), labels.tolist(), groups.tolist()),
        "p double, y int, g int",
    )
    auc_by_group = dict(roc_auc(df, df.p, df.y == 1, by=["g"]).collect())
    assert auc_by_group == pytest.approx(
        {g: pairwise_auc(risks[groups == g], labels[groups == g]) for g in range(3)}
    )


def test_classification_report_from_known_counts(spark):
    rows = (
        [(0, 0, 0.2)] * 80
        + [(0, 1, 0.8)] * 19
        + [(1, 0, 0.2)] * 10
        + [(1, 1, 0.8)] * 16
    )
    report_df = evaluation.build_classification_report(
        evaluation.compute_confusion_matrix(
            create_literal_df(spark, rows, PREDICTIONS_SCHEMA)
        )
    )
    assert [tuple(row) for row in report_df.collect()] == [
        ("0", 0.889, 0.808, 0.847, 99),
        ("1", 0.457, 0.615, 0.525, 26),
        ("accuracy", None, None, 0.768, 125),
        ("macro avg", 0.673, 0.712, 0.686, 125),
        ("weighted avg", 0.799, 0.768, 0.780, 125),
    ]


def test_evaluation_with_single_class(spark):
    predictions_df = create_literal_df(
        spark, [(0, 0, 0.0), (0, 0, 1.0)], PREDICTIONS_SCHEMA
    )
    assert tuple(evaluation.metrics(predictions_df, 0.75).first()) == (
        2,
        0,
        2,
        0,
        0,
        0,
        1.0,
        None,
        False,
    )
    assert tuple(
        evaluation.build_classification_report(
            evaluation.compute_confusion_matrix(predictions_df)
        ).collect()[1]
    ) == ("1", 0, 0, 0, 0)
    bands = collect_by_key(evaluation.compute_calibration(predictions_df), "band")
    assert [bands[band].n_accounts for band in range(10)] == [
        1,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        1,
    ]


def test_model_report_contains_evaluation_metrics(spark, sample_dir, sample, tmp_path):
    lines = [
        row.line
        for row in churn_model_report(spark, sample_dir, str(tmp_path))
        .orderBy("line_no")
        .collect()
    ]
    (part_file,) = (tmp_path / MODEL_REPORT).glob("part-*")
    assert part_file.read_text().splitlines() == lines

    metrics = sample.records("churn_model_metrics")[0]
    accuracy = metrics["accuracy"]
    auc = metrics["roc_auc"]
    assert lines[1:5] == [
        "=" * 55,
        f"Test Accuracy: {accuracy:.3f}",
        f"ROC-AUC: {auc:.3f}",
        "",
    ]
    assert [int(count) for line in lines[6:8] for count in line.split()] == [
        metrics[cell] for cell in CONFUSION_CELLS
    ]
    tokenized_lines = [line.split() for line in lines]
    for name, *ratios, support in sample["churn_class_report"].fetchall():
        assert [
            *name.split(),
            *[f"{ratio:.3f}" for ratio in ratios if ratio is not None],
            str(support),
        ] in tokenized_lines
    ranked_drivers = sample["churn_drivers"].order("driver_rank").fetchall()
    assert [line[0] for line in tokenized_lines[-3:]] == [
        row[0] for row in ranked_drivers
    ]


def test_cross_validation(spark, awkward_dir, awkward_health):
    pdf = awkward_health.withColumn(
        "fold", draw_split(awkward_health, RULES, 5).fold()
    ).toPandas()
    features = pdf[MODEL_FEATURES].to_numpy()
    labels = pdf.is_churned.to_numpy()
    folds = pdf.fold.to_numpy()
    scaled = standardize(features, features)

    def compute_fold_auc(c_value, fold):
        train_mask = (folds != fold) & (folds != TEST_FOLD)
        val_mask = folds == fold
        weights = fit_logistic_regression(
            scaled[train_mask], labels[train_mask], c_value
        )
        return pairwise_auc(
            (with_intercept(scaled[val_mask]) * weights).sum(axis=1), labels[val_mask]
        )

    aucs_by_c = {
        c_value: [compute_fold_auc(c_value, fold) for fold in range(1, 6)]
        for c_value in (0.001, 10.0)
    }
    best_c = max(aucs_by_c, key=lambda c_value: sum(aucs_by_c[c_value]))
    train_count = int((folds != TEST_FOLD).sum())
    result = collect_by_key(
        churn_cross_validation(spark, awkward_dir, c_values=list(aucs_by_c)), "c_value"
    )
    for c_value, aucs in aucs_by_c.items():
        expected = (
            c_value,
            train_count,
            float(np.mean(aucs)),
            min(aucs),
            max(aucs),
            c_value == best_c,
        )
        assert_same_rows([result[c_value]], [expected])


def test_fits_one_model_per_company_size(spark, awkward_dir, awkward):
    pdf = awkward["features_health"].df()
    features = pdf[MODEL_FEATURES].to_numpy()
    expected = []
    for size in COMPANY_SIZES:
        group_mask = (pdf.company_size == size).to_numpy()
        labels = pdf.is_churned.to_numpy()[group_mask]
        weights = fit_logistic_regression(
            standardize(features, features)[group_mask], labels
        ).tolist()
        names = [*MODEL_FEATURES, "intercept"]
        expected += [
            (size, name, len(labels), int(labels.sum()), weight)
            for name, weight in zip(names, weights)
        ]
    assert_same_rows(
        churn_drivers_by_size(spark, awkward_dir).collect(), expected, 1e-6
    )


def test_fit_per_group_skips_single_class_groups(awkward_health):
    accounts_df = awkward_health.where(is_active() | (col("company_size") == "Mid"))
    coefficients_df = fit_per_group(accounts_df, "company_size", COMPANY_SIZES, RULES)
    assert {row.company_size for row in coefficients_df.collect()} == {"Mid"}


def test_candidate_models_are_evaluated_on_same_test_set(spark, awkward_dir, awkward):
    pdf = (
        awkward["features_health"]
        .join(awkward["stratified_split"], "company_id, is_churned")
        .df()
    )
    labels = pdf.is_churned.to_numpy()
    test_mask = pdf.is_test.to_numpy()

    def compute_logistic_auc(feature_cols):
        scaled = standardize(
            pdf[feature_cols].to_numpy(float), pdf[feature_cols].to_numpy(float)
        )
        weights = fit_logistic_regression(scaled[~test_mask], labels[~test_mask])
        return pairwise_auc(
            (with_intercept(scaled[test_mask]) * weights).sum(axis=1), labels[test_mask]
        )

    expected = {
        "health_score": pairwise_auc(
            -pdf.health_score.to_numpy()[test_mask], labels[test_mask]
        ),
        PRODUCTION_MODEL_NAME: compute_logistic_auc(MODEL_FEATURES),
        "logistic_all_features": compute_logistic_auc(list(FEATURES)),
    }
    result = collect_by_key(churn_model_comparison(spark, awkward_dir), "model")
    assert sorted(row.model_rank for row in result.values()) == [1, 2, 3, 4]
    for name, auc in expected.items():
        assert (result[name].roc_auc, result[name].auc_gain) == pytest.approx(
            (auc, auc - expected[PRODUCTION_MODEL_NAME])
        )


def test_random_forest_ranks_first_for_nonlinear_risk(spark):
    utilization = col("id") % 100 / 100
    accounts_df = spark.range(2000).select(
        account_id(col("id")).alias("company_id"),
        flag(~utilization.between(0.2, 0.8)).alias("is_churned"),
        utilization.alias("seat_utilization"),
        lit(50.0).alias("health_score"),
    )
    feature_cols = ("seat_utilization",)
    result = collect_by_key(
        compare_models(
            accounts_df, feature_cols, replace(RULES, features=feature_cols)
        ),
        "model",
    )
    assert result["random_forest"].roc_auc > 0.99
    assert result[PRODUCTION_MODEL_NAME].roc_auc < 0.6
    assert result["random_forest"].model_rank == 1


def test_comparison_with_multiple_tasks_is_independent_of_partitioning(
    spark, cluster_like, awkward_dir, monkeypatch
):
    monkeypatch.setattr("seatwise.model.training.CELLS_PER_TASK", 40)
    local_rows, cluster_rows = (
        churn_model_comparison(session, awkward_dir).collect()
        for session in (spark, cluster_like)
    )
    assert local_rows == cluster_rows


def test_tightly_clustered_risks_have_bounded_band_sizes_and_exact_auc(
    cluster_like, monkeypatch
):
    monkeypatch.setattr("seatwise.operators.ranking.RISKS_PER_BAND", 16)
    risk = 0.5 + col("id") % 900 * 1e-9
    churned = pmod(xxhash64("id"), 2000) < col("id") % 900
    df = cluster_like.range(2000).select(
        risk.alias("risk"), flag(churned).alias("label")
    )
    band_counts_df = (
        with_bands(df.select("risk").distinct(), ["risk"]).groupBy("band").count()
    )
    assert max(size for _, size in band_counts_df.collect()) <= 16
    pdf = df.toPandas()
    auc = roc_auc(df, col("risk"), col("label") == 1).first().roc_auc
    assert auc == pytest.approx(
        pairwise_auc(pdf.risk.to_numpy(), pdf.label.to_numpy()), abs=1e-12
    )
