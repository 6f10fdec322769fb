"""Cross-validation of the churn model and comparison with alternative models."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from itertools import product
from statistics import fmean

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, desc, lit, when

from seatwise.errors import MissingClassError
from seatwise.functions.logic import literal_map
from seatwise.model.churn_model import INTERCEPT, logistic_probability
from seatwise.model.split import TEST_FOLD, balanced_class_weights, draw_split
from seatwise.model.training import (
    AggregatedSamples,
    repartition_deterministically,
    fit_scaling,
)
from seatwise.operators.ranking import roc_auc
from seatwise.operators.relational import explode_cases, top_rows
from seatwise.session import (
    checkpointed,
    map_concurrently,
    create_literal_df,
    run_concurrently,
)
from seatwise.settings import ModelRules

PRODUCTION_MODEL_NAME = "logistic_in_use"

_FOREST_TREES, _FOREST_DEPTH = 40, 6
# Random forest weights are multiples of this value, so sums are exact in any order and tied splits stay tied.
_WEIGHT_UNIT = 2.0**-12


def cross_validate(
    health: DataFrame, c_values: Sequence[float], n_folds: int, rules: ModelRules
) -> DataFrame:
    """Compute the cross-validated AUC on the training accounts for each regularisation strength.

    All fits share the same aggregated samples, run concurrently and are evaluated in a single query.
    Folds missing a class are skipped. Test accounts are excluded.
    """
    spark, c_values = health.sparkSession, sorted(
        {float(c_value) for c_value in c_values}
    )
    samples = AggregatedSamples.of(
        health, rules.features, group=draw_split(health, rules, n_folds).fold()
    )
    train_set = samples.without(TEST_FOLD)
    scaling = fit_scaling(samples, rules)
    folds = [
        fold
        for fold in train_set.groups
        if train_set.only(fold).has_both_classes
        and train_set.without(fold).has_both_classes
    ]
    if not folds:
        raise MissingClassError(
            "No fold has churned and retained accounts both inside and outside it"
        )

    def fit_trial(trial: tuple[float, int]) -> tuple[float, int, dict[str, float]]:
        c_value, fold = trial
        return (
            c_value,
            fold,
            train_set.without(fold).fit(scaling, replace(rules, c_value=c_value)).terms,
        )

    term_names = [*scaling.features, INTERCEPT]
    schema = f"c_value double, group int, terms struct<{', '.join(f'{name} double' for name in term_names)}>"
    models = create_literal_df(
        spark, map_concurrently(spark, fit_trial, product(c_values, folds)), schema
    )
    validation_df = train_set.table.join(broadcast(models), "group")
    probability = logistic_probability(
        scaling, {name: col("terms")[name] for name in term_names}
    )
    auc_rows = roc_auc(
        validation_df, probability, col("label") == 1, col("n"), by=["c_value", "group"]
    ).collect()

    aucs_by_c = {
        c_value: [row.roc_auc for row in auc_rows if row.c_value == c_value]
        for c_value in c_values
    }
    best_c = max(c_values, key=lambda c_value: fmean(aucs_by_c[c_value]))
    n_accounts = train_set.class_sizes.total()
    rows = [
        (c, n_accounts, fmean(aucs), min(aucs), max(aucs), c == best_c)
        for c, aucs in aucs_by_c.items()
    ]
    schema = "c_value double, n_accounts bigint, mean_auc double, min_auc double, max_auc double, is_best boolean"
    return create_literal_df(spark, rows, schema)


def compare_models(
    health: DataFrame, candidate_features: Sequence[str], rules: ModelRules
) -> DataFrame:
    """Compare the production model's test AUC with simpler and more complex alternatives on the same split.

    The alternatives are a health score baseline, plus a logistic regression and a random forest on all
    ``candidate_features``. All fits use balanced class weights. ``auc_gain`` is relative to the production model.
    """
    spark = health.sparkSession
    features = list(
        dict.fromkeys([*rules.features, *candidate_features, "health_score"])
    )
    accounts = checkpointed(health.select("company_id", "is_churned", *features))
    split = draw_split(accounts, rules)
    samples = AggregatedSamples.of(accounts, features, group=split.fold())
    train_set = samples.without(TEST_FOLD)
    scaling = fit_scaling(samples, rules)
    production_model, all_features_model, rf_model = run_concurrently(
        spark,
        lambda: train_set.fit(scaling.of(rules.features), rules),
        lambda: train_set.fit(scaling.of(candidate_features), rules),
        lambda: _fit_forest(
            accounts.filter(~split.is_test()),
            train_set.class_sizes,
            candidate_features,
            rules.seed,
        ),
    )
    models = {
        "health_score": (["health_score"], 1 - col("health_score") / 100),
        PRODUCTION_MODEL_NAME: (rules.features, production_model.probability()),
        "logistic_all_features": (candidate_features, all_features_model.probability()),
        "random_forest": (candidate_features, vector_to_array(col("probability"))[1]),
    }
    scores = {
        name: {"n_features": lit(len(columns)), "risk": risk}
        for name, (columns, risk) in models.items()
    }
    test_df = rf_model.transform(samples.only(TEST_FOLD).table).select(
        "label", "n", explode_cases("model", scores)
    )
    auc_df = roc_auc(
        test_df, col("risk"), col("label") == 1, col("n"), by=["model", "n_features"]
    )
    ranked = top_rows(
        auc_df,
        [desc("roc_auc"), asc("n_features"), asc("model")],
        len(models),
        "model_rank",
    )
    production_auc = F.max(
        when(col("model") == PRODUCTION_MODEL_NAME, col("roc_auc"))
    ).over(Window.partitionBy())
    return ranked.withColumn("auc_gain", col("roc_auc") - production_auc)


def _fit_forest(
    accounts: DataFrame, sizes: Counter[int], features: Sequence[str], seed: int
) -> PipelineModel:
    """Fit a random forest on unaggregated rows so that bootstrap sampling draws each account independently."""
    weights = {
        label: round(weight / _WEIGHT_UNIT) * _WEIGHT_UNIT
        for label, weight in balanced_class_weights(sizes).items()
    }
    weight = literal_map(weights)[col("is_churned")].cast("double")
    classifier = RandomForestClassifier(
        labelCol="is_churned",
        weightCol="weight",
        numTrees=_FOREST_TREES,
        maxDepth=_FOREST_DEPTH,
        seed=seed,
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            classifier,
        ]
    )
    return pipeline.fit(
        repartition_deterministically(
            accounts, ["company_id"], sizes.total()
        ).withColumn("weight", weight)
    )
