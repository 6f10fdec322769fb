"""Tests comparing collinearity diagnostics and clustering with brute-force implementations."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from seatwise.model import collinearity
from seatwise.model.clustering import with_clusters
from seatwise.operators.health import DIMENSIONS
from seatwise.operators.relational import alias_columns
from seatwise.plans.diagnostics import (
    account_clusters,
    feature_vif,
    prune_collinear_features,
)
from seatwise.settings import ModelRules
from seatwise.sources.schemas import FEATURES, FEATURES_HEALTH
from tests.brute_force import explained_variance
from tests.compare import assert_same_rows
from tests.tables import make_df

DIMENSION_COLUMNS = list(DIMENSIONS.values())


def r_squared(pdf, target, features):
    predictors = [feature for feature in features if feature != target]
    return explained_variance(
        pdf[target].to_numpy(float), pdf[predictors].to_numpy(float)
    )


def test_vif_matches_least_squares_fits(spark, awkward_dir, awkward):
    health_pdf = awkward["features_health"].df()
    expected = [
        (
            set_name,
            name,
            r_squared(health_pdf, name, features),
            1 / (1 - r_squared(health_pdf, name, features)),
        )
        for set_name, features in {
            "candidates": FEATURES,
            "model": ModelRules().features,
        }.items()
        for name in features
    ]
    assert_same_rows(feature_vif(spark, awkward_dir).collect(), expected, 1e-9)


def test_pruning_matches_refitting_after_each_drop(spark, awkward_dir, awkward):
    health_pdf = awkward["features_health"].df()
    remaining = list(FEATURES)
    expected = []
    while True:
        vifs = {
            name: 1 / (1 - r_squared(health_pdf, name, remaining)) for name in remaining
        }
        max_vif_feature = max(vifs, key=vifs.get)
        if vifs[max_vif_feature] <= 1.5:
            break
        remaining.remove(max_vif_feature)
        expected.append(
            (max_vif_feature, False, len(expected) + 1, vifs[max_vif_feature])
        )
    assert len(expected) > 1
    expected += [(name, True, None, vifs[name]) for name in remaining]
    assert_same_rows(
        prune_collinear_features(spark, awkward_dir, max_vif=1.5).collect(),
        expected,
        1e-9,
    )


@pytest.fixture(scope="module")
def degenerate(spark):
    id_col = col("id")
    columns = {
        "a": id_col % 2 + 0.1,
        "twice_a": 2 * (id_col % 2),
        "flat": lit(0.1),
        "free": id_col % 3,
    }
    return spark.range(0, 60, 1, 7).select(*alias_columns(columns))


def test_vif_is_null_for_constant_and_perfectly_collinear_features(degenerate):
    vif_df = collinearity.compute_vif(degenerate, {"all": degenerate.columns}).drop(
        "feature_set"
    )
    expected = [
        ("a", 1.0, None),
        ("twice_a", 1.0, None),
        ("flat", None, None),
        ("free", 0.0, 1.0),
    ]
    assert_same_rows(vif_df.collect(), expected, 1e-9)


def test_pruning_drops_constants_first_then_last_tied_feature(degenerate):
    expected = [("flat", False, 0, None), ("twice_a", False, 1, None)]
    expected += [("a", True, None, 1.0), ("free", True, None, 1.0)]
    assert_same_rows(
        collinearity.prune(degenerate, degenerate.columns, 2.5).collect(),
        expected,
        1e-9,
    )
    assert_same_rows(
        collinearity.prune(degenerate, ["flat"], 2.5).collect(), expected[:1]
    )


def test_clusters_are_locally_optimal_and_independent_of_partitioning(
    spark, awkward_dir, awkward_health
):
    result_df = account_clusters(spark, awkward_dir)
    accounts_pdf = result_df.join(
        awkward_health.drop("health_segment"), "company_id"
    ).toPandas()
    centroids = accounts_pdf.groupby("cluster_no")[
        [*DIMENSION_COLUMNS, "health_score"]
    ].mean()
    assert list(centroids.index) == [1, 2, 3]
    assert centroids.health_score.is_monotonic_decreasing

    distances = np.linalg.norm(
        accounts_pdf[DIMENSION_COLUMNS].to_numpy()[:, None]
        - centroids[DIMENSION_COLUMNS].to_numpy(),
        axis=2,
    )
    assert (distances.argmin(axis=1) + 1 == accounts_pdf.cluster_no).all()
    assert accounts_pdf.distance.to_numpy() == pytest.approx(distances.min(axis=1))

    repartitioned_df = with_clusters(
        awkward_health.repartition(5), 3, ModelRules().seed
    )
    assert_same_rows(
        repartitioned_df.select(result_df.columns).collect(), result_df.collect()
    )


@pytest.mark.parametrize(
    "levels",
    [[], [50.0], [10.0, 90.0], [10.0, 10.01, 90.0], [10.0, 10.01, 10.02, 90.0]],
)
def test_clustering_handles_few_distinct_points(spark, levels):
    records = [
        dict.fromkeys([*DIMENSION_COLUMNS, "health_score"], level)
        for level in levels * 3
    ]
    clustered = with_clusters(make_df(spark, FEATURES_HEALTH, records), 3, 42).collect()
    assert {row.cluster_no for row in clustered} == set(
        range(1, min(len(levels), 3) + 1)
    )
    assert len({(row.health_score, row.cluster_no) for row in clustered}) == len(levels)
