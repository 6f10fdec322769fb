"""Cluster accounts by their health dimensions using k-means."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, lit, sqrt, when

from seatwise.functions.aggregates import exact_mean
from seatwise.functions.logic import argmin_name
from seatwise.model.training import CELLS_PER_TASK
from seatwise.operators.health import DIMENSIONS
from seatwise.session import checkpointed

Point = Sequence[float]

_FEATURE_COLUMNS = list(DIMENSIONS.values())
_MAX_ATTEMPTS = 10


def with_clusters(health_df: DataFrame, k: int, seed: int) -> DataFrame:
    """Add ``cluster_no`` (1 is the healthiest cluster) and the Euclidean ``distance`` to the assigned cluster's mean.

    ``health_df`` is scanned several times, so it should be materialized or checkpointed.
    """
    points_df = checkpointed(health_df.groupBy(*_FEATURE_COLUMNS).count())
    n_points = points_df.count()
    for attempt in range(_MAX_ATTEMPTS):
        centroids = _fit_centroids(points_df, n_points, k, seed + attempt)
        nearest_centroid = argmin_name(
            {
                index: _squared_distance(centroid)
                for index, centroid in enumerate(centroids)
            }
        )
        assigned_df = health_df.withColumn("centre", nearest_centroid)
        clusters = _summarize_clusters(assigned_df)
        # K-means can produce empty clusters; retry with a different seed if it does.
        if len(clusters) == min(k, n_points):
            break
    else:
        raise RuntimeError(
            f"Found no {k} non-empty clusters in {_MAX_ATTEMPTS} attempts"
        )

    cluster_no = lit(None).cast("int")
    distance = lit(None).cast("double")
    for rank, cluster in enumerate(clusters, start=1):
        in_cluster = col("centre") == cluster.centre
        cluster_no = when(in_cluster, rank).otherwise(cluster_no)
        distance = when(in_cluster, sqrt(_squared_distance(cluster.mean))).otherwise(
            distance
        )
    return assigned_df.withColumns(
        {"cluster_no": cluster_no, "distance": distance}
    ).drop("centre")


def _fit_centroids(
    points_df: DataFrame, n_points: int, k: int, seed: int
) -> list[Point]:
    """Run k-means on the distinct points, weighted by account count."""
    if n_points <= k:
        return sorted(points_df.select(_FEATURE_COLUMNS).take(k)) or [
            [0.0] * len(_FEATURE_COLUMNS)
        ]
    # MLlib samples initial centroids by row position, so partitioning and row order must depend only on the data.
    repartitioned_df = points_df.repartition(
        math.ceil(n_points / CELLS_PER_TASK), *_FEATURE_COLUMNS
    ).sortWithinPartitions(*_FEATURE_COLUMNS)
    vectors_df = checkpointed(repartitioned_df).select(
        array_to_vector(array(*_FEATURE_COLUMNS)).alias("features"), "count"
    )
    model = KMeans(k=k, seed=seed, weightCol="count", maxIter=300, tol=0.01).fit(
        vectors_df
    )
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _summarize_clusters(assigned_df: DataFrame) -> list[Row]:
    """Return each cluster's mean health score and mean feature vector, sorted by descending score."""
    clusters_df = assigned_df.groupBy("centre").agg(
        exact_mean(col("health_score"), 1).alias("score"),
        array(*[exact_mean(col(feature), 2) for feature in _FEATURE_COLUMNS]).alias(
            "mean"
        ),
    )
    return sorted(
        clusters_df.collect(),
        key=lambda cluster: (cluster.score, cluster.mean),
        reverse=True,
    )


def _squared_distance(point: Point) -> Column:
    diffs = [
        col(feature) - coordinate
        for feature, coordinate in zip(_FEATURE_COLUMNS, point)
    ]
    return sum(diff * diff for diff in diffs)
