"""Deterministic k-means clustering whose result does not depend on how the input is partitioned.

Centroids are initialised from the points with the lowest hashes. Each iteration then sums integers, so the
totals are independent of aggregation order.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barframe.functions.numbers import TOLERANCE, total
from barframe.scratch import materialize

# Fixed-point scale: standardised values are multiplied by this and rounded to integers.
_RESOLUTION = 1_000_000
_INIT_SAMPLE_SIZE = 512
_NUM_INITS = 16
_MAX_ITERATIONS = 100


def k_means(df: DataFrame, features: Sequence[str], num_clusters: int) -> DataFrame:
    """Add ``cluster_id`` by clustering the standardised features, with at most one cluster per distinct point."""
    df = materialize(df)
    count, *feature_stats = df.agg(
        F.count("*"), *(F.struct(F.avg(name), F.stddev_pop(name)) for name in features)
    ).first()
    if count == 0:
        return df.withColumn("cluster_id", F.lit(0))
    standardised = (
        (F.col(name) - mean) / stddev if stddev > TOLERANCE else F.lit(0.0)
        for name, (mean, stddev) in zip(features, feature_stats)
    )
    points = df.withColumn(
        "_point",
        F.array(*(F.rint(value * _RESOLUTION).cast("long") for value in standardised)),
    )
    sample = (
        points.select("_point")
        .distinct()
        .orderBy(F.xxhash64("_point"))
        .take(_INIT_SAMPLE_SIZE)
    )
    centroids = _init_centroids(
        np.array([point for (point,) in sample], float), min(num_clusters, len(sample))
    )
    for _ in range(_MAX_ITERATIONS):
        centroids, previous_centroids = _update_centroids(points, centroids), centroids
        if np.array_equal(centroids, previous_centroids):
            break
    return points.withColumn("cluster_id", _nearest_centroid(centroids)).drop("_point")


def _init_centroids(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run k-means++ on the sample several times and return the centroids with the lowest inertia."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((sample[:, None] - centroids) ** 2).sum(axis=2)

    def fit(seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        centroids = rng.choice(sample, 1)
        while len(centroids) < num_clusters:
            weights = squared_distances(centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(sample, p=weights / weights.sum())]
            )
        for _ in range(_MAX_ITERATIONS):
            assignments = squared_distances(centroids).argmin(axis=1)
            for cluster in np.unique(assignments):
                centroids[cluster] = sample[assignments == cluster].mean(axis=0)
        return centroids

    return min(
        map(fit, range(_NUM_INITS)),
        key=lambda centroids: squared_distances(centroids).min(axis=1).sum(),
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    point = F.col("_point")
    distance_exprs = (
        total((point[axis] - coord) ** 2 for axis, coord in enumerate(centroid))
        for centroid in centroids.tolist()
    )
    squared_distances = F.array(*distance_exprs)
    return (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    ).cast("int")


def _update_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration over all points. A centroid with no assigned points is left unchanged."""
    sums = (F.sum(F.col("_point")[axis]) for axis in range(centroids.shape[1]))
    updated = centroids.copy()
    for cluster, count, *totals in (
        points.groupBy(_nearest_centroid(centroids)).agg(F.count("*"), *sums).collect()
    ):
        updated[cluster] = np.array(totals) / count
    return updated
