"""Cluster assessments into four groups using k-means on standardised stress factors.

Identical factor combinations are pre-aggregated, so each iteration processes weighted points instead
of rows. Centroids are initialised from the best two-factor split, so the result is at least as good
as that split, which random initialisation cannot guarantee.
"""

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    expr,
    lit,
    stddev_pop,
    struct,
)

from evenkeel.config import FACTORS
from evenkeel.functions.columns import quoted
from evenkeel.operators.dedup import select_distinct_rows
from evenkeel.sources.tables import read_profiles
from evenkeel.workspace import materialize

NUM_CLUSTERS = 4
MAX_STEPS = 200

# K-means has converged once at most this fraction of the rows would be reassigned.
CONVERGENCE_TOLERANCE = 0.005


class _Groups(NamedTuple):
    """Per-group aggregates on the driver: labels, row count and sum of standardised points."""

    labels: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray

    def merged(self, labels: np.ndarray) -> "_Groups":
        """Merge the groups that share a new label, returning them sorted by label."""
        unique_labels = np.unique(labels)
        membership = unique_labels[:, None] == labels
        return _Groups(unique_labels, membership @ self.sizes, membership @ self.sums)

    def means(self) -> np.ndarray:
        return self.sums / self.sizes[:, None]

    def explained(self) -> float:
        """Return the between-group sum of squares."""
        return self.sizes @ (self.means() ** 2).sum(axis=1)


class _WeightedPoints:
    """Distinct factor combinations weighted by row count, with distances computed on z-scores."""

    def __init__(self, df: DataFrame, factors: Sequence[str]):
        self.factors = list(factors)
        self.table = materialize(df.groupBy(*factors).agg(count("*").alias("n")))
        stat_exprs = [
            struct(avg(f), stddev_pop(f), F.min(f) < F.max(f)) for f in factors
        ]
        stats = df.agg(*stat_exprs).first()
        self.means = [mean for mean, _, _ in stats]
        self.scales = [
            1 / stddev if has_variance else 0.0 for _, stddev, has_variance in stats
        ]

    def _distances(self, centroids: np.ndarray) -> str:
        """Build a SQL expression for the array of a point's squared distances to the centroids."""

        def build_distance_sql(centroid: np.ndarray) -> str:
            terms = zip(self.factors, self.means, self.scales, centroid)
            return " + ".join(
                f"pow(({quoted(factor)} - {mean}D) * {scale}D - {value}D, 2)"
                for factor, mean, scale, value in terms
            )

        return f"array({', '.join(map(build_distance_sql, centroids))})"

    def nearest(self, centroids: np.ndarray) -> Column:
        distances = self._distances(centroids)
        return expr(f"int(array_position({distances}, array_min({distances}))) - 1")

    def grouped(self, *labels: Column) -> _Groups:
        """Aggregate the points by low-cardinality integer columns and collect the result."""
        sums_sql = ", ".join(
            f"sum(n * double({quoted(factor)}))" for factor in self.factors
        )
        groups = self.table.groupBy(array(*labels).cast("array<int>"))
        rows = groups.agg(F.sum("n"), expr(f"array({sums_sql})")).collect()
        keys, sizes, sums = map(np.array, zip(*rows))
        return _Groups(keys, sizes, (sums - np.outer(sizes, self.means)) * self.scales)

    def farthest_from(self, centroids: np.ndarray) -> np.ndarray | None:
        """Return the point farthest from its nearest centroid, or None if all lie on a centroid."""
        distance = array_min(expr(self._distances(centroids)))
        distance, *point = self.table.agg(
            F.max(struct(distance, *self.factors))
        ).first()[0]
        return (
            (np.array(point) - self.means) * self.scales if distance > 1e-12 else None
        )


def _init_centroids(points: _WeightedPoints) -> np.ndarray:
    """Split each pair of factors at their means and return the group means of the best split."""
    above_mean = [
        col(factor) > mean for factor, mean in zip(points.factors, points.means)
    ]
    orthants = points.grouped(*above_mean)
    splits = [orthants.merged(2 * a + b) for a, b in combinations(orthants.labels.T, 2)]
    return max(splits, key=_Groups.explained).means()


def _add_missing_centroids(
    points: _WeightedPoints, centroids: np.ndarray
) -> np.ndarray:
    """Add the farthest points as centroids until there are ``NUM_CLUSTERS`` or no points remain."""
    while (
        len(centroids) < NUM_CLUSTERS
        and (point := points.farthest_from(centroids)) is not None
    ):
        centroids = np.vstack([centroids, point])
    return centroids


def _fit_centroids(points: _WeightedPoints) -> np.ndarray:
    """Run Lloyd's algorithm until the fraction of reassigned rows is within the tolerance."""
    centroids = _add_missing_centroids(points, _init_centroids(points))
    transitions = points.grouped(points.nearest(centroids))
    for _ in range(MAX_STEPS):
        means = transitions.merged(transitions.labels[:, -1]).means()
        next_centroids = _add_missing_centroids(points, means)
        transitions = points.grouped(
            points.nearest(centroids), points.nearest(next_centroids)
        )
        old_labels, new_labels = transitions.labels.T
        no_empty_clusters = len(means) == len(centroids) == len(next_centroids)
        if (
            no_empty_clusters
            and transitions.sizes[old_labels != new_labels].sum()
            <= CONVERGENCE_TOLERANCE * transitions.sizes.sum()
        ):
            return centroids
        centroids = next_centroids
    raise RuntimeError(f"The clusters have not settled after {MAX_STEPS} steps.")


def assign_clusters(df: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Add a ``cluster`` column. The factor columns must not contain missing values."""
    df = materialize(df)
    if df.isEmpty():
        return df.withColumn("cluster", lit(0))
    points = _WeightedPoints(df, factors)
    return df.withColumn("cluster", points.nearest(_fit_centroids(points)))


def cluster_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the complete assessments into four clusters for targeted support."""
    complete_df = read_profiles(spark, data_dir).dropna(subset=FACTORS)
    return assign_clusters(select_distinct_rows(complete_df, "student_id", *FACTORS))
