"""Shared model training utilities: bounded sampling and an Adagrad optimizer."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from evenkeel.llm.tasks import utf8
from evenkeel.operators.skew import lookup_join
from evenkeel.workspace import materialize_with_metrics

SAMPLE_ROWS = 10_000


def _uniform_hash(key: Column) -> Column:
    return xxhash64(key) / 2.0**64 + 0.5


def bounded_sample(df: DataFrame, max_rows: int, key: Column) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``key``.

    Rows are prefiltered because a sort and limit alone would make every task send ``max_rows`` rows.
    """
    prefiltered = df.filter(_uniform_hash(key) * df.count() <= 2 * max_rows)
    return prefiltered.orderBy(_uniform_hash(key), key).limit(max_rows)


def stratified_sample(
    df: DataFrame,
    class_cols: Sequence[str],
    rows_per_class: int,
    key: Column,
    max_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Sample about ``rows_per_class`` rows per combination of ``class_cols`` by hashing ``key``.

    Any number of classes is supported. If the total would exceed ``max_rows``, that limit is split
    evenly among them. The result is deterministic and independent of partitioning.
    """
    class_counts = df.groupBy(*class_cols).agg(count("*").alias("_class_rows"))
    class_counts, (num_classes,) = materialize_with_metrics(class_counts, count("*"))
    sample_size = min(rows_per_class * num_classes, max_rows)
    approx_rank = _uniform_hash(key) * col("_class_rows")
    sampled = lookup_join(df, class_counts, class_cols, nulls_match=True).filter(
        approx_rank * num_classes <= sample_size
    )
    return sampled.orderBy(approx_rank, key).limit(sample_size).drop("_class_rows")


def sample_excerpt(max_chars: int) -> Column:
    """Extract a training excerpt from the text, at an offset determined by its hash."""
    num_offsets = greatest(length("text") - max_chars, lit(0)) + 1
    return utf8(
        substring("text", pmod(F.hash("text"), num_offsets) + 1, lit(max_chars))
    )


class Adagrad:
    """An optimizer that updates a weight matrix in place with per-weight learning rates."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self.weights, self.rate = weights, learning_rate
        self.squares = np.ones_like(weights)

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        self.squares[rows] += gradient * gradient
        self.weights[rows] -= self.rate * gradient / np.sqrt(self.squares[rows])

    def step_features(self, features: np.ndarray, gradients: np.ndarray) -> None:
        """Apply a sparse update, summing per-occurrence gradients by feature (matrix row)."""
        rows, inverse = np.unique(features, return_inverse=True)
        self.step(
            np.stack([np.bincount(inverse, column) for column in gradients.T], axis=1),
            rows,
        )
