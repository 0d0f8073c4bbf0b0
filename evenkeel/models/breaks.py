"""Natural breaks: three buckets per measure, computed with one-dimensional k-means.

Scanning the table once per iteration would take up to a hundred scans, so k-means runs on the
measure's spans (aggregated value ranges) instead. A span that falls entirely within one cluster is
equivalent to its raw values. Spans that straddle a cluster boundary are split in Spark, and k-means
is rerun until none remain.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from evenkeel.config import BUCKET_LABELS, MEASURES
from evenkeel.operators.dedup import select_distinct_rows
from evenkeel.operators.spans import Span, summarize_measures
from evenkeel.sources.tables import read_responses
from evenkeel.workspace import create_small_dataframe

INITIAL_QUANTILES = (Fraction(1, 6), Fraction(1, 2), Fraction(5, 6))
MAX_STEPS = 100

# Distances within this tolerance are ties, which resolve to the lowest centroid index.
TIE_TOLERANCE = 1e-9


def _nearest_centroid(values: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = np.abs(values[:, None] - centroids)
    return np.argmax(
        distances <= distances.min(axis=1, keepdims=True) + TIE_TOLERANCE, axis=1
    )


def _cluster_spans(
    spans: Sequence[Span], initial_centroids: Sequence[float]
) -> tuple[np.ndarray, list[Span]]:
    """Return each span's cluster, and the spans to split if any iteration's boundary crossed one."""
    lows, highs, sizes, totals, _ = np.array(spans, dtype=float).T
    means = np.clip(totals / sizes, lows, highs)
    centroids = np.array(initial_centroids)
    assignments = None
    crosses_boundary = np.zeros(len(spans), dtype=bool)
    for _ in range(MAX_STEPS):
        crosses_boundary |= _nearest_centroid(lows, centroids) != _nearest_centroid(
            highs, centroids
        )
        prev_assignments = assignments
        assignments = _nearest_centroid(means, centroids)
        if np.array_equal(prev_assignments, assignments):
            break
        counts = np.bincount(assignments, sizes, len(centroids))
        np.divide(
            np.bincount(assignments, totals, len(centroids)),
            counts,
            out=centroids,
            where=counts > 0,
        )
    # Boundaries shift slightly once exact values are used, so split the adjacent spans too.
    split_mask = (
        crosses_boundary | np.roll(crosses_boundary, 1) | np.roll(crosses_boundary, -1)
    )
    return assignments, [
        span for span, should_split in zip(spans, split_mask) if should_split
    ]


def natural_breaks(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the count, mean, minimum and maximum of each non-empty bucket of each measure."""
    summary = summarize_measures(df, measures)
    initial_centroids = summary.quantiles(INITIAL_QUANTILES)
    while True:
        results = {
            name: _cluster_spans(summary.spans[name], centroids)
            for name, centroids in initial_centroids.items()
        }
        if not summary.split(
            {name: spans_to_split for name, (_, spans_to_split) in results.items()}
        ):
            break

    buckets = []
    for name, (assignments, _) in results.items():
        for bucket_idx, label in enumerate(BUCKET_LABELS):
            members = [
                span
                for span, cluster_idx in zip(summary.spans[name], assignments)
                if cluster_idx == bucket_idx
            ]
            if members:
                size = sum(span.size for span in members)
                mean = sum(span.total for span in members) / size
                buckets.append(
                    (name, label, size, mean, members[0].low, members[-1].high)
                )
    return create_small_dataframe(
        df.sparkSession,
        buckets,
        "measure string, bucket string, n_values bigint, centre double, "
        "min_value double, max_value double",
    )


def natural_break_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute natural-break buckets for each measure, as an alternative to fixed quantiles."""
    return natural_breaks(
        select_distinct_rows(read_responses(spark, data_dir), *MEASURES), MEASURES
    )
