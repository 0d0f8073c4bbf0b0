"""Quantile bucketing over a whole column or per group.

An exact cut point is the smallest value with at least the given fraction of finite values at or
below it, so buckets do not depend on input order or partitioning. Approximate cut points come from a
single-pass quantile sketch. A value equal to a cut point falls in the lower bucket, and a missing
value gets a null bucket.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    when,
)

from evenkeel.config import (
    BUCKET_COLUMN,
    BUCKET_LABELS,
    BUCKET_QUANTILES,
    QUANTILE_RELATIVE_ERROR,
    LEVEL_COLUMN,
)
from evenkeel.functions.cells import as_number
from evenkeel.functions.columns import finite_or_null, is_finite, named, numeric_columns
from evenkeel.operators.sequences import SkewAwareWindow
from evenkeel.operators.spans import SpanSummary
from evenkeel.workspace import materialize

# Sketches are cheap at this accuracy, so it is the minimum even when a larger error is allowed.
_MIN_SKETCH_ACCURACY = 10_000


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing configuration for one column.

    Attributes:
        probs: the quantile probabilities of the cut points, in ascending order.
        labels: the bucket labels from lowest to highest, one more than the number of cut points.
        relative_error: the allowed rank error, as a fraction of the value count; 0 is exact.
    """

    column: str = LEVEL_COLUMN
    into: str = BUCKET_COLUMN
    probs: Sequence[float | Fraction] = BUCKET_QUANTILES
    labels: Sequence[str] = BUCKET_LABELS
    relative_error: float = QUANTILE_RELATIVE_ERROR

    def __post_init__(self):
        if len(self.labels) != len(self.probs) + 1:
            raise ValueError(
                "There must be exactly one more label than there are quantiles."
            )
        if [0, *self.probs, 1] != sorted(
            [0, *self.probs, 1]
        ) or not 0 <= self.relative_error <= 1:
            raise ValueError(
                "Quantiles must ascend, and they and the error must lie from 0 to 1."
            )

    def label(self, cuts: Sequence[float]) -> Column:
        value = finite_or_null(self.column)
        cases = [when(value <= cut, label) for cut, label in zip(cuts, self.labels)]
        return coalesce(*cases, when(value.isNotNull(), self.labels[-1]))


class CutPoints(NamedTuple):
    """The low and high cut points; both are None for a column without finite values."""

    low: float | None = None
    high: float | None = None

    def bucket(self, value: str | Column = LEVEL_COLUMN) -> Column:
        return bucket(
            value, lit(self.low).cast("double"), lit(self.high).cast("double")
        )


def bucket(
    value: str | Column, low: Column, high: Column, labels: Sequence = BUCKET_LABELS
) -> Column:
    level = finite_or_null(value)
    return (
        when(level <= low, labels[0])
        .when(level <= high, labels[1])
        .when(level > high, labels[2])
    )


def _compute_exact_cuts(
    df: DataFrame,
    column: str,
    shares: Sequence[float | Fraction],
    weight: str | None = None,
) -> list[float]:
    values_df = df.select(
        lit(column).alias("measure"),
        named(column).alias("value"),
        (named(weight) if weight else lit(1)).alias("weight"),
    )
    return (
        SpanSummary(values_df)
        .quantiles([Fraction(str(prob)) for prob in shares])
        .get(column, [])
    )


def compute_cut_points(
    df: DataFrame,
    column: str = LEVEL_COLUMN,
    weight: str | None = None,
    shares: Sequence[Fraction] = BUCKET_QUANTILES,
) -> CutPoints:
    """Compute a column's exact cut points. ``weight`` names the count column if pre-aggregated."""
    return CutPoints(*_compute_exact_cuts(df, column, shares, weight))


def apply_bucket_specs(df: DataFrame, *specs: BucketSpec) -> DataFrame:
    """Add a bucket column for each spec, skipping absent or non-numeric input columns.

    With no specs, the stress level is bucketed. ``df`` is scanned once for all sketches, a few times
    per exact spec and again for the result, so it should be materialized.
    """
    applicable_specs = [
        spec for spec in specs or [BucketSpec()] if spec.column in numeric_columns(df)
    ]
    sketch_exprs = [
        percentile_approx(
            finite_or_null(spec.column),
            [float(prob) for prob in spec.probs],
            max(math.ceil(4 / spec.relative_error), _MIN_SKETCH_ACCURACY),
        ).alias(str(i))
        for i, spec in enumerate(applicable_specs)
        if spec.relative_error and spec.probs
    ]
    approx_cuts = df.agg(*sketch_exprs).first().asDict() if sketch_exprs else {}
    cuts_per_spec = [
        (
            approx_cuts[str(i)]
            if str(i) in approx_cuts
            else _compute_exact_cuts(df, spec.column, spec.probs)
        )
        for i, spec in enumerate(applicable_specs)
    ]
    return df.withColumns(
        {
            spec.into: spec.label(cuts or ())
            for spec, cuts in zip(applicable_specs, cuts_per_spec)
        }
    )


def add_buckets(
    df: DataFrame,
    column: str = LEVEL_COLUMN,
    into: str = BUCKET_COLUMN,
    weight: str | None = None,
) -> DataFrame:
    """Add a bucket column using exact cut points. No-op if ``column`` is absent or non-numeric."""
    if column not in numeric_columns(df):
        return df
    return df.withColumn(into, compute_cut_points(df, column, weight).bucket(column))


def compute_group_cuts(
    counts_df: DataFrame, group_cols: Sequence[str], column: str, weight: str
) -> DataFrame:
    """Compute the cut points and bucket sizes of every group that has finite values.

    ``counts_df`` is a materialized table whose ``weight`` column counts each value per group. The
    result has ``n_values``, ``cut_low``, ``cut_high``, ``n_low``, ``n_moderate`` and ``n_high``.
    """
    finite_df = counts_df.filter(is_finite(column)).select(*group_cols, column, weight)
    ranked_df = SkewAwareWindow(finite_df, group_cols, [column]).running_sum(
        col(weight), "rank", "size"
    )

    def value_at_quantile(prob: Fraction, col_name: str) -> Column:
        reaches_quantile = (
            col("rank") * prob.denominator >= col("size") * prob.numerator
        )
        return F.min(when(reaches_quantile, col(col_name)))

    low_prob, high_prob = BUCKET_QUANTILES
    return ranked_df.groupBy(*group_cols).agg(
        F.max("size").alias("n_values"),
        value_at_quantile(low_prob, column).alias("cut_low"),
        value_at_quantile(high_prob, column).alias("cut_high"),
        value_at_quantile(low_prob, "rank").alias("n_low"),
        (
            value_at_quantile(high_prob, "rank") - value_at_quantile(low_prob, "rank")
        ).alias("n_moderate"),
        (F.max("size") - value_at_quantile(high_prob, "rank")).alias("n_high"),
    )


def compute_group_cuts_from_text(
    df: DataFrame, group_cols: Sequence[str], column: str = LEVEL_COLUMN
) -> DataFrame:
    """Apply ``compute_group_cuts`` to a string column, returning every group with its ``status``.

    The status is ``no_values`` if all values are null, ``not_numeric`` if any is not a number, and
    otherwise ``bucketed``. Only bucketed groups have cut points. ``group_cols`` must be non-null.
    """
    grouped = df.groupBy(*group_cols, as_number(column).alias("value"))
    counts_df = materialize(grouped.agg(count(named(column)).alias("n_cells")))
    status = (
        when(F.sum("n_cells") == 0, "no_values")
        .when(bool_or(col("value").isNull() & (col("n_cells") > 0)), "not_numeric")
        .otherwise("bucketed")
    )
    cuts_df = compute_group_cuts(counts_df, group_cols, "value", "n_cells").withColumn(
        "status", lit("bucketed")
    )
    return (
        counts_df.groupBy(*group_cols)
        .agg(status.alias("status"))
        .join(cuts_df, [*group_cols, "status"], "left")
    )
