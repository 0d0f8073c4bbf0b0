"""Tests for the transform's type casting, deduplication, bucketing and input scan count."""

import math
from datetime import date

import pytest

from evenkeel import reports
from evenkeel.operators.buckets import BucketSpec, apply_bucket_specs
from evenkeel.reports.cuts import RESPONSE_BUCKET_SPECS
from evenkeel.sources import tables
from evenkeel.workspace import create_small_dataframe
from tests.support import (
    read_distinct_rows,
    is_finite,
)


def assert_cut_within_error(pairs, spec):
    """Assert that labels are monotonic and each threshold is within its quantile error bound."""
    assert all((label is None) != is_finite(value) for value, label in pairs)
    ranked = sorted(
        (value, spec.labels.index(label)) for value, label in pairs if label
    )
    assert [rank for _, rank in ranked] == sorted(rank for _, rank in ranked)
    assert len(set(ranked)) == len({value for value, _ in ranked})
    for position, prob in enumerate(spec.probs if ranked else ()):
        lower_values = [value for value, rank in ranked if rank <= position]
        assert len(lower_values) >= (prob - spec.relative_error) * len(ranked)
        assert lower_values.index(lower_values[-1]) <= (
            prob + spec.relative_error
        ) * len(ranked)


def test_bucket_by_settings(spark, data_dir):
    rows = reports.bucket_by_settings(spark, data_dir).collect()
    assert len(rows) == len(read_distinct_rows(data_dir, tables.RESPONSES))
    for spec in RESPONSE_BUCKET_SPECS:
        assert_cut_within_error(
            [(row[spec.column], row[spec.into]) for row in rows], spec
        )


def test_rejects_invalid_specs_and_skips_missing_or_non_numeric_columns(spark):
    for invalid_kwargs in (
        {"labels": ("a", "b")},
        {"probs": (0.6, 0.3)},
        {"relative_error": -1},
    ):
        with pytest.raises(ValueError):
            BucketSpec(**invalid_kwargs)
    df = create_small_dataframe(spark, [("high",)], "stress_level string")
    assert (
        apply_bucket_specs(df, BucketSpec(), BucketSpec("absent")).columns == df.columns
    )
