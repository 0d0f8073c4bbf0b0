"""Tests that approximate and sampling jobs stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

from evenkeel import dashboard, quality, reports
from evenkeel.config import FACETS, MEASURES
from evenkeel.dashboard.sample import stratified_sample
from evenkeel.sources import tables
from tests.support import (
    assert_same_rows,
    read_distinct_rows,
    is_finite,
    read_rows,
    collect_rows,
)


def assert_cuts_within_tolerance(row, values, tolerance):
    assert row.n_values == len(values)
    assert row.cut_low <= row.cut_high
    for cut, quantile in ((row.cut_low, 0.33), (row.cut_high, 0.66)):
        assert cut in values
        assert sum(value <= cut for value in values) >= (quantile - tolerance) * len(
            values
        )
        assert sum(value < cut for value in values) <= (quantile + tolerance) * len(
            values
        )


def test_approx_quantile_cuts_overall_and_per_department(spark, data_dir):
    groups = defaultdict(list)
    for row in read_distinct_rows(data_dir, tables.RESPONSES):
        for measure in (measure for measure in MEASURES if is_finite(row[measure])):
            groups[measure, "all", None].append(row[measure])
            groups[measure, "department", row["department"]].append(row[measure])
    actual = reports.quantile_cuts_approx(spark, data_dir).collect()
    assert Counter(row[:3] for row in actual) == Counter(groups.keys())
    for row in actual:
        assert_cuts_within_tolerance(row, groups[row[:3]], 0.01)


def test_approx_rolling_cuts(spark, data_dir):
    levels_by_day = defaultdict(list)
    for row in read_distinct_rows(data_dir, tables.RESPONSES):
        if row["received_at"] and is_finite(row["stress_level"]):
            levels_by_day[row["received_at"].date()].append(row["stress_level"])
    actual = reports.rolling_cuts_approx(spark, data_dir).collect()
    assert sorted(row.day for row in actual) == sorted(levels_by_day)
    for row in actual:
        assert_cuts_within_tolerance(
            row,
            [
                v
                for lag in range(28)
                for v in levels_by_day.get(row.day - timedelta(lag), [])
            ],
            0.015,
        )


def test_approx_distinct_students_per_facet_value(spark, data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir, tables.RESPONSES):
        groups["all", None].append(row["student_id"])
        for facet in (facet for facet in FACETS if row.get(facet) not in (None, "")):
            groups[facet, str(row[facet])].append(row["student_id"])
    groups.setdefault(("all", None), [])
    actual = dashboard.distinct_students_approx(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in actual], [(*key, len(ids)) for key, ids in groups.items()]
    )
    for row in actual:
        exact_count = len(set(groups[row[:2]]) - {None})
        assert abs(row.n_students - exact_count) <= (
            max(2, 0.05 * exact_count) if exact_count else 0
        )


def test_detects_skewed_join_keys(spark, data_dir):
    rows = read_rows(data_dir, tables.RESPONSES)
    join_keys = ("student_id", "user_id", "record_id", "stress_level")
    exact_counts = Counter(
        (key, row[key]) for row in rows for key in join_keys if is_finite(row[key])
    )
    actual = quality.heavy_join_keys(spark, data_dir).collect()
    estimates = {
        (r.key_column, r.level_value if r.id_value is None else r.id_value): r.n_rows
        for r in actual
    }
    assert len(estimates) == len(actual)
    assert {
        value for value, n in exact_counts.items() if n >= 0.01 * len(rows)
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert exact_counts[value] >= 0.005 * len(rows)
        assert abs(estimate - exact_counts[value]) <= 0.002 * len(rows)


def test_sample_has_expected_size_and_distribution(spark, data_dir):
    columns = ("record_id", "student_id", "received_at", "stress_level")
    strata = defaultdict(list)
    samples = defaultdict(list)
    for row in read_distinct_rows(data_dir, tables.RESPONSES):
        strata[row["department"]].append(row)
    for row in dashboard.preview_sample_by_department(spark, data_dir).collect():
        samples[row.department].append(row.asDict())
    assert samples.keys() == strata.keys()

    def get_row_key(row):
        return repr(
            [
                row[name] + 0 if isinstance(row[name], float) else row[name]
                for name in columns
            ]
        )

    for department, rows in strata.items():
        sample = samples[department]
        assert len(sample) == min(200, len(rows))
        assert all(
            r["n_rows"] == len(rows)
            and math.isclose(r["weight"] * len(sample), len(rows))
            for r in sample
        )
        assert Counter(map(get_row_key, sample)) <= Counter(map(get_row_key, rows))
        timestamps = sorted(row["received_at"] for row in rows if row["received_at"])
        for cutoff in timestamps[:: max(1, len(timestamps) // 10)]:
            fractions = [
                sum(bool(r["received_at"]) and r["received_at"] <= cutoff for r in s)
                / len(s)
                for s in (sample, rows)
            ]
            assert abs(fractions[0] - fractions[1]) <= 0.15


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, sample_dir):
    responses_df = tables.read_responses(spark, sample_dir)

    def draw_sample(df, seed=0):
        return Counter(
            collect_rows(stratified_sample(df, "department", ["record_id"], 20, seed))
        )

    assert draw_sample(responses_df) == draw_sample(
        responses_df.union(responses_df).repartition(5)
    )
    assert draw_sample(responses_df) != draw_sample(responses_df, seed=1)
