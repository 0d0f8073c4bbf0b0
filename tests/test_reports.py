"""Tests for reports on small datasets with hand-computed expected results."""

from datetime import date, datetime

import pytest

from evenkeel import dashboard, reports
from evenkeel.models import clusters
from evenkeel.operators.views import match_rows_to_views
from evenkeel.sources import tables
from evenkeel.workspace import materialize, create_small_dataframe
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    write_data_dir,
)


@pytest.fixture
def folder(tmp_path):
    def write_tables(responses=(), profiles=(), views=()):
        rows_by_table = {
            tables.RESPONSES: responses,
            tables.PROFILES: profiles,
            tables.VIEWS: views,
        }
        return write_data_dir(tmp_path, rows_by_table)

    return write_tables


def make_daily_responses(student_id, stress_levels):
    """Build one response per day, starting on March 1, 2025."""
    return [
        {
            "student_id": student_id,
            "record_id": day,
            "received_at": datetime(2025, 3, day),
            "stress_level": level,
        }
        for day, level in enumerate(stress_levels, 1)
    ]


@pytest.mark.parametrize("offset", [0, 1e9])
def test_correlation_is_shift_invariant(spark, folder, offset):
    pairs = [(1, 2), (2, 1), (3, 4), (4, 3), (5, 5)]
    rows = [
        {"student_id": x % 3, "stress_level": x, "sleep_duration": y + offset}
        for x, y in pairs
    ]
    correlations_df = reports.measure_correlations(spark, folder(rows)).filter(
        "n_rows > 0"
    )
    assert_same_rows(correlations_df, [("sleep_duration", "stress_level", 5, 0.8)])


def test_joins_latest_assessment_as_of_response_date(spark, folder):
    assessments = [
        ("2025-03-02", 4),
        ("2025-03-02", 6),
        ("2025-03-03", 1),
        ("2025-04-01", 9),
        ("?", 9),
    ]
    profiles = [
        {"student_id": 1, "assessed_date": day, "stress_level": level}
        for day, level in assessments
    ]
    master_df = reports.master_with_latest_assessment(
        spark, folder(make_daily_responses(1, [5.0] * 4), profiles)
    )
    assert_same_rows(
        master_df.select("record_id", "assessed_date", "assessed_level"),
        [
            (1, None, None),
            (2, date(2025, 3, 2), 6),
            (3, date(2025, 3, 3), 1),
            (4, date(2025, 3, 3), 1),
        ],
    )


def test_bucket_transitions_and_high_stress_streaks(spark, folder):
    """The cut points are 3 and 6, the third and sixth smallest of the nine stress levels."""
    data_dir = folder(
        make_daily_responses(1, [1.0, 7.0, 8.0, 9.0, 4.0])
        + make_daily_responses(2, [2.0, 3.0, 5.0, 6.0])
    )
    transition_counts = {
        row[:2]: row[2]
        for row in collect_rows(reports.bucket_transitions(spark, data_dir))
    }
    assert transition_counts == {
        ("low", "high"): 1,
        ("high", "high"): 2,
        ("high", "moderate"): 1,
        ("low", "low"): 1,
        ("low", "moderate"): 1,
        ("moderate", "moderate"): 1,
    }
    (streak,) = collect_rows(reports.sustained_high_stress(spark, data_dir))
    assert {1, 3, datetime(2025, 3, 2), datetime(2025, 3, 4)} <= set(streak)


def test_harmonized_filter_matches_all_category_spellings(spark, folder, tmp_path):
    spellings = [
        "Études",
        "Études",
        " études\xa0",
        "E\N{COMBINING ACUTE ACCENT}TUDES",
        "Law",
        " ",
        None,
    ]
    rows = [{"record_id": n, "department": text} for n, text in enumerate(spellings)]
    department_filters = [["ÉTUDES "], ["", "unheard of"], []]
    views = [
        {"view_id": n, "departments": values}
        for n, values in enumerate(department_filters)
    ]
    metrics_df = dashboard.harmonized_dashboard_page(spark, folder(rows, views=views))
    assert_same_rows(metrics_df.select("view_id", "n_rows"), [(0, 4), (1, 0), (2, 7)])
    output_dir = metrics_df.inputFiles()[0].rpartition("/metrics/")[0]
    options_df = spark.read.parquet(f"{output_dir}/options").filter("view_id = 2")
    assert_same_rows(options_df.select("option"), [("Law",), ("Études",)])


def test_matching_many_views_uses_single_scan(spark):
    df = materialize(spark.range(5).toDF("year"))
    matched_df = match_rows_to_views(df, {n: {"year": [n % 7]} for n in range(14_000)})
    assert matched_df.count() == 10_000
    assert get_executed_plan(matched_df).count("FileScan parquet [year") == 1


def test_assign_clusters_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clusters, "MAX_STEPS", 0)
    df = create_small_dataframe(
        spark, [(n, n * n % 7) for n in range(20)], "a int, b int"
    )
    with pytest.raises(RuntimeError, match="not settled"):
        clusters.assign_clusters(df, ["a", "b"])
