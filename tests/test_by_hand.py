"""Test jobs against hand-computed results for a small synthetic survey.

The finite stress levels are 2, 4, 6, 8 and 9, so the bucket thresholds are 4 and 8.
The threshold for assessments is 4.
"""

from datetime import date, datetime
from math import nan

import pytest

from evenkeel import dashboard, quality, reports
from evenkeel.sources import tables
from tests.support import assert_same_rows, write_data_dir

JAN_6 = datetime(2025, 1, 6)
JAN_13 = datetime(2025, 1, 13)
FEB_3 = datetime(2025, 2, 3)


def records(names: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(names.split(), row)) for row in rows]


RESPONSES = records(
    "record_id student_id department gender age year stress_level sleep_duration received_at "
    "survey_date",
    [
        (1, 1, "Law", "f", 19, 1, 2.0, 8.0, JAN_6, "2025-01-06"),
        (1, 1, "Law", "f", 19, 1, 2.0, 8.0, JAN_6, "2025-01-06"),
        (2, 1, "Law", "f", 19, 1, 4.0, 6.0, JAN_13, "2025-01-19"),
        (2, 1, "Law", "f", 19, 1, 9.0, 6.0, FEB_3, "2025-01-19"),
        (3, 2, "Law", "m", 24, 2, 6.0, nan, FEB_3, "2025-02-03"),
        (4, None, "Art", "m", 20, 3, 8.0, 4.0, FEB_3, "soon"),
        (5, 3, "Art", None, -1, 2, nan, 5.0, None, None),
    ],
)
PROFILES = records(
    "student_id stress_level anxiety_score social_support",
    [(1, 4, 10, 2), (1, 4, 10, 2), (1, 7, 14, 3), (3, 4, 6, 3), (None, 1, None, 1)],
)
FILES = records(
    "file_id drop_id file_path modified_at content",
    [
        (1, 1, "a.csv", JAN_6, "x"),
        (2, 1, "A.csv", FEB_3, "éé"),
        (3, 1, "_b.csv", JAN_6, ""),
        (4, 2, "old/a.csv", JAN_6, "x"),
        (5, 2, "a.CSV", JAN_6, "x"),
    ],
)

EXPECTED_ROWS = {
    quality.join_fanout_audit: [(1, 2, 3, 6, 3)],
    quality.join_coverage_by_department: [
        ("Law", 4, 0, 3, 1, 0.75, 1),
        ("Art", 2, 1, 1, 0, 0.5, 0),
    ],
    quality.level_key_master_summary: [
        (2.0, 1, 0, 1, 8.0, None),
        (4.0, 1, 2, 2, 6.0, 8.0),
        (6.0, 1, 0, 1, None, None),
        (8.0, 1, 0, 1, 4.0, None),
        (9.0, 1, 0, 1, 6.0, None),
        (None, 1, 0, 1, 5.0, None),
    ],
    quality.conflicting_records: [
        (2, 2, ["received_at", "stress_level"], JAN_13, FEB_3)
    ],
    quality.dedup_rows_report: [
        (JAN_6.date(), 2, 1, 1, 1, 2),
        (JAN_13.date(), 1, 1, 0, 0, 1),
        (FEB_3.date(), 3, 3, 0, 0, 1),
        (None, 1, 1, 0, 0, 1),
    ],
    quality.profile_columns: [
        (tables.RESPONSES, "gender", 7, 1, 0, 2, None, None),
        (tables.RESPONSES, "stress_level", 7, 0, 1, 5, 2.0, 9.0),
        (tables.PROFILES, "stress_level", 5, 0, 0, 3, 1.0, 7.0),
    ],
    quality.file_manifest: [
        (1, "a.csv", 2, 2, FEB_3, 4),
        (1, "_b.csv", 1, 3, JAN_6, 0),
    ],
    dashboard.facet_cube: [
        (63, None, None, None, None, None, None, 6, 5.8, 5.8, None),
        (47, None, "Law", None, None, None, None, 4, 5.25, 20 / 3, None),
        (47, None, "Art", None, None, None, None, 2, 8.0, 4.5, None),
    ],
    dashboard.overview_charts: [
        *(
            ("stress_level", level, None, None, 1)
            for level in (2.0, 4.0, 6.0, 8.0, 9.0, None)
        ),
        *(
            ("age", None, age, None, n)
            for age, n in {19: 3, 24: 1, 20: 1, -1: 1}.items()
        ),
        *(
            ("gender", None, None, gender, n)
            for gender, n in {"f": 3, "m": 2, None: 1}.items()
        ),
    ],
    dashboard.age_bands_by_gender: [
        (15, "f", 3, 1.0, 5.0),
        (20, "m", 2, 1.0, 7.0),
        (-5, None, 1, 1.0, None),
    ],
    reports.cut_drift_between_runs: [
        (date(2025, 1, 1), 2, 2.0, 4.0, 0, 0),
        (date(2025, 2, 1), 5, 4.0, 8.0, 0, 1),
    ],
    reports.buckets_by_social_support: [
        (2, "low", 2, 2 / 3, 3.0, 7.0),
        (2, "high", 1, 1 / 3, 9.0, 6.0),
        (3, "low", 2, 0.5, 3.0, 7.0),
        (3, "high", 1, 0.25, 9.0, 6.0),
        (3, None, 1, 0.25, None, 5.0),
        (None, "moderate", 1, 1.0, 6.0, None),
    ],
    reports.own_versus_assessed_bucket: [
        ("low", "low", 2, 1),
        ("low", "high", 2, 1),
        ("high", "low", 1, 1),
        ("high", "high", 1, 1),
        (None, "low", 1, 1),
    ],
    reports.weekly_stress_trend: [
        ("Law", JAN_6.date(), 1, 2.0, 0.0, None),
        ("Law", JAN_13.date(), 2, 6.5, 0.5, 2.0),
        ("Law", FEB_3.date(), 1, 6.0, 0.0, None),
    ],
}
# For jobs with large outputs, the expected results cover only a subset of the rows.
ROW_FILTERS = {
    quality.profile_columns: "column_name IN ('gender', 'stress_level')",
    dashboard.facet_cube: "rolled_up IN (47, 63)",
}


@pytest.mark.parametrize("job", EXPECTED_ROWS, ids=lambda job: job.__name__)
def test_job_matches_hand_computed_result(spark, tmp_path, job):
    survey = {
        tables.RESPONSES: RESPONSES,
        tables.PROFILES: PROFILES,
        tables.LANDING: FILES,
    }
    result_df = job(spark, write_data_dir(tmp_path, survey))
    assert_same_rows(result_df.filter(ROW_FILTERS.get(job, "true")), EXPECTED_ROWS[job])


def test_course_ranking_requires_ten_responses_and_breaks_ties_by_name(spark, tmp_path):
    courses = {
        "few": (9, 9.0),
        "b": (10, 5.0),
        "B": (11, 5.0),
        "top": (10, 7.0),
        "low": (10, 1.0),
    }
    rows = [
        {"record_id": n, "department": "Law", "course": course, "stress_level": level}
        for course, (count, level) in courses.items()
        for n in range(count)
    ]
    data_dir = write_data_dir(tmp_path, {tables.RESPONSES: rows * 2})
    assert_same_rows(
        reports.most_stressed_courses(spark, data_dir),
        [
            ("Law", 1, "top", 10, 7.0),
            ("Law", 2, "B", 11, 5.0),
            ("Law", 3, "b", 10, 5.0),
        ],
    )
