"""Survey reports: quantile cut points, trends, student histories and master table analyses."""

from evenkeel.reports.cuts import (
    bucket_by_settings,
    bucket_each_file,
    bucket_within_course,
    cut_drift_between_runs,
    quantile_cuts_approx,
    quantile_cuts_exact,
    rolling_cuts_approx,
)
from evenkeel.reports.master import (
    buckets_by_social_support,
    master_with_latest_assessment,
    measure_correlations,
    own_versus_assessed_bucket,
)
from evenkeel.reports.students import bucket_transitions, sustained_high_stress
from evenkeel.reports.trends import most_stressed_courses, weekly_stress_trend

__all__ = [
    "bucket_by_settings",
    "bucket_each_file",
    "bucket_transitions",
    "bucket_within_course",
    "buckets_by_social_support",
    "cut_drift_between_runs",
    "master_with_latest_assessment",
    "measure_correlations",
    "most_stressed_courses",
    "own_versus_assessed_bucket",
    "quantile_cuts_approx",
    "quantile_cuts_exact",
    "rolling_cuts_approx",
    "sustained_high_stress",
    "weekly_stress_trend",
]
