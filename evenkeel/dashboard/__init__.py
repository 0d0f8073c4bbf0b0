"""Dashboard queries for filters, metric cards, charts and previews."""

from evenkeel.dashboard.charts import (
    age_bands_by_gender,
    bucket_distribution,
    distinct_students_approx,
    facet_cube,
    measure_histograms,
    overview_charts,
    summary_metric_cards,
)
from evenkeel.dashboard.page import (
    dashboard_page,
    facet_filter_rows,
    facet_options_cascade,
    harmonized_dashboard_page,
    preview_rows,
)
from evenkeel.dashboard.peers import student_peer_metrics
from evenkeel.dashboard.sample import preview_sample_by_department

__all__ = [
    "age_bands_by_gender",
    "bucket_distribution",
    "dashboard_page",
    "distinct_students_approx",
    "facet_cube",
    "facet_filter_rows",
    "facet_options_cascade",
    "harmonized_dashboard_page",
    "measure_histograms",
    "overview_charts",
    "preview_rows",
    "preview_sample_by_department",
    "student_peer_metrics",
    "summary_metric_cards",
]
