"""Data quality checks for landing files and raw tables, to run before downstream processing."""

from evenkeel.quality.cells import (
    auto_cast_columns,
    cast_numeric_cells,
    cast_temporal_cells,
    harmonize_facet_spellings,
)
from evenkeel.quality.files import csv_infer_schema, csv_quarantine_lines, file_manifest
from evenkeel.quality.headers import (
    discover_join_keys,
    header_drift_report,
    normalize_headers,
    normalize_upload_headers,
)
from evenkeel.quality.keys import (
    heavy_join_keys,
    join_coverage_by_department,
    join_fanout_audit,
    level_key_master_summary,
    link_respondent_ids,
)
from evenkeel.quality.questions import map_question_headers
from evenkeel.quality.rows import (
    conflicting_records,
    dedup_rows_report,
    profile_columns,
    quarantine_invalid_responses,
    row_counts,
)
from evenkeel.quality.serving import postgres_load_dry_run

__all__ = [
    "auto_cast_columns",
    "cast_numeric_cells",
    "cast_temporal_cells",
    "conflicting_records",
    "csv_infer_schema",
    "csv_quarantine_lines",
    "dedup_rows_report",
    "discover_join_keys",
    "file_manifest",
    "harmonize_facet_spellings",
    "header_drift_report",
    "heavy_join_keys",
    "join_coverage_by_department",
    "join_fanout_audit",
    "level_key_master_summary",
    "link_respondent_ids",
    "map_question_headers",
    "normalize_headers",
    "normalize_upload_headers",
    "postgres_load_dry_run",
    "profile_columns",
    "quarantine_invalid_responses",
    "row_counts",
]
