"""Batch jobs that write tables: extract, transform, load, export and incremental updates."""

from evenkeel.plans.colocated import bucketed_master
from evenkeel.plans.combine import csv_read_responses
from evenkeel.plans.days import replace_late_days
from evenkeel.plans.drops import run_drops_to_master
from evenkeel.plans.export import export_master_csv
from evenkeel.plans.forms import curate_confirmed_forms
from evenkeel.plans.latest import upsert_latest_responses
from evenkeel.plans.ledger import ingest_new_files_once
from evenkeel.plans.refresh import refresh_master_changes

__all__ = [
    "bucketed_master",
    "csv_read_responses",
    "curate_confirmed_forms",
    "export_master_csv",
    "ingest_new_files_once",
    "refresh_master_changes",
    "replace_late_days",
    "run_drops_to_master",
    "upsert_latest_responses",
]
