"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from evenkeel import dashboard, plans, quality, reports
from tests.support import get_executed_plan


def test_facet_filter_is_pushed_down_to_parquet_scan(spark, sample_dir):
    plan = get_executed_plan(dashboard.facet_filter_rows(spark, sample_dir))
    assert "PushedFilters: [In(gender" in plan
    assert "Exchange" not in plan


def test_reports_deduplicate_without_shuffling_free_text(spark, sample_dir):
    shuffles = re.findall(
        r"Exchange .*",
        get_executed_plan(dashboard.age_bands_by_gender(spark, sample_dir)),
    )
    assert shuffles and not any("remarks" in shuffle for shuffle in shuffles)


@pytest.mark.parametrize(
    "job",
    [
        dashboard.preview_rows,
        dashboard.preview_sample_by_department,
        reports.most_stressed_courses,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(job(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        dashboard.overview_charts,
        dashboard.summary_metric_cards,
        quality.heavy_join_keys,
        reports.quantile_cuts_approx,
    ],
)
def test_multiple_metrics_use_single_scan(spark, sample_dir, job):
    assert get_executed_plan(job(spark, sample_dir)).count("FileScan") == 1


def test_sample_and_group_counts_reuse_exchange(spark, sample_dir):
    assert "ReusedExchange" in get_executed_plan(
        dashboard.preview_sample_by_department(spark, sample_dir)
    )
