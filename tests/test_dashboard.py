"""Tests for dashboard components and their handling of missing columns."""

from collections import Counter

from pyspark.sql.functions import lit

from evenkeel import dashboard
from evenkeel.dashboard.charts import metric_cards
from evenkeel.dashboard.page import Dashboard, master_dashboard, saved_views
from evenkeel.operators.buckets import add_buckets
from evenkeel.operators.enrich import enrich
from evenkeel.sources import tables
from evenkeel.statements import load_sql
from evenkeel.workspace import materialize, create_small_dataframe
from tests.support import assert_matches_sql, assert_same_rows, collect_rows


def test_weighted_dashboard_matches_full_master_dashboard(spark, awkward_dir, tmp_path):
    responses, profiles = tables.read_survey_tables(spark, awkward_dir).values()
    views = saved_views(tables.read_views(spark, awkward_dir))
    page = master_dashboard(responses, profiles, views).publish(str(tmp_path))
    full_dashboard = Dashboard(
        materialize(enrich(add_buckets(responses.distinct()), profiles.distinct())),
        views,
    )

    assert_same_rows(page["metrics"], collect_rows(full_dashboard.metrics()))
    assert_matches_sql(
        page["options"], awkward_dir, load_sql(dashboard, "facet_options_cascade")
    )
    columns = [
        "view_id",
        "position",
        "record_id",
        "received_at",
        "student_id",
        "stress_level",
    ]
    assert_same_rows(
        page["preview"].select(columns),
        collect_rows(full_dashboard.preview().select(columns)),
    )
    assert (
        max(Counter(row.view_id for row in page["preview"].collect()).values()) == 200
    )


def test_missing_columns_disable_dependent_components(spark, tmp_path):
    df = create_small_dataframe(
        spark,
        [("f", "7"), ("f", "junk"), ("m", "9")],
        "gender string, sleep_duration string",
    )
    page = Dashboard(df, {1: {"gender": ["f"], "year": [1]}}).publish(
        str(tmp_path / "some")
    )
    assert [row.asDict() for row in page["metrics"].collect()] == [
        {"view_id": 1, "n_rows": 2, "avg_sleep": 7.0}
    ]
    assert_same_rows(page["options"], [(1, "gender", "f", 1), (1, "gender", "m", 2)])
    assert_same_rows(page["preview"], [(1, 1, "f", 7.0), (1, 2, "f", None)])

    minimal_page = Dashboard(
        create_small_dataframe(spark, [(5,)], "`v1.2` int"), {1: {}}
    ).publish(str(tmp_path / "none"))
    assert [collect_rows(component_df) for component_df in minimal_page.values()] == [
        [(1, 1)],
        [],
        [(1, 1, 5)],
    ]


def test_metric_cards_use_thousands_separators_and_round_half_to_even(spark):
    df = spark.range(14_000).select(
        "id",
        *[
            lit(v).alias(n)
            for n, v in [("a", 0.125), ("b", 1234.375), ("c", float("nan"))]
        ],
    )
    cards_df = metric_cards(df).select("measure", "rows_text", "mean_text")
    assert_same_rows(
        cards_df,
        [("a", "14,000", "0.12"), ("b", "14,000", "1234.38"), ("c", "14,000", None)],
    )


def test_bucket_distribution_is_sorted_by_label(spark, sample_dir):
    assert [
        row[0] for row in dashboard.bucket_distribution(spark, sample_dir).collect()
    ] == ["high", "low", "moderate"]
