"""Tests for the saved views table, comparing the inverted index with brute-force matching."""

import random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import array, col, lit

from evenkeel.dashboard.page import Dashboard
from evenkeel.operators.facets import facet_options
from evenkeel.operators.views import ViewIndex, match_rows_to_views
from evenkeel.workspace import materialize, create_small_dataframe
from tests.support import assert_same_rows

FILTER_VALUES = {
    "gender": ["f", "m", "F", "", None],
    "department": ["Law", "Art", "0/1/x", None],
    "year": [1, 2, 10, None],
}
UNKNOWN_FILTER_VALUES = {"gender": "x", "department": "none", "year": 99}


@pytest.fixture(scope="module")
def case(spark):
    """Return random rows and views as both Python lists and materialized DataFrames."""
    rng = random.Random(3)
    rows = [
        (*map(rng.choice, FILTER_VALUES.values()), record_id)
        for record_id in range(300)
    ]

    def sample_filter_values(facet: str) -> list | None:
        options = [*FILTER_VALUES[facet], UNKNOWN_FILTER_VALUES[facet]]
        return rng.choice(
            [None, [], rng.choices(options, k=1), rng.choices(options, k=3)]
        )

    views = [
        (view_id, *map(sample_filter_values, FILTER_VALUES)) for view_id in range(120)
    ]
    filter_schema = "gender array<string>, department array<string>, year array<int>"
    df = create_small_dataframe(
        spark, rows, "gender string, department string, year int, record_id int"
    )
    views_df = create_small_dataframe(spark, views, f"view_id bigint, {filter_schema}")
    return rows, views, materialize(df), materialize(views_df)


def matches_filters(filters, row) -> bool:
    pairs = zip(filters, row)
    return all(
        not selected or (value is not None and value in selected)
        for selected, value in pairs
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("strained")


def test_view_index_matches_brute_force_filtering(case, either_join):
    rows, views, df, views_df = case
    expected = [
        (*row, view_id)
        for row in rows
        for view_id, *filters in views
        if matches_filters(filters, row)
    ]
    assert_same_rows(match_rows_to_views(df, views_df), expected)


def test_cascading_facet_options_match_per_view_filtering(case, either_join):
    rows, views, df, views_df = case
    expected = []
    for view_id, *filters in views:
        for depth, facet in enumerate(FILTER_VALUES):
            options = sorted(
                {row[depth] for row in rows if matches_filters(filters[:depth], row)}
                - {None, ""}
            )
            expected += [
                (view_id, facet, str(value), position)
                for position, value in enumerate(options, 1)
            ]
    assert_same_rows(facet_options(df, views_df), expected)


def test_dashboard_previews_each_view_without_collecting_views_to_driver(
    case, tmp_path
):
    rows, views, df, views_df = case
    original_collect = type(df).collect
    collected_columns = []

    def collect_spy(self):
        collected_columns.extend(self.columns)
        return original_collect(self)

    with patch.object(type(df), "collect", collect_spy):
        dashboard = Dashboard(df, views_df)
        metrics_df = dashboard.publish(str(tmp_path))["metrics"]
        preview_df = dashboard.preview(limit=3)
    assert "view_id" not in collected_columns

    record_ids_by_view = {
        view_id: [row[-1] for row in rows if matches_filters(filters, row)]
        for view_id, *filters in views
    }
    assert_same_rows(
        metrics_df,
        [
            (view_id, len(record_ids))
            for view_id, record_ids in record_ids_by_view.items()
        ],
    )
    assert_same_rows(
        preview_df.select("view_id", "position", "record_id"),
        [
            (view_id, *entry)
            for view_id, record_ids in record_ids_by_view.items()
            for entry in enumerate(record_ids[:3], 1)
        ],
    )


def test_view_index_prunes_candidates_by_most_selective_value(spark):
    ids_df = spark.range(20_000)
    df = materialize(ids_df.selectExpr("'f' AS gender", "id AS course"))
    views_df = ids_df.select(
        col("id").alias("view_id"),
        lit(["f"]).alias("gender"),
        array("id").alias("course"),
    )
    assert ViewIndex(views_df, df).candidates(df).count() == 20_000


def test_view_matching_replaces_existing_view_id_column(spark):
    df = create_small_dataframe(spark, [(7, "f")], "view_id int, gender string")
    assert_same_rows(match_rows_to_views(df, {1: {"gender": ["f"]}}), [("f", 1)])
