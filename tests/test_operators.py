"""Tests for the generic operators against simple reference implementations."""

import math
import random
import subprocess
import sys
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit, spark_partition_id, when

from evenkeel.config import HOT_KEY_SETTING
from evenkeel.operators import components
from evenkeel.operators.buckets import (
    CutPoints,
    add_buckets,
    compute_cut_points,
    compute_group_cuts,
)
from evenkeel.operators.casting import (
    auto_cast,
    cast_preserving_invalid,
    normalize_column_names,
)
from evenkeel.operators.components import connected_components
from evenkeel.operators.dedup import select_distinct_rows, anti_join_by_fingerprint
from evenkeel.operators.enrich import DuplicateKeyError, enrich
from evenkeel.operators.facets import filter_by_facets, facet_options
from evenkeel.operators.forest import block_roots
from evenkeel.operators.histograms import compute_histograms
from evenkeel.operators.sequences import SkewAwareWindow
from evenkeel.operators.skew import salted_join, find_hot_keys
from evenkeel.operators.views import match_rows_to_views
from evenkeel.workspace import materialize, release_materialized, create_small_dataframe
from tests.support import assert_same_rows, collect_rows, settings


def create_single_column_df(spark, values, data_type="double", name="stress_level"):
    return create_small_dataframe(
        spark, [(value,) for value in values], f"{name} {data_type}"
    )


def test_select_distinct_rows_matches_spark_distinct(spark):
    rows = [
        (1, None, 1, "a", None, None),
        (1, 1, None, "a", None, None),
        (1, 1, None, None, "a", None),
        (1, 1, None, "", "a", None),
        (1, 1, None, "a", "", None),
        (1, 1, None, "a", "", [None, 1]),
        (1, 1, None, "a", "", [1, None]),
    ]
    df = create_small_dataframe(
        spark, rows * 2, "`kept.id` int, a int, b int, c string, d string, e array<int>"
    )
    assert select_distinct_rows(df, "kept.id").count() == len(rows)
    assert (
        select_distinct_rows(
            create_single_column_df(spark, [math.nan, -math.nan, 0.0, -0.0, None, None])
        ).count()
        == 3
    )


def test_anti_join_by_fingerprint_is_null_safe(spark):
    left_df = create_single_column_df(spark, [1.0, 2.0, None])
    right_df = create_single_column_df(spark, [None, 1.0, 3.0])
    assert collect_rows(anti_join_by_fingerprint(left_df, right_df)) == [(2.0,)]


@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_left_join_with_hot_keys_on_either_side(
    spark, strained, nulls_match
):
    key_counts = {
        1: (40, 1),
        2: (2, 30),
        3: (25, 25),
        4: (30, 0),
        5: (0, 30),
        6: (1, 2),
        None: (20, 9),
    }
    left_rows = [
        (key, n) for key, (size, _) in key_counts.items() for n in range(size)
    ] + [(1, 0)]
    right_rows = [
        (key, n) for key, (_, size) in key_counts.items() for n in range(size)
    ]
    matches_by_key = defaultdict(list)
    for key, n in right_rows:
        if key is not None or nulls_match:
            matches_by_key[key].append(n)
    joined_df = salted_join(
        create_small_dataframe(spark, left_rows, "key int, a int"),
        create_small_dataframe(spark, right_rows, "key int, b int"),
        ["key"],
        nulls_match=nulls_match,
    )
    assert_same_rows(
        joined_df,
        [(key, a, b) for key, a in left_rows for b in matches_by_key.get(key, [None])],
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, strained):
    left_df = spark.range(9000).select(
        when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key"), "id"
    )
    right_df = spark.range(9000).select(col("id").alias("key"), lit("partner"))
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        partition_counts_df = (
            salted_join(left_df, right_df, ["key"])
            .groupBy(spark_partition_id())
            .count()
        )
        assert max(count for _, count in partition_counts_df.collect()) < 1000


def test_skew_aware_window_computes_running_sum_and_lag_across_partitions(
    spark, strained
):
    rng = random.Random(4)
    groups = {
        key: [rng.randrange(9) for _ in range(size)]
        for key, size in [(1, 60), (None, 30), (2, 3), (3, 1)]
    }
    rows = [
        (key, step, value)
        for key, values in groups.items()
        for step, value in enumerate(values)
    ]
    df = create_small_dataframe(spark, rows, "key int, step int, value int")
    window = SkewAwareWindow(df, ["key"], ["step"])
    expected_sums = [
        (total, sum(values))
        for values in groups.values()
        for total in accumulate(values)
    ]
    expected_lags = [
        (value,) for values in groups.values() for value in [None, *values[:-1]]
    ]
    assert_same_rows(
        window.running_sum(col("value"), "so_far", "total"),
        map(tuple.__add__, rows, expected_sums),
    )
    assert_same_rows(
        window.previous("value", "before"), map(tuple.__add__, rows, expected_lags)
    )


def test_skew_aware_window_splits_hot_group_with_clustered_values(spark, strained):
    step = when(col("id") == 0, -1e18).otherwise(1 + col("id") / 1e12).alias("step")
    window = SkewAwareWindow(
        spark.range(9000).select(lit(1).alias("key"), step), ["key"], ["step"]
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"},
    ):
        partition_counts_df = (
            window.previous("step", "before")
            .dropna()
            .groupBy(spark_partition_id())
            .count()
        )
        assert max(count for _, count in partition_counts_df.collect()) < 4500


SERIES = {
    "one value": [5.0] * 3,
    "exact ranks": [float(n) for n in range(1, 101)],
    "neighbouring doubles": [1.0 + n * 2**-52 for n in range(500)],
    "tiny and huge": [0.0, 5e-324, -5e-324, 1e-300, 2e-300, 3e-300, 1.7e308, -1.7e308],
    "clustered with outliers": [1e9 + math.sin(n) / 1000 for n in range(3000)]
    + [-1e15, 1e15],
}


def reference_percentiles(values, percentiles=(33, 66)):
    sorted_values = sorted(values)
    return [
        next(
            v
            for rank, v in enumerate(sorted_values, 1)
            if rank * 100 >= p * len(sorted_values)
        )
        for p in percentiles
    ]


@pytest.mark.parametrize("name", SERIES)
def test_cut_points_are_exact(spark, name):
    df = create_single_column_df(
        spark, [*SERIES[name], None, math.nan, math.inf]
    ).repartition(3)
    assert list(compute_cut_points(df)) == reference_percentiles(SERIES[name])
    quartiles = compute_cut_points(df, shares=[Fraction(1, 4), Fraction(3, 4)])
    assert list(quartiles) == reference_percentiles(SERIES[name], (25, 75))


def test_group_cuts_are_exact(spark, strained):
    counts = [
        (name, value, n)
        for name, values in SERIES.items()
        for value, n in Counter(values).items()
    ]
    cuts_df = compute_group_cuts(
        create_small_dataframe(spark, counts, "name string, value double, n int"),
        ["name"],
        "value",
        "n",
    )
    expected = []
    for name, values in SERIES.items():
        low, high = reference_percentiles(values)
        bucket_counts = Counter((value > low) + (value > high) for value in values)
        expected.append(
            (
                name,
                len(values),
                low,
                high,
                bucket_counts[0],
                bucket_counts[1],
                bucket_counts[2],
            )
        )
    assert sorted(collect_rows(cuts_df)) == sorted(expected)


def test_add_buckets_requires_numeric_column_and_finite_values(spark):
    bucketed_df = add_buckets(
        create_single_column_df(spark, [5.0, 5.0, 5.0, None, math.nan])
    )
    assert_same_rows(
        bucketed_df.select("stress_bucket"), [("low",)] * 3 + [(None,)] * 2
    )
    decimal_df = add_buckets(
        create_single_column_df(spark, [Decimal(n) for n in (1, 2, 3)], "decimal(3, 0)")
    )
    assert_same_rows(
        decimal_df.select("stress_bucket"), [("low",), ("moderate",), ("high",)]
    )
    assert add_buckets(create_single_column_df(spark, ["5"], "string")).columns == [
        "stress_level"
    ]
    assert add_buckets(create_single_column_df(spark, [5.0], name="other")).columns == [
        "other"
    ]
    assert compute_cut_points(create_single_column_df(spark, [None])) == CutPoints(
        None, None
    )


def test_auto_cast_applies_only_lossless_casts(spark):
    schema = """
        score string, mixed string, start_date string, end_time string,
        note string, blank string, id string
    """
    rows = [
        ("007", "007", "2024-03-05", "2024-03-05", "2024-03-05", None, "1"),
        (
            None,
            "abc",
            "2024-03-06 00:00:00",
            "2024-03-05T10:00:00",
            "2024-03-06",
            None,
            "2",
        ),
    ]
    df = create_small_dataframe(spark, rows, schema)
    assert collect_rows(auto_cast(df, exclude=["id"])) == [
        (7.0, "007", date(2024, 3, 5), datetime(2024, 3, 5), "2024-03-05", None, "1"),
        (
            None,
            "abc",
            date(2024, 3, 6),
            datetime(2024, 3, 5, 10),
            "2024-03-06",
            None,
            "2",
        ),
    ]
    assert collect_rows(auto_cast(df, mixed="canonical").select("mixed")) == [
        ("7",),
        ("abc",),
    ]


def test_generated_column_names_avoid_collisions(spark):
    df = normalize_column_names(
        create_small_dataframe(
            spark, [("x", "y", "z")], "GPA string, `gpa text` string, `gpa-text` string"
        )
    )
    cast_df = cast_preserving_invalid(df)
    assert dict(zip(cast_df.columns, cast_df.first())) == {
        "gpa": None,
        "gpa_text": "y",
        "gpa_text_2": "z",
        "gpa_text_3": "x",
    }


def test_enrich_uses_preferred_join_key_and_renames_conflicting_columns(spark):
    left_df = create_small_dataframe(
        spark, [(9, 1), (9, 1), (9, None)], "uid int, id int"
    )
    right_df = create_small_dataframe(
        spark, [(1, 7), (1, 8), (None, 9)], "id int, uid int"
    )
    joined_df = enrich(left_df, right_df)
    assert joined_df.columns == ["uid", "id", "uid_right"]
    assert_same_rows(joined_df, [(9, 1, 7), (9, 1, 8)] * 2 + [(9, None, None)])
    with pytest.raises(DuplicateKeyError):
        enrich(left_df, right_df, validate=True)
    assert enrich(left_df, right_df.toDF("a", "b")) is left_df


def test_enrich_joins_on_keys_of_different_types(spark):
    ratings_df = create_small_dataframe(
        spark, [(4, "four")], "stress_level int, word string"
    )
    levels_df = create_single_column_df(spark, [4.0, 4.5, math.nan])
    assert_same_rows(
        enrich(levels_df, ratings_df), [(4.0, "four"), (4.5, None), (math.nan, None)]
    )
    assert_same_rows(
        enrich(create_single_column_df(spark, ["04", "n/a"], "string"), ratings_df),
        [("04", "four"), ("n/a", None)],
    )
    assert_same_rows(
        enrich(levels_df, levels_df.withColumn("hit", lit(1))),
        [(4.0, 1), (4.5, 1), (math.nan, None)],
    )


def test_facet_filter_casts_values_to_column_type(spark):
    df = create_small_dataframe(
        spark, [("1", 1), ("x", 2), (None, None)], "class string, year int"
    )
    assert collect_rows(filter_by_facets(df, {"class": [1]})) == [("1", 1)]
    assert collect_rows(
        filter_by_facets(df, {"year": ["2", "two"], "class": [], "absent": ["x"]})
    ) == [("x", 2)]
    assert filter_by_facets(df, {"year": None}).count() == 3


def test_view_matching_supports_any_number_of_views(spark):
    df = create_single_column_df(spark, [10, 2, 2, 119, None], "int", "year")
    views = {year: {"year": [year]} for year in range(120)}
    assert_same_rows(
        match_rows_to_views(df, views), [(2, 2), (2, 2), (10, 10), (119, 119)]
    )
    assert match_rows_to_views(df, {}).isEmpty()
    options_df = facet_options(df, {0: {}}).select("option", "position")
    assert_same_rows(options_df, [("2", 1), ("10", 2), ("119", 3)])


def test_histograms_include_empty_bins_and_max_value(spark):
    rows = [
        ("wide", 0.0),
        ("wide", 1.0),
        ("wide", 10.0),
        ("flat", 7.0),
        ("flat", 7.0),
        ("none", math.nan),
    ]
    histograms_df = compute_histograms(
        create_small_dataframe(spark, rows, "name string, value double"),
        "name",
        "value",
        bins=5,
    )
    assert_same_rows(
        histograms_df,
        [("wide", 0.0, 10.0, [2, 0, 0, 0, 1]), ("flat", 7.0, 7.0, [2, 0, 0, 0, 0])],
    )


def test_find_hot_keys_returns_only_keys_exceeding_partition_size(spark):
    df = spark.range(100_000)
    with settings(spark, {HOT_KEY_SETTING: "10"}):
        assert find_hot_keys(df.select((col("id") % 50).alias("key")), ["key"]) is None
        skewed_df = df.select(when(col("id") % 3 > 0, col("id") % 50).alias("key"))
        assert collect_rows(find_hot_keys(skewed_df, ["key"])) == [(None, 11)]


def test_release_materialized_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "kept"))
    external_df = spark.read.parquet(str(tmp_path / "kept"))
    scratch_df = materialize(spark.range(3))
    scratch_files = [Path(urlparse(uri).path) for uri in scratch_df.inputFiles()]
    release_materialized(external_df, scratch_df)
    assert external_df.count() == 3
    assert scratch_files and not any(file.exists() for file in scratch_files)


def test_connected_components_of_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(299)]
        + [(1000, 1001 + n) for n in range(50)]
        + [(-1, -2), (-2, -1), (5, 5)]
    )
    labels = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    ).collect()
    nodes_by_component = defaultdict(list)
    for node, component in labels:
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-2, -1],
        list(range(300)),
        list(range(1000, 1051)),
    ]


def test_connected_components_of_random_graph_with_small_blocks(spark, monkeypatch):
    rng = random.Random(0)
    nodes = [-(2**63), 2**63 - 1, *(rng.getrandbits(64) - 2**63 for _ in range(300))]
    edges = [tuple(rng.sample(nodes, 2)) for _ in range(170)] + [
        (None, 1),
        tuple(nodes[:2]),
    ]
    expected_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a is not None:
            merged = expected_by_node[a] | expected_by_node[b]
            expected_by_node.update(dict.fromkeys(merged, merged))

    monkeypatch.setattr(components, "EDGES_PER_BLOCK", 10)
    labels = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    ).collect()
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == {
        g for g in expected_by_node.values() if len(g) > 1
    }
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_block_roots_unpickles_without_package_installed():
    unpickle_script = "import pickle, sys; sys.modules['evenkeel'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(block_roots),
        check=True,
    )
