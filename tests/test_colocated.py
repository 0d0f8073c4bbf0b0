"""Tests for the master bucketed by join key: shuffle-free joins, bucket pruning, crash safety."""

from collections import Counter

import pytest

from evenkeel.plans.colocated import BucketedMaster
from evenkeel.workspace import create_small_dataframe
from tests.support import assert_same_rows, get_parquet_mtimes, get_executed_plan

# Skewed input: a third of the responses share one terminal's ID, and a sixth have a null ID.
RESPONSES = [
    (0 if n % 3 == 0 else None if n % 6 == 1 else n % 200, n) for n in range(1200)
]
ASSESSMENTS = [(n, n) for n in range(0, 300, 2)] + [
    (0, -1),
    (0, -1),
    (None, 5),
    (None, 6),
]


def tables(spark, responses, assessments):
    schema = "student_id bigint, age int"
    return create_small_dataframe(spark, responses, schema), create_small_dataframe(
        spark, assessments, schema
    )


def reference_master_join(responses, assessments) -> list[tuple]:
    def find_matching_ages(key):
        return [
            age
            for right_key, age in set(assessments)
            if key is not None and right_key == key
        ]

    return [
        (*row, age)
        for row in set(responses)
        for age in find_matching_ages(row[0]) or [None]
    ]


def test_join_avoids_shuffle_and_bucket_skew(spark, strained, tmp_path):
    store = BucketedMaster(spark, str(tmp_path / "it's here"), buckets=8)
    store.deliver(*tables(spark, RESPONSES * 2, ASSESSMENTS))
    plan = get_executed_plan(store.joined())
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert_same_rows(store.master(), reference_master_join(RESPONSES, ASSESSMENTS))
    for df, rows in zip(store.tables(), (RESPONSES, ASSESSMENTS)):
        assert_same_rows(df, set(rows))
    partition_sizes = Counter(
        store.joined().selectExpr("spark_partition_id()").collect()
    )
    assert max(partition_sizes.values()) < 2 * len(RESPONSES) / 3


def test_incremental_load_reads_and_rewrites_only_affected_buckets(spark, tmp_path):
    store = BucketedMaster(spark, str(tmp_path), buckets=8)
    assert store.deliver(*tables(spark, RESPONSES, ASSESSMENTS)) == list(range(8))
    snapshot_df = store.master()
    mtimes_before = get_parquet_mtimes(tmp_path)
    (bucket,) = spark.sql("SELECT pmod(hash(5L, 0), 8)").first()
    unaffected_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("*/_batch=1/*/*.parquet")
        if path.parent.name != f"_bucket={bucket}"
    }
    # Corrupt the unaffected buckets so that any attempt to read them fails.
    for path in unaffected_files:
        path.write_bytes(b"not parquet")

    # Simulate a new session, which starts with an empty catalog.
    for table in spark.catalog.listTables(pattern="evenkeel_*"):
        spark.sql(f"DROP TABLE {table.name}")
    responses = [(5, -7), (5, 5)]
    assessments = [(5, 99)]
    reopened_store = BucketedMaster(spark, str(tmp_path))
    assert reopened_store.deliver(*tables(spark, responses, assessments)) == [bucket]
    assert_same_rows(
        reopened_store.master(),
        reference_master_join(RESPONSES + responses, ASSESSMENTS + assessments),
    )
    assert_same_rows(snapshot_df, reference_master_join(RESPONSES, ASSESSMENTS))
    assert (
        len(get_parquet_mtimes(tmp_path).keys() - mtimes_before.keys())
        == 3
        < len(unaffected_files)
    )
    assert reopened_store.deliver(*tables(spark, responses, assessments)) == []


def test_bucketing_requires_shared_join_key(spark, tmp_path):
    with pytest.raises(ValueError, match="candidate key"):
        BucketedMaster(spark, str(tmp_path)).deliver(
            spark.range(1), spark.range(1).toDF("x")
        )
