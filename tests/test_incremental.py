"""Tests for incremental table updates: idempotency, crash recovery and out-of-order batches."""

import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from evenkeel import plans, workspace
from evenkeel.operators.enrich import enrich
from evenkeel.plans.days import load_daily_partitions
from evenkeel.plans.latest import LatestResponses
from evenkeel.plans.ledger import FileLedger
from evenkeel.plans.refresh import refresh_master
from evenkeel.sources import layered, tables
from evenkeel.sources.landing import is_top_level_csv
from evenkeel.sources.layered import LayeredTable, keep_latest_by
from evenkeel.sources.stored import BatchTable, PartitionedTable
from evenkeel.statements import load_sql
from evenkeel.workspace import create_small_dataframe
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    get_parquet_mtimes,
    get_executed_plan,
    create_dataframe,
    collect_rows,
    measure_shuffle_bytes,
    stop_at,
    write_text_heavy_survey,
)


def create_keyed_table(spark, path, rows, **options):
    df = create_small_dataframe(spark, rows, "key int, value string")
    return (
        LayeredTable(spark, str(path), df.schema, keep_latest_by(["key"]), **options),
        df,
    )


def test_small_upsert_across_many_keys_does_not_rewrite_files(spark, tmp_path):
    table, df = create_keyed_table(
        spark, tmp_path, [(key, "old") for key in [*range(2000), None]]
    )
    table.add(df)
    mtimes_before = get_parquet_mtimes(tmp_path)
    updates = [(key, "new") for key in range(0, 2000, 50)] + [(None, None)]
    table.add(create_keyed_table(spark, tmp_path, updates)[1])
    assert mtimes_before.items() < get_parquet_mtimes(tmp_path).items()
    assert_same_rows(
        table.read(), updates + [(key, "old") for key in range(2000) if key % 50]
    )


def test_compacts_small_layers_without_rewriting_large_layer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layered, "MAX_LAYERS", 3)
    table, df = create_keyed_table(
        spark, tmp_path, [(key, "old") for key in range(500)], resting=0
    )
    table.add(df)
    mtimes_before = get_parquet_mtimes(tmp_path)
    for step in range(6):
        table.add(
            create_keyed_table(spark, tmp_path, [(0, str(step)), (step + 1, "new")])[1]
        )
    expected = [(0, "5")] + [
        (key, "new" if key < 7 else "old") for key in range(1, 500)
    ]
    assert mtimes_before.items() < get_parquet_mtimes(tmp_path).items()
    assert len(list(tmp_path.glob("layer-*"))) <= 5
    assert_same_rows(table.read(), expected)
    table.compact()
    assert "Exchange" not in get_executed_plan(table.read())
    assert_same_rows(table.read(), expected)


def test_snapshot_stays_readable_after_compaction_and_updates(spark, tmp_path):
    table, df = create_keyed_table(spark, tmp_path, [(1, "first")], resting=3)
    table.add(df)
    table.add(create_keyed_table(spark, tmp_path, [(2, "second")])[1])
    snapshot_df = table.read()
    for step in range(5):
        table.compact()
        table.add(create_keyed_table(spark, tmp_path, [(1, str(step))])[1])
        if step < 2:
            assert_same_rows(snapshot_df, [(1, "first"), (2, "second")])
    assert_same_rows(table.read(), [(1, "4"), (2, "second")])
    assert len(list(tmp_path.glob("layer-*"))) <= 6


def test_crash_before_or_during_commit_leaves_table_unchanged(spark, tmp_path):
    table, df = create_keyed_table(spark, tmp_path, [(1, "old")])
    table.add(df)
    with stop_at(LayeredTable, "_commit"):
        table.add(create_keyed_table(spark, tmp_path, [(1, "lost")])[1])
    (tmp_path / "_layers-0.json").touch()
    assert collect_rows(table.read()) == [(1, "old")]
    table.add(create_keyed_table(spark, tmp_path, [(2, "new")])[1])
    assert_same_rows(table.read(), [(1, "old"), (2, "new")])


def test_crash_during_partition_overwrite_loses_no_data(spark, tmp_path, monkeypatch):
    df = create_small_dataframe(
        spark, [("old", part) for part in range(4)], "value string, part int"
    )
    table = PartitionedTable(spark, str(tmp_path / "table"), df.schema, "part")
    table.replace(df)

    def delete_partition_and_crash(self, pending_df):
        shutil.rmtree(tmp_path / "table" / f"part={pending_df.first().part}")
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(PartitionedTable, "_overwrite", delete_partition_and_crash)
        table.replace(create_small_dataframe(spark, [("new", 3)], df.schema))
    assert_same_rows(table.read(), [("old", 0), ("old", 1), ("old", 2), ("new", 3)])


def test_upsert_handles_out_of_order_and_replayed_batches(spark, awkward_dir, tmp_path):
    responses_df = tables.read_responses(spark, awkward_dir)
    batches = [
        responses_df.filter(pmod(F.hash("*"), lit(3)) == bucket) for bucket in range(3)
    ]
    target = LatestResponses(spark, str(tmp_path), responses_df.schema)
    target.merge(batches[2], 2)
    with stop_at(LayeredTable, "_commit"):
        target.merge(batches[0], 0)
    for batch_id in (1, 0, 2):
        target.merge(batches[batch_id], batch_id)
    assert_matches_sql(
        target.latest.read(), awkward_dir, load_sql(plans, "upsert_latest_responses")
    )
    assert_same_rows(
        target.rejected.read(), collect_rows(responses_df.filter("record_id IS NULL"))
    )


def test_master_refresh_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    responses_df, profiles_df = tables.read_survey_tables(spark, awkward_dir).values()
    refresh_master(
        responses_df.filter("year = 1"), profiles_df.filter("age = 19"), str(tmp_path)
    )
    with stop_at(LayeredTable, "_commit", call=2):
        refresh_master(responses_df, profiles_df, str(tmp_path))
    master_df, _ = refresh_master(responses_df, profiles_df, str(tmp_path))
    rebuilt_df = enrich(responses_df.distinct(), profiles_df.distinct())
    assert (
        master_df.exceptAll(rebuilt_df).isEmpty()
        and rebuilt_df.exceptAll(master_df).isEmpty()
    )

    mtimes_before = get_parquet_mtimes(tmp_path / "master")
    assert refresh_master(responses_df, profiles_df, str(tmp_path))[1].isEmpty()
    assert get_parquet_mtimes(tmp_path / "master") == mtimes_before


def test_first_assessment_replaces_unmatched_row(spark, tmp_path):
    responses_df = create_dataframe(
        spark, tables.RESPONSES, [{"student_id": 1}, {"student_id": 2}]
    )
    refresh_master(
        responses_df, create_dataframe(spark, tables.PROFILES, []), str(tmp_path)
    )
    assessment_df = create_dataframe(
        spark, tables.PROFILES, [{"student_id": 1, "anxiety_score": 9}]
    )
    _, changes_df = refresh_master(responses_df.limit(0), assessment_df, str(tmp_path))
    assert_same_rows(
        changes_df.select("change", "student_id", "anxiety_score"),
        [("removed", 1, None), ("added", 1, 9)],
    )


def test_refresh_shuffles_each_incoming_response_once(spark, tmp_path, strained):
    data_dir, text_bytes = write_text_heavy_survey(tmp_path)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: plans.refresh_master_changes(spark, data_dir).count()
    )
    # Each half is shuffled on ingestion, and the stored half again to find newly assessed students.
    assert shuffle_bytes < 1.2 * (0.5 + 0.5 + 0.5) * text_bytes


def test_refresh_changes_match_diff_of_full_rebuilds(spark, tmp_path, strained):
    def make_responses(record_ids):
        student_ids = [None, 0, 0, 0, 1, 0, 0, 2, 0, 3]
        rows = [{"student_id": student_ids[n % 10], "record_id": n} for n in record_ids]
        return create_dataframe(spark, tables.RESPONSES, rows * 2)

    initial_profiles_df = create_dataframe(
        spark, tables.PROFILES, [{"student_id": 1, "age": 19}]
    )
    # An assessment with only its join key set produces a row identical to the existing master row.
    new_profiles = [
        {"student_id": 2},
        *({"student_id": key, "age": 20} for key in (None, 0, 1)),
    ]
    all_profiles_df = create_dataframe(spark, tables.PROFILES, new_profiles).union(
        initial_profiles_df
    )
    refresh_master(make_responses(range(40)), initial_profiles_df, str(tmp_path))
    _, changes_df = refresh_master(
        make_responses(range(20, 60)), all_profiles_df, str(tmp_path)
    )
    old_rows = set(collect_rows(enrich(make_responses(range(40)), initial_profiles_df)))
    new_rows = set(collect_rows(enrich(make_responses(range(60)), all_profiles_df)))
    added = [("added", *r) for r in new_rows - old_rows]
    removed = [("removed", *r) for r in old_rows - new_rows]
    assert_same_rows(changes_df, added + removed)


def test_rewrites_only_daily_partitions_with_new_rows(spark, tmp_path):
    def make_batch(*records):
        return create_dataframe(
            spark,
            tables.RESPONSES,
            [{"survey_date": day, "record_id": n} for day, n in records],
        )

    path = tmp_path / "days"
    load_daily_partitions(
        make_batch(("2025-01-01", 1), ("2025-01-02", 2), ("junk", 3)),
        str(path),
        load_no=1,
    )
    mtimes_before = get_parquet_mtimes(path)
    late_df = make_batch(
        ("2025-01-01", 1), ("2025-01-02", 4), ("2025-01-03", 5), (None, 6)
    )
    actual_df = load_daily_partitions(late_df, str(path), load_no=2).read()
    mtimes_after = get_parquet_mtimes(path)

    assert [
        name.split("/")[0] for name, _ in mtimes_before.items() & mtimes_after.items()
    ] == ["survey_day=2025-01-01"]
    assert_same_rows(
        actual_df.select("record_id", "load_no"),
        [(1, 1), (2, 1), (3, 1), (4, 2), (5, 2), (6, 2)],
    )
    load_daily_partitions(late_df, str(path), load_no=3)
    assert get_parquet_mtimes(path) == mtimes_after


def test_content_is_ingested_exactly_once_across_batches_and_retries(
    spark, awkward_dir, tmp_path
):
    files_df = tables.read_landing(spark, awkward_dir).filter(is_top_level_csv())
    before_cutoff = col("modified_at") < datetime(2024, 11, 15)
    file_ledger = FileLedger(spark, str(tmp_path), files_df.schema)
    file_ledger.ingest(files_df.filter(before_cutoff), 1)
    with stop_at(BatchTable, "append", call=2):
        file_ledger.ingest(files_df.filter(~before_cutoff), 2)
    file_ledger.ingest(files_df.filter(~before_cutoff), 2)
    file_ledger.ingest(files_df.filter(before_cutoff), 1)

    assert_matches_sql(
        file_ledger.ledger.read(), awkward_dir, load_sql(plans, "ingest_new_files_once")
    )
    expected_df = files_df.select("content").filter("content != ''").distinct()
    assert_same_rows(
        file_ledger.content.read().select("content"), collect_rows(expected_df)
    )


def test_file_resubmitted_in_later_run_is_not_recorded_twice(
    spark, awkward_dir, tmp_path
):
    files_df = tables.read_landing(spark, awkward_dir).filter(is_top_level_csv())
    file_ledger = FileLedger(spark, str(tmp_path), files_df.schema)
    file_ledger.ingest(files_df.filter(col("modified_at") < datetime(2024, 11, 15)), 1)
    file_ledger.ingest(files_df, 2)
    assert_matches_sql(
        file_ledger.ledger.read(), awkward_dir, load_sql(plans, "ingest_new_files_once")
    )
    assert (
        file_ledger.content.read().count()
        == files_df.select("content").filter("content != ''").distinct().count()
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in path
        for path in workspace.materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_materialize_requires_shared_checkpoint_dir_on_cluster(
    spark, monkeypatch, master
):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "spark.evenkeel.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", master)
    with pytest.raises(RuntimeError, match="all executors"):
        workspace.materialize(spark.range(3))
