"""Check that streaming jobs match batch results regardless of micro-batching and restarts.

Each stream reads the edge-case rows from four files, one per micro-batch. It processes the first
two, fails in the third after writing its output but before committing the checkpoint, and is then
restarted and run to completion.
"""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from evenkeel import streaming
from evenkeel.config import INGESTED_AT_COLUMN
from evenkeel.sources import tables
from evenkeel.statements import load_sql
from evenkeel.streaming import metrics, responses, runner, status
from tests.support import (
    SCHEMAS,
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
)


@pytest.fixture
def run_in_stages(spark, awkward_dir, tmp_path, monkeypatch):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()

    def run_with_injected_failure(stream_df, output_dir, on_batch, *args, **options):
        def process_batch_then_fail(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            if batch_id == 2:
                raise Stopped

        runner.follow(stream_df, output_dir, process_batch_then_fail, *args, **options)

    def run(module, job, table_name=tables.RESPONSES):
        source_table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")

        def write_input_files(*parts):
            for part in parts:
                path = input_dir / f"part-{part}.parquet"
                pq.write_table(
                    source_table.take(list(range(part, len(source_table), 4))), path
                )
                # Give later files older modification times, as can happen with copied files.
                os.utime(path, (1.7e9 - part * 3e7,) * 2)

        def run_job():
            return job(
                runner.read_parquet_stream(
                    spark, str(input_dir), SCHEMAS[table_name], 1
                ),
                str(tmp_path / "out"),
            )

        write_input_files(0, 1)
        run_job()
        write_input_files(2, 3)
        with (
            monkeypatch.context() as patch,
            pytest.raises(StreamingQueryException, match="Stopped"),
        ):
            patch.setattr(module, "follow", run_with_injected_failure)
            run_job()
        return run_job()

    return run


def test_curated_responses(run_in_stages, awkward_dir):
    curated_df = run_in_stages(responses, responses.curate_stream)
    assert_matches_sql(
        curated_df.drop(INGESTED_AT_COLUMN),
        awkward_dir,
        load_sql(streaming, "stream_curate_responses"),
    )
    assert curated_df.select(INGESTED_AT_COLUMN).dropna().distinct().count() == 4


def test_extend_master_reuses_initial_cut_points_and_assessments_on_restart(
    spark, run_in_stages, awkward_dir, strained
):
    history_df = tables.read_responses(spark, awkward_dir).filter(
        "received_at < TIMESTAMP_NTZ '2025-01-01'"
    )
    profiles_df = tables.read_profiles(spark, awkward_dir)
    inputs_per_run = iter(
        [
            (history_df, profiles_df),
            *[(history_df.filter("stress_level > 7"), profiles_df.limit(1))] * 2,
        ]
    )
    master_df = run_in_stages(
        responses,
        lambda stream_df, output_dir: responses.extend_master(
            stream_df, *next(inputs_per_run), output_dir
        ),
    )
    columns, expected = run_sql(awkward_dir, load_sql(streaming, "stream_master_rows"))
    assert_same_rows(master_df.select(columns), expected)


def test_live_metrics(run_in_stages, awkward_dir):
    metrics_df = run_in_stages(metrics, metrics.live_metrics)
    assert_matches_sql(
        metrics_df, awkward_dir, load_sql(streaming, "stream_live_metrics")
    )


def test_daily_stress_and_undated_side_output(
    spark, run_in_stages, awkward_dir, tmp_path
):
    daily_df = run_in_stages(metrics, metrics.daily_stress)
    assert_matches_sql(
        daily_df, awkward_dir, load_sql(streaming, "stream_daily_stress")
    )
    undated_count = spark.read.parquet(str(tmp_path / "out" / "undated")).count()
    distinct_count = tables.read_responses(spark, awkward_dir).distinct().count()
    assert (
        undated_count + sum(row.n_rows for row in daily_df.collect()) == distinct_count
    )


def test_student_status(run_in_stages, awkward_dir):
    status_df = run_in_stages(status, status.student_status)
    assert_matches_sql(
        status_df, awkward_dir, load_sql(streaming, "stream_student_status")
    )


def test_drop_readiness(spark, run_in_stages, awkward_dir, tmp_path):
    readiness_df = run_in_stages(status, status.drop_readiness, tables.LANDING)
    assert_matches_sql(
        readiness_df, awkward_dir, load_sql(streaming, "stream_drop_readiness")
    )
    assert "RocksDB" in (tmp_path / "out" / "progress" / "offsets" / "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
