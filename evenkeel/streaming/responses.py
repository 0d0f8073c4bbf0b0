"""Streaming transform that appends incoming responses to the curated and master tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from evenkeel import filesystem
from evenkeel.config import (
    BUCKET_COLUMN,
    CURATED_STUDENT,
    LEVEL_COLUMN,
    MASTER_TABLE,
    INGESTED_AT_COLUMN,
)
from evenkeel.functions.columns import start_of_day
from evenkeel.operators.buckets import CutPoints, compute_cut_points
from evenkeel.operators.dedup import select_distinct_rows
from evenkeel.operators.enrich import enrich
from evenkeel.plans.transform import typed
from evenkeel.sources.stored import BatchTable
from evenkeel.sources.tables import read_profiles, read_responses
from evenkeel.streaming.runner import read_responses_stream, follow
from evenkeel.streaming.seen import DeduplicatingSink
from evenkeel.workspace import new_output_path, create_small_dataframe, store

HISTORY_END = date(2025, 1, 1)


def curate_stream(
    responses: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Cast and deduplicate incoming responses, append them, and return the curated table."""
    typed_df = typed(responses)
    sink = DeduplicatingSink(
        typed_df,
        f"{folder}/{CURATED_STUDENT}",
        *typed_df.columns,
        stamp=INGESTED_AT_COLUMN,
    )
    follow(typed_df, folder, sink.add, every)
    return sink.read()


def _get_or_create_snapshot(
    history_df: DataFrame, profiles_df: DataFrame, folder: str
) -> tuple[CutPoints, DataFrame]:
    """Return the cut points and distinct assessments saved when the stream first started."""
    spark = history_df.sparkSession
    cut_points = filesystem.read_json(spark, f"{folder}/cuts.json")
    if cut_points is None:
        store(profiles_df.distinct(), f"{folder}/profiles")
        cut_points = compute_cut_points(select_distinct_rows(history_df, LEVEL_COLUMN))
        filesystem.write_json(spark, f"{folder}/cuts.json", cut_points)
    return (
        CutPoints(*cut_points),
        spark.read.schema(profiles_df.schema).parquet(
            filesystem.escape_glob(f"{folder}/profiles")
        ),
    )


def extend_master(
    responses: DataFrame,
    history_df: DataFrame,
    profiles_df: DataFrame,
    folder: str,
    every: str | None = None,
) -> DataFrame:
    """Bucket and enrich incoming responses, append them to the master table, and return it.

    Cut points come from ``history_df``. Duplicates are kept. Each row carries a hash of its file
    path and row index through the join as a salt, so even identical rows with a skewed student ID
    are spread across tasks.
    """
    cut_points, assessments_df = _get_or_create_snapshot(
        history_df, profiles_df, folder
    )
    position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    bucketed_df = responses.withColumns(
        {BUCKET_COLUMN: cut_points.bucket(), "_place": position_hash}
    )

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        return enrich(batch_df, assessments_df).drop("_place")

    spark = history_df.sparkSession
    master_table = BatchTable(
        spark,
        f"{folder}/{MASTER_TABLE}",
        enrich_batch(create_small_dataframe(spark, [], bucketed_df.schema)).schema,
    )
    follow(
        bucketed_df,
        folder,
        lambda batch_df, batch_id: master_table.append(
            enrich_batch(batch_df), batch_id
        ),
        every,
    )
    return master_table.read()


def stream_curate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the response stream, dropping duplicates no matter how late they arrive."""
    return curate_stream(
        read_responses_stream(spark, data_dir), new_output_path(spark, "stream-curate")
    )


def stream_master_rows(
    spark: SparkSession, data_dir: str, history_end: date = HISTORY_END
) -> DataFrame:
    """Stream responses into the master table, with cut points fit before ``history_end``."""
    history_df = read_responses(spark, data_dir).filter(
        col("received_at") < start_of_day(history_end)
    )
    master_df = extend_master(
        read_responses_stream(spark, data_dir),
        history_df,
        read_profiles(spark, data_dir),
        new_output_path(spark, "stream-master"),
    )
    return master_df.select(
        "record_id",
        "student_id",
        "received_at",
        LEVEL_COLUMN,
        BUCKET_COLUMN,
        "assessed_date",
        "anxiety_score",
        "stress_level_right",
    )
