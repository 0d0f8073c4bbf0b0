"""Status tables updated incrementally from a stream: one row per student, and one per file drop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    desc,
    get,
    greatest,
    inline,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from evenkeel.config import LEVEL_COLUMN, PRIMARY_FILE, SECONDARY_FILE
from evenkeel.functions.columns import is_finite
from evenkeel.operators.reshape import top_n_per_group
from evenkeel.sources.landing import matched_required_name
from evenkeel.sources.layered import LayeredTable, keep_latest_by
from evenkeel.streaming.runner import (
    read_landing_stream,
    read_responses_stream,
    follow,
    state_on_disk,
)
from evenkeel.workspace import new_output_path

STUDENT_KEY = "student_id"

_STATUS_SCHEMA = """
    student_id bigint, latest_at timestamp_ntz, latest_level double,
    previous_at timestamp_ntz, previous_level double, peak_level double
"""


def _get_last_two_readings(batch_df: DataFrame) -> DataFrame:
    """Return each student's two latest distinct readings and peak level in a batch."""
    readings_df = batch_df.distinct()
    last_two_df = top_n_per_group(
        readings_df, [STUDENT_KEY], [desc("received_at"), desc(LEVEL_COLUMN)], 2
    )
    peaks_df = batch_df.groupBy(STUDENT_KEY).agg(
        F.max(LEVEL_COLUMN).alias("peak_level")
    )
    return last_two_df.join(peaks_df, STUDENT_KEY).select(
        STUDENT_KEY, "received_at", LEVEL_COLUMN, "peak_level"
    )


def _status_to_readings(status_df: DataFrame) -> DataFrame:
    """Unpivot status rows into one row per latest or previous reading."""
    reading_structs = [
        struct(
            col(f"{prefix}_at").alias("received_at"),
            col(f"{prefix}_level").alias(LEVEL_COLUMN),
        )
        for prefix in ("latest", "previous")
    ]
    readings_df = status_df.select(
        STUDENT_KEY, inline(array(*reading_structs)), "peak_level"
    )
    return readings_df.dropna(subset=["received_at"])


def _compute_status(readings_df: DataFrame) -> DataFrame:
    """Aggregate a small number of readings per student into one status row each."""
    students_df = readings_df.groupBy(STUDENT_KEY).agg(
        sort_array(collect_set(struct("received_at", LEVEL_COLUMN)), asc=False).alias(
            "readings"
        ),
        F.max("peak_level").alias("peak_level"),
    )
    latest = get("readings", 0)
    previous = get("readings", 1)
    return students_df.select(
        STUDENT_KEY,
        latest["received_at"].alias("latest_at"),
        latest[LEVEL_COLUMN].alias("latest_level"),
        previous["received_at"].alias("previous_at"),
        previous[LEVEL_COLUMN].alias("previous_level"),
        "peak_level",
    )


def student_status(
    responses: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Upsert each student's last two readings and peak level into ``students`` and return it.

    The table is the only state. Late readings are ordered by ``received_at``, and duplicates have
    no effect.
    """
    table = LayeredTable(
        responses.sparkSession,
        f"{folder}/students",
        StructType.fromDDL(_STATUS_SCHEMA),
        lambda status_df: _compute_status(_status_to_readings(status_df)),
    )
    readings_df = (
        responses.select(STUDENT_KEY, "received_at", LEVEL_COLUMN)
        .dropna()
        .filter(is_finite(LEVEL_COLUMN))
    )
    follow(
        readings_df,
        folder,
        lambda batch_df, _: table.add(
            _compute_status(_get_last_two_readings(batch_df))
        ),
        every,
    )
    return table.read()


def drop_readiness(
    files_df: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Upsert each required file's first arrival time into the ``drops`` table and return it."""
    spark = files_df.sparkSession
    arrivals_df = files_df.select(
        "drop_id", "modified_at", matched_required_name().alias("name")
    )
    primary_at, secondary_at = (
        F.min(when(col("name") == name, col("modified_at")))
        for name in (PRIMARY_FILE, SECONDARY_FILE)
    )
    is_ready = primary_at.isNotNull() & secondary_at.isNotNull()
    drops_df = arrivals_df.groupBy("drop_id").agg(
        when(is_ready, "ready").otherwise("waiting").alias("status"),
        count("*").alias("n_files"),
        primary_at.alias("primary_at"),
        secondary_at.alias("secondary_at"),
        when(is_ready, greatest(primary_at, secondary_at)).alias("ready_at"),
    )
    table = LayeredTable(
        spark, f"{folder}/drops", drops_df.schema, keep_latest_by(["drop_id"])
    )
    with state_on_disk(spark):
        follow(
            drops_df,
            folder,
            lambda updates_df, _: table.add(updates_df),
            every,
            output_mode="update",
        )
    return table.read()


def stream_student_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's current and previous stress level from an out-of-order stream."""
    return student_status(
        read_responses_stream(spark, data_dir),
        new_output_path(spark, "stream-students"),
    )


def stream_drop_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track landing files and report when each drop has both files required for processing."""
    return drop_readiness(
        read_landing_stream(spark, data_dir), new_output_path(spark, "stream-drops")
    )
