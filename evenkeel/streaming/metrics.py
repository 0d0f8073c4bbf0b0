"""Dashboard metrics updated incrementally from the response stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    make_dt_interval,
    try_divide,
)
from pyspark.sql.types import StructType

from evenkeel.config import LEVEL_COLUMN, MEAN_ALIASES
from evenkeel.functions.aggregates import partial_mean_aggs, merge_partial_means
from evenkeel.functions.cells import as_timestamp
from evenkeel.functions.columns import to_day, finite_or_null
from evenkeel.sources.layered import LayeredTable, keep_latest_by
from evenkeel.streaming.runner import read_responses_stream, follow
from evenkeel.streaming.seen import DeduplicatingSink
from evenkeel.workspace import run_concurrently, new_output_path

CARD_KEYS = ("department", "gender")
LATE_AFTER_HOURS = 24

_DAY_SCHEMA = """
    day date, n_rows bigint, n_late bigint,
    stress_level_sum double, stress_level_count bigint, last_batch bigint
"""


def live_metrics(
    responses: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Upsert metric cards per department and gender into the ``metrics`` table and return it."""
    metrics_df = responses.groupBy(*CARD_KEYS).agg(
        count("*").alias("n_rows"),
        *[
            avg(finite_or_null(name)).alias(alias)
            for name, alias in MEAN_ALIASES.items()
        ],
        F.max("received_at").alias("last_received"),
    )
    table = LayeredTable(
        responses.sparkSession,
        f"{folder}/metrics",
        metrics_df.schema,
        keep_latest_by(CARD_KEYS),
    )
    follow(
        metrics_df,
        folder,
        lambda batch_df, _: table.add(batch_df),
        every,
        output_mode="update",
    )
    return table.read()


def _update_daily_metrics(
    days: LayeredTable, new_rows_df: DataFrame, number: int
) -> None:
    """Merge a batch's new rows into the daily totals, skipping days that already include it."""
    deltas_df = new_rows_df.groupBy("day").agg(
        count("*").alias("n_rows"),
        count_if("late").alias("n_late"),
        *partial_mean_aggs(LEVEL_COLUMN),
        lit(number).cast("bigint").alias("last_batch"),
    )
    existing_df = days.read()
    pending_df = deltas_df.join(
        existing_df.filter(col("last_batch") >= number), "day", "anti"
    )
    totals_df = (
        existing_df.unionByName(pending_df)
        .groupBy("day")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_late").alias("n_late"),
            *merge_partial_means(LEVEL_COLUMN),
            F.max("last_batch").alias("last_batch"),
        )
    )
    days.add(totals_df.filter(col("last_batch") == number))


def daily_stress(
    responses: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain the ``days`` table by submission date and return its counts and means.

    Identical rows are deduplicated. A late-arriving row updates its own day, and a device with a
    wrong clock only adds an outlier day. Rows without a parseable submit time go to the
    ``undated`` table.
    """
    spark = responses.sparkSession
    submitted_at = as_timestamp("submit_time")
    is_late = col("received_at") > submitted_at + make_dt_interval(
        hours=lit(LATE_AFTER_HOURS)
    )
    dated_sink = DeduplicatingSink(
        responses,
        f"{folder}/dated",
        to_day(submitted_at).alias("day"),
        is_late.alias("late"),
        LEVEL_COLUMN,
    )
    undated_sink = DeduplicatingSink(responses, f"{folder}/undated", *responses.columns)
    daily_table = LayeredTable(
        spark,
        f"{folder}/days",
        StructType.fromDDL(_DAY_SCHEMA),
        keep_latest_by(["day"]),
    )

    def process_batch(batch_df: DataFrame, number: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: _update_daily_metrics(
                daily_table,
                dated_sink.add(batch_df.filter(submitted_at.isNotNull()), number),
                number,
            ),
            lambda: undated_sink.add(batch_df.filter(submitted_at.isNull()), number),
        )

    follow(responses, folder, process_batch, every)
    avg_stress = try_divide(f"{LEVEL_COLUMN}_sum", f"{LEVEL_COLUMN}_count")
    return daily_table.read().select(
        "day", "n_rows", "n_late", avg_stress.alias("avg_stress")
    )


def stream_live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric cards per department and gender, updated after each micro-batch."""
    return live_metrics(
        read_responses_stream(spark, data_dir), new_output_path(spark, "stream-metrics")
    )


def stream_daily_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response counts and mean stress per submission date, including late-arriving rows."""
    return daily_stress(
        read_responses_stream(spark, data_dir), new_output_path(spark, "stream-days")
    )
