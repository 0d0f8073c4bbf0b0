"""Reports on how each student's stress bucket changes between consecutive responses.

Each student's responses are ordered by arrival time, then by level. A shared terminal's ID is
treated like any other student ID; its skewed history is split into chunks processed in parallel.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from evenkeel.config import BUCKET_COLUMN, LEVEL_COLUMN
from evenkeel.functions.aggregates import share_of_group
from evenkeel.functions.columns import is_finite
from evenkeel.operators.buckets import add_buckets
from evenkeel.operators.dedup import select_distinct_rows
from evenkeel.operators.sequences import SkewAwareWindow
from evenkeel.sources.tables import read_responses
from evenkeel.workspace import materialize

STUDENT_KEY = "student_id"


def _build_history_window(responses_df: DataFrame) -> SkewAwareWindow:
    deduped_df = materialize(
        select_distinct_rows(
            responses_df.filter(is_finite(LEVEL_COLUMN)),
            STUDENT_KEY,
            "received_at",
            LEVEL_COLUMN,
        )
    )
    bucketed_df = add_buckets(deduped_df).dropna(subset=[STUDENT_KEY, "received_at"])
    return SkewAwareWindow(bucketed_df, [STUDENT_KEY], ["received_at", LEVEL_COLUMN])


def transitions(responses_df: DataFrame) -> DataFrame:
    """Count transitions and distinct students per bucket pair, with the source bucket's share."""
    transitions_df = (
        _build_history_window(responses_df)
        .previous(BUCKET_COLUMN, "from_bucket")
        .dropna(subset=["from_bucket"])
    )
    counts_df = transitions_df.groupBy(
        "from_bucket", col(BUCKET_COLUMN).alias("to_bucket")
    ).agg(count("*").alias("n_moves"), count_distinct(STUDENT_KEY).alias("n_students"))
    return counts_df.withColumn("share", share_of_group("n_moves", "from_bucket"))


def find_high_stress_streaks(responses_df: DataFrame, min_length: int = 3) -> DataFrame:
    """Find streaks of at least ``min_length`` consecutive high responses, numbered per student.

    Uses gaps and islands: the running count of non-high responses is constant within a streak, so
    it serves as the streak's grouping key. A streak is ongoing if no non-high response follows it.
    """
    is_high = col(BUCKET_COLUMN) == "high"
    history_df = _build_history_window(responses_df).running_sum(
        (~is_high).cast("int"), "calm_before", "calm_in_all"
    )
    streaks_df = (
        history_df.filter(is_high)
        .groupBy(STUDENT_KEY, "calm_before")
        .agg(
            F.min("received_at").alias("started_at"),
            F.max("received_at").alias("ended_at"),
            count("*").alias("n_responses"),
            F.max(LEVEL_COLUMN).alias("peak_level"),
            (F.max("calm_in_all") == col("calm_before")).alias("ongoing"),
        )
    )
    long_streaks_df = materialize(streaks_df.filter(col("n_responses") >= min_length))
    streak_window = SkewAwareWindow(long_streaks_df, [STUDENT_KEY], ["calm_before"])
    return streak_window.running_sum(lit(1), "spell_no", "n_spells").select(
        STUDENT_KEY,
        col("spell_no").cast("int"),
        "started_at",
        "ended_at",
        "n_responses",
        "peak_level",
        "ongoing",
    )


def bucket_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stress bucket transitions between each student's consecutive responses."""
    return transitions(read_responses(spark, data_dir))


def sustained_high_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each student's streaks of at least three consecutive responses in the high bucket."""
    return find_high_stress_streaks(read_responses(spark, data_dir))
