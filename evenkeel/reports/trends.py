"""Stress reports by department and week, and by course."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, trunc, unix_date, when

from evenkeel.config import BUCKET_COLUMN, LEVEL_COLUMN
from evenkeel.functions.cells import as_date
from evenkeel.functions.columns import is_finite
from evenkeel.operators.buckets import add_buckets
from evenkeel.operators.dedup import select_distinct_rows
from evenkeel.operators.reshape import top_n_per_group
from evenkeel.sources.tables import read_responses
from evenkeel.workspace import materialize


def weekly_trend(responses_df: DataFrame, group_col: str = "department") -> DataFrame:
    """Compute the mean level, high-bucket share and prior week's mean per group and survey week.

    Weeks start on Monday. Cut points are computed over all deduplicated responses, including those
    without a survey date.
    """
    week_start = trunc(as_date("survey_date"), "week").alias("week")
    deduped_df = select_distinct_rows(
        responses_df.filter(is_finite(LEVEL_COLUMN)),
        group_col,
        week_start,
        LEVEL_COLUMN,
    )
    counts_df = add_buckets(
        materialize(deduped_df.groupBy(*deduped_df.columns).agg(count("*").alias("n"))),
        weight="n",
    )
    n = col("n")
    weekly_df = (
        counts_df.filter(col("week").isNotNull())
        .groupBy(group_col, "week")
        .agg(
            F.sum(n).alias("n_values"),
            (F.sum(n * col(LEVEL_COLUMN)) / F.sum(n)).alias("avg_stress"),
            (
                F.sum(when(col(BUCKET_COLUMN) == "high", n).otherwise(0)) / F.sum(n)
            ).alias("high_share"),
        )
    )
    previous_week_window = (
        Window.partitionBy(group_col).orderBy(unix_date("week")).rangeBetween(-7, -7)
    )
    return weekly_df.withColumn(
        "previous_avg_stress", F.max("avg_stress").over(previous_week_window)
    )


def top_courses(
    responses_df: DataFrame, top_n: int = 3, min_responses: int = 10
) -> DataFrame:
    """Return each department's top courses by mean level, among those with enough responses.

    Means are rounded to six decimals for ranking, so summation order cannot affect tie-breaking.
    """
    valid_df = responses_df.filter(
        is_finite(LEVEL_COLUMN) & (col("department") != "") & (col("course") != "")
    )
    course_stats_df = (
        select_distinct_rows(valid_df, "department", "course", LEVEL_COLUMN)
        .groupBy("department", "course")
        .agg(count("*").alias("n_values"), avg(LEVEL_COLUMN).alias("avg_stress"))
    )
    order_by = [F.round("avg_stress", 6).desc(), col("course")]
    ranked_df = top_n_per_group(
        course_stats_df.filter(col("n_values") >= min_responses),
        ["department"],
        order_by,
        top_n,
        "place",
    )
    return ranked_df.select("department", "place", "course", "n_values", "avg_stress")


def weekly_stress_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each department's weekly mean stress level and share of high responses."""
    return weekly_trend(read_responses(spark, data_dir))


def most_stressed_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three courses with the highest mean stress level in each department."""
    return top_courses(read_responses(spark, data_dir))
