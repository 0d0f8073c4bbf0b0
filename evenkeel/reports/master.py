"""Master table reports that avoid the many-to-many join of responses and assessments.

Each side is pre-aggregated to a few rows per student before the join, and master row counts are
derived by multiplication. A skewed student with millions of responses costs no more than others.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    covar_pop,
    expr,
    get,
    inline,
    isnull,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from evenkeel.config import BUCKET_COLUMN, FACTORS, LEVEL_COLUMN, MEAN_ALIASES
from evenkeel.functions.aggregates import (
    partial_mean_aggs,
    finalize_mean,
    share_of_group,
)
from evenkeel.functions.cells import as_date
from evenkeel.functions.columns import to_day, finite_or_null
from evenkeel.operators.buckets import add_buckets
from evenkeel.operators.dedup import select_distinct_rows
from evenkeel.operators.enrich import RIGHT_SUFFIX
from evenkeel.operators.skew import salted_join, asof_join
from evenkeel.sources.tables import read_profiles, read_responses
from evenkeel.workspace import run_concurrently, materialize, create_small_dataframe

JOIN_KEY = "student_id"

# Measure columns of responses and assessments, and their names in the master table.
_RESPONSE_MEASURES = list(MEAN_ALIASES)
_ASSESSMENT_MEASURES = [*FACTORS, LEVEL_COLUMN]
_MEASURES = [*_RESPONSE_MEASURES, *FACTORS, LEVEL_COLUMN + RIGHT_SUFFIX]


def with_latest_assessment(
    responses_df: DataFrame, profiles_df: DataFrame
) -> DataFrame:
    """Join each deduplicated response to the student's latest assessment as of the day received.

    Ties between same-day assessments are broken by highest level, then highest anxiety score.
    """
    valid_profiles_df = profiles_df.withColumn(
        "assessed_date", as_date("assessed_date")
    ).dropna(subset=[JOIN_KEY, "assessed_date"])
    assessment = struct(
        "assessed_date", col(LEVEL_COLUMN).alias("assessed_level"), "anxiety_score"
    )
    grouped_by_day = valid_profiles_df.groupBy(
        JOIN_KEY, col("assessed_date").alias("day")
    )
    daily_df = grouped_by_day.agg(F.max(assessment).alias("latest"))

    deduped_df = select_distinct_rows(
        responses_df, "record_id", JOIN_KEY, "received_at", LEVEL_COLUMN
    )
    with_day_df = deduped_df.withColumn("day", to_day("received_at"))
    joined_df = asof_join(
        with_day_df, daily_df, JOIN_KEY, "day", "latest", left_keys=responses_df
    )
    return joined_df.select(*deduped_df.columns, "latest.*")


def buckets_by_factor(
    responses_df: DataFrame, profiles_df: DataFrame, factor: str, years: tuple[int, ...]
) -> DataFrame:
    """Compute the bucket distribution of master rows per factor value for the given years."""
    bucketed_df = add_buckets(
        materialize(
            select_distinct_rows(
                responses_df, JOIN_KEY, "year", LEVEL_COLUMN, "sleep_duration"
            )
        )
    )
    student_stats_df = (
        bucketed_df.filter(col("year").isin(*years))
        .groupBy(JOIN_KEY, BUCKET_COLUMN)
        .agg(
            count("*").alias("n"),
            *partial_mean_aggs(LEVEL_COLUMN),
            *partial_mean_aggs("sleep_duration"),
        )
    )
    assessment_counts_df = (
        select_distinct_rows(profiles_df, JOIN_KEY, factor)
        .groupBy(JOIN_KEY, factor)
        .agg(count("*").alias("partners"))
    )
    fanout = coalesce("partners", lit(1))
    stats_df = (
        student_stats_df.join(assessment_counts_df, JOIN_KEY, "left")
        .groupBy(factor, BUCKET_COLUMN)
        .agg(
            F.sum(col("n") * fanout).alias("n_rows"),
            finalize_mean(LEVEL_COLUMN, fanout).alias("avg_stress"),
            finalize_mean("sleep_duration", fanout).alias("avg_sleep"),
        )
    )
    share = share_of_group("n_rows", factor).alias("share")
    return stats_df.select(
        factor, BUCKET_COLUMN, "n_rows", share, "avg_stress", "avg_sleep"
    )


def bucket_agreement(responses_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Count same-student (response, assessment) pairs by response bucket and assessment bucket."""

    def count_buckets_per_student(df: DataFrame, label: str) -> DataFrame:
        bucketed_df = add_buckets(
            materialize(select_distinct_rows(df, JOIN_KEY, LEVEL_COLUMN)),
            into=f"{label}_bucket",
        )
        return bucketed_df.groupBy(JOIN_KEY, f"{label}_bucket").agg(
            count("*").alias(f"n_{label}")
        )

    response_counts_df, assessment_counts_df = run_concurrently(
        responses_df.sparkSession,
        lambda: count_buckets_per_student(responses_df, "own"),
        lambda: count_buckets_per_student(profiles_df, "assessed"),
    )
    return (
        response_counts_df.join(assessment_counts_df, JOIN_KEY)
        .groupBy("own_bucket", "assessed_bucket")
        .agg(
            F.sum(col("n_own") * col("n_assessed")).alias("n_pairs"),
            count("*").alias("n_students"),
        )
    )


def _center_on_median(df: DataFrame, columns: list[str]) -> list[Column]:
    """Center finite values on the median to avoid catastrophic cancellation in sums of products."""
    values = [finite_or_null(name).cast("double") for name in columns]
    medians = df.agg(*(percentile_approx(value, 0.5, 100) for value in values)).first()
    return [
        (value - (median or 0.0)).alias(name)
        for value, median, name in zip(values, medians, columns)
    ]


def _compute_master_moments(
    responses_df: DataFrame, profiles_df: DataFrame
) -> DataFrame:
    """Summarize the master table as groups of ``n`` rows, with arrays in ``_MEASURES`` order.

    A group is one assessment joined to those of the student's responses that share a null pattern.
    ``mean``, ``low`` and ``high`` have one entry per measure. The ``covariance`` matrix covers only
    the response measures, since assessment measures are constant within a group.
    """
    centered_df = select_distinct_rows(
        responses_df, JOIN_KEY, *_center_on_median(responses_df, _RESPONSE_MEASURES)
    )
    student_stats_df = centered_df.groupBy(
        JOIN_KEY, *[isnull(name) for name in _RESPONSE_MEASURES]
    ).agg(
        count("*").alias("n"),
        array(*map(avg, _RESPONSE_MEASURES)).alias("mean"),
        array(*map(F.min, _RESPONSE_MEASURES)).alias("low"),
        array(*map(F.max, _RESPONSE_MEASURES)).alias("high"),
        array(
            *[
                array(*[covar_pop(a, b) for b in _RESPONSE_MEASURES])
                for a in _RESPONSE_MEASURES
            ]
        ).alias("covariance"),
    )
    assessed_values = array(
        *_center_on_median(profiles_df, _ASSESSMENT_MEASURES)
    ).alias("assessed")
    joined_df = salted_join(
        student_stats_df,
        select_distinct_rows(profiles_df, JOIN_KEY, assessed_values),
        [JOIN_KEY],
        skewed="right",
    )
    assessed_or_empty = coalesce("assessed", array())
    return joined_df.withColumns(
        {name: concat(name, assessed_or_empty) for name in ("mean", "low", "high")}
    )


def _pearson_aggs(index_a: Column, index_b: Column) -> list[Column]:
    """Build the row count and Pearson correlation aggregates for the measures at two indexes.

    The aggregates apply to the output of ``_compute_master_moments``.
    """
    both_present = get("mean", index_a).isNotNull() & get("mean", index_b).isNotNull()
    n = when(both_present, col("n"))

    def co_moment(index_x: Column, index_y: Column) -> Column:
        x = get("mean", index_x)
        y = get("mean", index_y)
        within_group_cov = coalesce(get(get("covariance", index_x), index_y), lit(0.0))
        return F.sum(n * (x * y + within_group_cov)) - F.sum(n * x) * F.sum(
            n * y
        ) / F.sum(n)

    def has_variance(index: Column) -> Column:
        return F.min(when(both_present, get("low", index))) < F.max(
            when(both_present, get("high", index))
        )

    coefficient = try_divide(
        co_moment(index_a, index_b),
        sqrt(co_moment(index_a, index_a) * co_moment(index_b, index_b)),
    )
    return [
        F.sum(n).alias("n_rows"),
        when(has_variance(index_a) & has_variance(index_b), coefficient).alias(
            "correlation"
        ),
    ]


def compute_correlations(responses_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of master measures over rows that have both."""
    pairs = [
        (_MEASURES.index(a), _MEASURES.index(b), a, b)
        for a, b in combinations(sorted(_MEASURES), 2)
    ]
    index_pairs_sql = ", ".join(f"struct({a} AS a, {b} AS b)" for a, b, *_ in pairs)
    moments_df = _compute_master_moments(responses_df, profiles_df).select(
        "*", inline(expr(f"array({index_pairs_sql})"))
    )
    correlations_df = moments_df.groupBy("a", "b").agg(
        *_pearson_aggs(col("a"), col("b"))
    )
    pairs_df = create_small_dataframe(
        responses_df.sparkSession,
        pairs,
        "a int, b int, measure_a string, measure_b string",
    )
    return (
        pairs_df.join(correlations_df, ["a", "b"], "left")
        .drop("a", "b")
        .fillna(0, "n_rows")
    )


def master_with_latest_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a master table without fan-out by as-of joining each response to one assessment."""
    return with_latest_assessment(
        read_responses(spark, data_dir), read_profiles(spark, data_dir)
    )


def buckets_by_social_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bucket distribution of first- and second-year responses by social support."""
    responses_df = read_responses(spark, data_dir)
    profiles_df = read_profiles(spark, data_dir)
    return buckets_by_factor(responses_df, profiles_df, "social_support", years=(1, 2))


def own_versus_assessed_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare self-reported and counsellor ratings, each bucketed by its own table's cut points."""
    return bucket_agreement(
        read_responses(spark, data_dir), read_profiles(spark, data_dir)
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise correlations between habits, assessed factors and stress."""
    return compute_correlations(
        read_responses(spark, data_dir), read_profiles(spark, data_dir)
    )
