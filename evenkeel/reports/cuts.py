"""Bucket cut points: exact and approximate, overall, per group and over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    grouping,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    when,
)

from evenkeel.config import (
    BUCKET_COLUMN,
    BUCKET_QUANTILES,
    LEVEL_COLUMN,
    MEASURES,
    PRIMARY_FILE,
)
from evenkeel.functions.columns import (
    to_day,
    finite_or_null,
    is_finite,
    truncate_to_month,
    to_sql_list,
)
from evenkeel.functions.names import STANDARD_NORMALIZER
from evenkeel.operators.buckets import (
    BucketSpec,
    bucket,
    apply_bucket_specs,
    compute_group_cuts_from_text,
    compute_group_cuts,
)
from evenkeel.operators.dedup import select_distinct_rows
from evenkeel.operators.reshape import to_labelled_structs
from evenkeel.operators.skew import lookup_join
from evenkeel.operators.spans import summarize_measures
from evenkeel.sources.csv_documents import CsvDocuments
from evenkeel.sources.landing import file_key
from evenkeel.sources.stored import collect_distinct_values
from evenkeel.sources.tables import read_landing, read_responses
from evenkeel.workspace import materialize, create_small_dataframe

CUT_COLUMNS = ("cut_low", "cut_high")
BUCKET_SIZE_COLUMNS = ("n_low", "n_moderate", "n_high")
WINDOW_DAYS = 28

# Rank error of an approximate cut point, well within the transform's tolerance of 0.05.
RANK_ERROR = 0.005

RESPONSE_BUCKET_SPECS = (
    BucketSpec(),
    BucketSpec(
        "fill_seconds",
        "pace_bucket",
        probs=(0.05, 0.25, 0.75, 0.95),
        labels=("rushed", "quick", "usual", "slow", "idle"),
        relative_error=0.001,
    ),
    BucketSpec(
        "sleep_duration", "sleep_bucket", (0.5,), ("short", "long"), relative_error=0
    ),
)

# Number of evenly spaced quantiles that summarize each day in a rolling window.
_QUANTILES_PER_DAY = 100


def compute_exact_cuts(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the exact cut points and bucket sizes for each measure."""
    summary = summarize_measures(df, measures)
    cuts = summary.quantiles(BUCKET_QUANTILES)

    def build_row(measure: str) -> tuple:
        if measure not in cuts:
            return measure, 0, None, None, 0, 0, 0
        low, high = cuts[measure]
        n_total = summary.size(measure)
        n_up_to_low = summary.size(measure, low)
        n_up_to_high = summary.size(measure, high)
        return (
            measure,
            n_total,
            low,
            high,
            n_up_to_low,
            n_up_to_high - n_up_to_low,
            n_total - n_up_to_high,
        )

    return create_small_dataframe(
        df.sparkSession,
        map(build_row, measures),
        "measure string, n_values bigint, cut_low double, cut_high double, "
        "n_low bigint, n_moderate bigint, n_high bigint",
    )


def compute_approx_cuts(
    df: DataFrame,
    measures: Sequence[str],
    group_col: str,
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Estimate each measure's cut points with a mergeable quantile sketch.

    Returns both overall results (``scope`` is ``all``) and per-group results.
    """
    probs = [float(prob) for prob in BUCKET_QUANTILES]
    measure_aggs = {
        name: {
            "n_values": count(finite_or_null(name)),
            "cuts": percentile_approx(
                finite_or_null(name), probs, round(1 / rank_error)
            ),
        }
        for name in measures
    }
    scope = when(grouping(group_col) == 1, "all").otherwise(group_col).alias("scope")
    rollup_df = df.rollup(group_col).agg(
        scope, to_labelled_structs(measure_aggs, "measure").alias("measures")
    )
    stats_df = rollup_df.select("scope", group_col, inline("measures"))
    cut_cols = [
        col("cuts")[index].alias(name) for index, name in enumerate(CUT_COLUMNS)
    ]
    return stats_df.filter(col("n_values") > 0).select(
        "measure", "scope", group_col, "n_values", *cut_cols
    )


def compute_rolling_cuts(
    levels_df: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Estimate cut points over the trailing window that ends on each ``day`` with data.

    Each day is reduced to a fixed number of quantiles before it is exploded into its windows, so
    the cost of that step does not grow with the row count. The rank error is at most 0.015.
    """
    probs = [step / _QUANTILES_PER_DAY for step in range(1, _QUANTILES_PER_DAY + 1)]
    sketch = percentile_approx(LEVEL_COLUMN, probs, round(1 / RANK_ERROR))
    daily_df = materialize(
        levels_df.groupBy("day").agg(count("*").alias("n"), sketch.alias("points"))
    )
    windows_df = daily_df.withColumn(
        "day", explode(sequence("day", date_add("day", window_days - 1)))
    )
    quantiles_df = windows_df.join(daily_df, "day", "semi").select(
        "day", "n", explode("points").alias(LEVEL_COLUMN)
    )
    weights_df = materialize(
        quantiles_df.groupBy("day", LEVEL_COLUMN).agg(F.sum("n").alias("weight"))
    )
    cuts_df = compute_group_cuts(weights_df, ["day"], LEVEL_COLUMN, "weight")
    return cuts_df.select(
        "day",
        expr(f"n_values div {_QUANTILES_PER_DAY}").alias("n_values"),
        *CUT_COLUMNS,
    )


def compute_cut_drift(levels_df: DataFrame) -> DataFrame:
    """Compute cumulative cut points per ``month`` and count the earlier rows that change bucket.

    Only months with data are included. Rows are pre-aggregated by month and level, so only the
    counts are replicated across later runs.
    """
    counts_df = materialize(
        levels_df.groupBy("month", LEVEL_COLUMN).agg(count("*").alias("n"))
    )
    months = sorted(collect_distinct_values(counts_df, "month"))
    run_months = expr(f"array({to_sql_list(months)})").cast("array<date>")
    run_counts_df = counts_df.select(
        "*", posexplode(run_months).alias("run", "run_month")
    ).filter("run_month >= month")
    cumulative_df = materialize(
        run_counts_df.groupBy("run", "run_month", LEVEL_COLUMN).agg(
            F.sum("n").alias("n"),
            F.sum(when(col("month") < col("run_month"), col("n"))).alias("n_earlier"),
        )
    )
    cuts_df = materialize(
        compute_group_cuts(cumulative_df, ["run"], LEVEL_COLUMN, "n").select(
            "run", "n_values", *CUT_COLUMNS
        )
    )
    previous_cuts_df = cuts_df.select(
        (col("run") + 1).alias("run"),
        *[col(cut).alias(f"old_{cut}") for cut in CUT_COLUMNS],
    )
    new_bucket, old_bucket = (
        bucket(
            LEVEL_COLUMN,
            col(f"{prefix}cut_low"),
            col(f"{prefix}cut_high"),
            labels=range(3),
        )
        for prefix in ("", "old_")
    )
    joined_df = lookup_join(
        lookup_join(cumulative_df, cuts_df, ["run"]), previous_cuts_df, ["run"]
    )
    return joined_df.groupBy(
        col("run_month").alias("month"), "n_values", *CUT_COLUMNS
    ).agg(
        coalesce(F.sum(when(new_bucket > old_bucket, col("n_earlier"))), lit(0)).alias(
            "n_moved_up"
        ),
        coalesce(F.sum(when(new_bucket < old_bucket, col("n_earlier"))), lit(0)).alias(
            "n_moved_down"
        ),
    )


def bucket_within_groups(df: DataFrame, group_col: str) -> DataFrame:
    """Add each row's group cut points and resulting bucket. Null keys form their own group."""
    df = materialize(df)
    counts_df = materialize(
        df.groupBy(group_col, LEVEL_COLUMN).agg(count("*").alias("n"))
    )
    cuts_df = materialize(
        compute_group_cuts(counts_df, [group_col], LEVEL_COLUMN, "n").select(
            group_col, *CUT_COLUMNS
        )
    )
    joined_df = lookup_join(df, cuts_df, [group_col], nulls_match=True)
    return joined_df.withColumn(
        BUCKET_COLUMN, bucket(LEVEL_COLUMN, col("cut_low"), col("cut_high"))
    )


def compute_file_cuts(files_df: DataFrame) -> DataFrame:
    """Compute stress level cut points and bucket sizes for each CSV file.

    For a file without cut points, ``status`` gives the reason.
    """
    has_level_col = f"has_{LEVEL_COLUMN}"
    raw_levels_df = CsvDocuments(files_df, ["file_id"]).columns(
        [LEVEL_COLUMN], STANDARD_NORMALIZER, keep_empty=True
    )
    status = when(col(has_level_col), col("status")).otherwise("no_column")
    cuts_df = compute_group_cuts_from_text(raw_levels_df, ["file_id", has_level_col])
    return cuts_df.select(
        "file_id", status.alias("status"), *CUT_COLUMNS, *BUCKET_SIZE_COLUMNS
    )


def _get_levels_by_period(responses_df: DataFrame, period: Column) -> DataFrame:
    valid_df = responses_df.filter(
        col("received_at").isNotNull() & is_finite(LEVEL_COLUMN)
    )
    return select_distinct_rows(valid_df, period, LEVEL_COLUMN)


def quantile_cuts_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's exact cut points, which make bucketing deterministic across runs."""
    return compute_exact_cuts(
        select_distinct_rows(read_responses(spark, data_dir), *MEASURES), MEASURES
    )


def quantile_cuts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's cut points, overall and per department, in a single pass."""
    deduped_df = select_distinct_rows(
        read_responses(spark, data_dir), "department", *MEASURES
    )
    return compute_approx_cuts(deduped_df, MEASURES, "department")


def rolling_cuts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily stress cut points over a trailing 28-day window to track seasonality."""
    return compute_rolling_cuts(
        _get_levels_by_period(
            read_responses(spark, data_dir), to_day("received_at").alias("day")
        )
    )


def cut_drift_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cut point drift across monthly transform reruns and how many rows change bucket."""
    return compute_cut_drift(
        _get_levels_by_period(
            read_responses(spark, data_dir),
            truncate_to_month("received_at").alias("month"),
        )
    )


def bucket_within_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket deduplicated responses using per-course instead of campus-wide cut points."""
    deduped_df = select_distinct_rows(
        read_responses(spark, data_dir),
        "record_id",
        "student_id",
        "course",
        LEVEL_COLUMN,
    )
    return bucket_within_groups(deduped_df, "course")


def bucket_each_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each landed primary file by its own cut points, or report why it can't be bucketed."""
    return compute_file_cuts(
        read_landing(spark, data_dir).filter(file_key() == PRIMARY_FILE)
    )


def bucket_by_settings(
    spark: SparkSession,
    data_dir: str,
    specs: Sequence[BucketSpec] = RESPONSE_BUCKET_SPECS,
) -> DataFrame:
    """Bucket deduplicated responses by stress level, form completion time and sleep duration."""
    responses_df = read_responses(spark, data_dir)
    requested_cols = dict.fromkeys(
        ["record_id", "student_id", *(spec.column for spec in specs)]
    )
    deduped_df = select_distinct_rows(
        responses_df, *(name for name in requested_cols if name in responses_df.columns)
    )
    return apply_bucket_specs(materialize(deduped_df), *specs)
