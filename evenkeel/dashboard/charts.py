"""Full-table aggregations for the dashboard's metric cards and charts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    call_function,
    coalesce,
    col,
    count,
    floor,
    format_number,
    grouping,
    grouping_id,
    inline,
    lit,
    posexplode,
    when,
)

from evenkeel.config import (
    BUCKET_COLUMN,
    FACETS,
    LEVEL_COLUMN,
    MEAN_ALIASES,
    MEASURES,
    get_shuffle_partitions,
)
from evenkeel.functions.aggregates import (
    partial_mean_aggs,
    finalize_mean,
    merge_partial_means,
    share_of_group,
)
from evenkeel.functions.columns import finite_or_null, is_finite, named, numeric_columns
from evenkeel.operators.buckets import add_buckets
from evenkeel.operators.dedup import select_distinct_rows
from evenkeel.operators.histograms import compute_histograms
from evenkeel.operators.reshape import to_labelled_structs, unpivot_measures
from evenkeel.sources.tables import read_responses
from evenkeel.workspace import (
    materialize,
    new_output_path,
    create_small_dataframe,
    store,
)

AGE_BAND_YEARS = 5

# Relative standard deviation for approx_count_distinct; a 5% error is over six standard errors.
_APPROX_DISTINCT_RSD = 0.01


def metric_cards(df: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
    """Compute the row count and each measure's mean, as numbers and as formatted strings.

    ``measures`` defaults to all numeric columns except ID columns.
    """
    if measures is None:
        measures = [
            name
            for name in numeric_columns(df)
            if name != "id" and not name.endswith("_id")
        ]
    value_cols = {name: finite_or_null(name).cast("double") for name in measures}
    card_aggs = {
        name: {"n_values": count(value), "mean": avg(value)}
        for name, value in value_cols.items()
    }
    totals_df = df.agg(
        count("*").alias("n_rows"),
        to_labelled_structs(card_aggs, "measure").alias("cards"),
    )
    return totals_df.select("n_rows", inline("cards")).select(
        "measure",
        "n_rows",
        format_number("n_rows", 0).alias("rows_text"),
        "n_values",
        "mean",
        call_function("format_number", col("mean"), lit("0.00")).alias("mean_text"),
    )


def _grouping_column_name(columns: Sequence[str]) -> Column:
    """Return the name of the grouped column in an aggregation over single-column grouping sets."""
    return coalesce(*[when(grouping(named(name)) == 0, name) for name in columns])


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per value of each column in a single pass.

    ``chart`` holds the column name. Null is counted as a value.
    """
    grouped = df.groupingSets([[named(name)] for name in columns], *map(named, columns))
    counts_df = grouped.agg(
        _grouping_column_name(columns).alias("chart"), count("*").alias("n_rows")
    )
    return counts_df.select("chart", *map(named, columns), "n_rows")


def age_bands(
    df: DataFrame, by: str = "gender", band_years: int = AGE_BAND_YEARS
) -> DataFrame:
    """Compute the row count, share of the band and mean stress level per age band and category."""
    age_band = (floor(col("age") / band_years) * band_years).alias("age_band")
    band_stats_df = df.groupBy(age_band, by).agg(
        count("*").alias("n_rows"),
        avg(finite_or_null(LEVEL_COLUMN)).alias("avg_stress"),
    )
    return band_stats_df.select(
        "age_band",
        by,
        "n_rows",
        share_of_group("n_rows", "age_band").alias("share"),
        "avg_stress",
    )


def metrics_cube(responses: DataFrame) -> DataFrame:
    """Build a cube of card metrics over all facets from the deduplicated responses.

    ``rolled_up`` is the grouping ID: one bit per rolled-up facet, with the first facet as the most
    significant bit. Rows are pre-aggregated to one per facet combination, so the cube's 64-fold
    expansion applies only to the aggregated rows.
    """
    source_facets = [facet for facet in FACETS if facet != BUCKET_COLUMN]
    partial_aggs = [agg for name in MEAN_ALIASES for agg in partial_mean_aggs(name)]
    deduped_df = select_distinct_rows(responses, *source_facets, *MEAN_ALIASES)
    level_aggs_df = materialize(
        deduped_df.groupBy(*source_facets, LEVEL_COLUMN).agg(
            count("*").alias("n_rows"), *partial_aggs
        )
    )
    merge_aggs = [agg for name in MEAN_ALIASES for agg in merge_partial_means(name)]
    num_partitions = get_shuffle_partitions(responses.sparkSession)
    facet_aggs_df = (
        add_buckets(level_aggs_df, weight="n_rows")
        .groupBy(*FACETS)
        .agg(F.sum("n_rows").alias("n_rows"), *merge_aggs)
    )
    cube_df = (
        facet_aggs_df.repartition(num_partitions, *FACETS)
        .cube(*FACETS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("n_rows").alias("n_rows"),
            *[finalize_mean(name).alias(alias) for name, alias in MEAN_ALIASES.items()],
        )
    )
    return cube_df.select("rolled_up", *FACETS, "n_rows", *MEAN_ALIASES.values())


def students_per_option(df: DataFrame) -> DataFrame:
    """Count rows and approximate distinct students per filter option, plus an ``all`` total."""
    facets = [facet for facet in FACETS if facet in df.columns]
    option_cols = {facet: {"option": named(facet).cast("string")} for facet in facets}
    option_cols["all"] = {"option": lit(None).cast("string")}
    unpivoted_df = df.select(
        "student_id",
        lit(1).alias("n"),
        inline(to_labelled_structs(option_cols, "facet")),
    )
    valid_options_df = unpivoted_df.filter(
        (col("option") != "") | (col("facet") == "all")
    )
    # Add a zero-weight row so that empty input still produces the "all" total.
    padded_df = valid_options_df.unionByName(
        create_small_dataframe(df.sparkSession, [("all", 0)], "facet string, n int"),
        True,
    )
    return padded_df.groupBy("facet", "option").agg(
        F.sum("n").alias("n_rows"),
        approx_count_distinct("student_id", _APPROX_DISTINCT_RSD).alias("n_students"),
    )


def summary_metric_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a formatted metric card for each numeric measure in the raw responses."""
    return metric_cards(read_responses(spark, data_dir))


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram per continuous measure, one row per bin, including empty bins."""
    histograms_df = compute_histograms(
        unpivot_measures(read_responses(spark, data_dir), MEASURES), "measure", "value"
    )
    bins_df = histograms_df.select("*", posexplode("histogram").alias("bin", "n_rows"))
    return bins_df.select("measure", "bin", "lo", "hi", "n_rows")


def overview_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct responses by stress level, by age and by gender."""
    deduped_df = select_distinct_rows(
        read_responses(spark, data_dir),
        finite_or_null(LEVEL_COLUMN).alias(LEVEL_COLUMN),
        "age",
        "gender",
    )
    return value_counts(deduped_df, deduped_df.columns)


def bucket_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct responses per stress bucket, sorted by label, excluding unbucketed rows."""
    deduped_df = select_distinct_rows(
        read_responses(spark, data_dir).filter(is_finite(LEVEL_COLUMN)), LEVEL_COLUMN
    )
    level_counts_df = add_buckets(
        materialize(deduped_df.groupBy(LEVEL_COLUMN).agg(count("*").alias("n"))),
        weight="n",
    )
    return (
        level_counts_df.groupBy(BUCKET_COLUMN)
        .agg(F.sum("n").alias("n_rows"))
        .orderBy(BUCKET_COLUMN)
    )


def age_bands_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the overview charts: response count and mean stress level by age band and gender."""
    return age_bands(
        select_distinct_rows(
            read_responses(spark, data_dir), "age", "gender", LEVEL_COLUMN
        )
    )


def facet_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute and write card metrics for all facet combinations, so pages avoid a table scan."""
    cube_df = metrics_cube(read_responses(spark, data_dir))
    return store(
        cube_df.sortWithinPartitions("rolled_up"), new_output_path(spark, "facet-cube")
    )


def distinct_students_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct students for each filter option."""
    return students_per_option(read_responses(spark, data_dir))
