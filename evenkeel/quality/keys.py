"""Analyze the join of responses and assessments from key counts, without running the full join."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    transform,
    when,
)

from evenkeel.config import JOIN_KEYS, LEVEL_COLUMN
from evenkeel.functions.columns import finite_or_null, floating_columns
from evenkeel.operators.components import connected_components
from evenkeel.operators.dedup import select_distinct_rows, count_distinct_rows_per_key
from evenkeel.operators.skew import lookup_join
from evenkeel.sources.tables import read_profiles, read_responses
from evenkeel.workspace import materialize

JOIN_KEY = "student_id"

# A sketch of this size overcounts by less than 0.2% of the rows. A 0.75% threshold therefore keeps
# every value with a frequency of at least 1% and none with a frequency below 0.5%.
_SKETCH_SIZE = 1024
_HEAVY_HITTER_THRESHOLD = 0.0075


def compute_join_fanout(responses_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Return students with multiple assessments and how many rows each adds to the master table."""
    duplicate_keys_df = count_distinct_rows_per_key(
        profiles_df, JOIN_KEY, "n_profiles"
    ).filter(col("n_profiles") > 1)
    counts_df = duplicate_keys_df.join(
        count_distinct_rows_per_key(responses_df, JOIN_KEY, "n_responses"),
        JOIN_KEY,
        "left",
    ).fillna(0, "n_responses")
    master_rows = col("n_responses") * col("n_profiles")
    return counts_df.withColumns(
        {"master_rows": master_rows, "extra_rows": master_rows - col("n_responses")}
    )


def compute_join_coverage(
    responses_df: DataFrame, profiles_df: DataFrame, group_col: str = "department"
) -> DataFrame:
    """Count the responses per group that match an assessment, lack a student ID or are unmatched."""
    students_df = (
        select_distinct_rows(responses_df, group_col, JOIN_KEY)
        .groupBy(group_col, JOIN_KEY)
        .agg(count("*").alias("n"))
    )
    assessed_df = (
        profiles_df.select(JOIN_KEY).distinct().withColumn("assessed", lit(True))
    )
    is_null_key = col(JOIN_KEY).isNull()
    is_matched = col("assessed").isNotNull()
    is_unmatched = ~is_null_key & ~is_matched

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    return (
        students_df.join(assessed_df, JOIN_KEY, "left")
        .groupBy(group_col)
        .agg(
            F.sum("n").alias("n_rows"),
            count_rows_where(is_null_key).alias("n_no_key"),
            count_rows_where(is_matched).alias("n_matched"),
            count_rows_where(is_unmatched).alias("n_unmatched"),
            (count_rows_where(is_matched) / F.sum("n")).alias("match_rate"),
            count_if(is_unmatched).alias("n_unmatched_students"),
        )
    )


def summarize_level_join(responses_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Compute the per-level row counts and means of a master table joined on stress level.

    Within a level the join is a Cartesian product, which leaves each side's mean unchanged, so the
    two sides can be aggregated separately without materializing the pairs.
    """

    def aggregate_by_level(
        df: DataFrame, measure: str, count_alias: str, mean_alias: str
    ) -> DataFrame:
        distinct_df = select_distinct_rows(
            df, finite_or_null(LEVEL_COLUMN).cast("double").alias(LEVEL_COLUMN), measure
        )
        return distinct_df.groupBy(LEVEL_COLUMN).agg(
            count("*").alias(count_alias),
            avg(finite_or_null(measure)).alias(mean_alias),
        )

    left_df = aggregate_by_level(
        responses_df, "sleep_duration", "n_responses", "avg_sleep"
    )
    right_df = aggregate_by_level(
        profiles_df, "anxiety_score", "n_profiles", "avg_anxiety"
    )
    levels_df = left_df.join(right_df, LEVEL_COLUMN, "left").fillna(0, "n_profiles")
    master_rows = col("n_responses") * greatest("n_profiles", lit(1))
    return levels_df.select(
        LEVEL_COLUMN,
        "n_responses",
        "n_profiles",
        master_rows.alias("master_rows"),
        "avg_sleep",
        "avg_anxiety",
    )


def _heavy_hitters_agg(key: str, is_level: bool) -> Column:
    """Build an aggregate that returns a key's most frequent values as an array of report rows."""
    # Adding zero normalizes -0.0 to 0.0; the sketch would otherwise count them separately.
    value = (
        finite_or_null(key).cast("double") + 0.0
        if is_level
        else col(key).cast("bigint")
    )
    top_k = call_function(
        "approx_top_k",
        value,
        lit(int(1 / _HEAVY_HITTER_THRESHOLD) + 1),
        lit(_SKETCH_SIZE),
    )
    return transform(
        top_k,
        lambda entry: struct(
            lit(key).alias("key_column"),
            (lit(None) if is_level else entry["item"]).cast("bigint").alias("id_value"),
            (entry["item"] if is_level else lit(None))
            .cast("double")
            .alias("level_value"),
            entry["count"].alias("n_rows"),
        ),
    )


def find_heavy_hitters(df: DataFrame) -> DataFrame:
    """The values that hold about 1% of the rows or more in any candidate key, in one scan."""
    level_columns = floating_columns(df)
    top_k_exprs = [
        _heavy_hitters_agg(key, key in level_columns)
        for key in JOIN_KEYS
        if key in df.columns
    ]
    top_k_df = df.agg(count("*").alias("n_all"), concat(*top_k_exprs).alias("found"))
    values_df = top_k_df.select("n_all", inline("found")).dropna(
        how="all", subset=["id_value", "level_value"]
    )
    return values_df.filter(
        col("n_rows") >= _HEAVY_HITTER_THRESHOLD * col("n_all")
    ).drop("n_all")


def resolve_identities(responses_df: DataFrame) -> DataFrame:
    """Group student IDs and user IDs into connected components, linking IDs that share a row.

    Each account is first anchored to its smallest student ID. Only students who share an account
    then remain to be connected, which is a much smaller graph than the full set of links.
    """
    student_id = col(JOIN_KEY)
    user_id = col("user_id")
    anchor = col("anchor")
    links_df = materialize(responses_df.select(JOIN_KEY, "user_id").distinct())
    accounts_df = materialize(
        links_df.filter(user_id.isNotNull())
        .groupBy("user_id")
        .agg(F.min(JOIN_KEY).alias("anchor"))
    )
    edges_df = lookup_join(links_df.dropna(), accounts_df, ["user_id"]).select(
        student_id.alias("a"), anchor.alias("b")
    )
    components_df = connected_components(edges_df).toDF("anchor", "component")

    students_df = (
        links_df.filter(student_id.isNotNull())
        .select(lit(JOIN_KEY), student_id, student_id)
        .distinct()
    )
    ids_df = students_df.union(
        accounts_df.select(lit("user_id"), user_id, anchor)
    ).toDF("id_column", "id_value", "anchor")
    labeled_df = lookup_join(ids_df, components_df, ["anchor"]).withColumn(
        "component", coalesce("component", anchor)
    )
    members_df = materialize(labeled_df)
    is_student = col("id_column") == JOIN_KEY
    groups_df = members_df.groupBy("component").agg(
        F.min(anchor).alias("group_student_id"),
        count_if(is_student).alias("n_students"),
        count_if(~is_student).alias("n_users"),
    )
    # An account that never appears with a student ID forms a singleton group.
    result_df = lookup_join(members_df, groups_df, ["component"]).fillna(
        {"n_students": 0, "n_users": 1}
    )
    return result_df.drop("anchor", "component")


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the duplicate join keys that would cause fan-out, before building the master table."""
    return compute_join_fanout(
        read_responses(spark, data_dir), read_profiles(spark, data_dir)
    )


def join_coverage_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each department's join match rate and why the remaining responses do not match."""
    return compute_join_coverage(
        read_responses(spark, data_dir), read_profiles(spark, data_dir)
    )


def level_key_master_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the many-to-many master table that results if stress level is the only join key."""
    return summarize_level_join(
        read_responses(spark, data_dir), read_profiles(spark, data_dir)
    )


def heavy_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the join key values frequent enough to skew the master table and its means."""
    return find_heavy_hitters(read_responses(spark, data_dir))


def link_respondent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link related student and user IDs so that files keyed by either one can be joined."""
    return resolve_identities(read_responses(spark, data_dir))
