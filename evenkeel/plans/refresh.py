"""Incrementally refresh the master table with new responses and assessments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, lit

from evenkeel.functions.columns import start_of_day, named
from evenkeel.operators.dedup import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    anti_join_by_fingerprint,
)
from evenkeel.operators.enrich import enrich
from evenkeel.operators.keyed import IS_HOT, DistinctByKey
from evenkeel.operators.skew import prefilter_by_keys, salted_semi_join
from evenkeel.sources.layered import LAYER_COLUMN, LayeredTable
from evenkeel.sources.tables import read_profiles, read_responses
from evenkeel.workspace import materialize, new_output_path, release_materialized

JOIN_KEY = "student_id"
FIRST_BUILD_DATE = date(2025, 2, 1)


def _with_change_type(df: DataFrame, change_type: str) -> DataFrame:
    return df.select(lit(change_type).alias("change"), "*")


def _join(responses: DataFrame, assessments: DataFrame) -> DataFrame:
    deduped = DistinctByKey(responses, JOIN_KEY)
    return deduped.enrich(deduped.rows, assessments)


def _join_new_responses(
    responses: DataFrame, fingerprints_df: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Like ``_join``, but skip responses already in ``fingerprints_df``, using the same shuffle."""
    deduped = DistinctByKey(
        responses.unionByName(fingerprints_df, allowMissingColumns=True), JOIN_KEY
    )
    hash_columns = {
        name: coalesce(name, computed_hash)
        for name, computed_hash in zip(FINGERPRINT_COLUMNS, fingerprint(responses))
    }
    flagged_df = deduped.rows.withColumns(
        hash_columns | {"_is_known": isnotnull(FINGERPRINT_COLUMNS[0])}
    )
    is_known = bool_or("_is_known").over(
        Window.partitionBy(JOIN_KEY, *FINGERPRINT_COLUMNS, IS_HOT)
    )
    new_df = flagged_df.withColumn("_is_known", is_known).filter("NOT _is_known")
    return deduped.enrich(new_df.drop("_is_known", *FINGERPRINT_COLUMNS), assessments)


def _compute_changes(
    existing_df: DataFrame,
    responses: DataFrame,
    reassessed_keys_df: DataFrame,
    assessments: DataFrame,
) -> DataFrame:
    """Return the master rows added and removed by incoming responses and new assessments.

    A response not yet in the master produces only new rows, so these need no diff. Only the
    existing rows of newly assessed students are rejoined and diffed against their previous state.
    """
    response_columns = [named(name) for name in responses.columns]
    fingerprints_df = materialize(existing_df.select(JOIN_KEY, *fingerprint(responses)))
    stale_df = materialize(
        salted_semi_join(existing_df, reassessed_keys_df, left_keys=fingerprints_df)
    )
    rejoined_df = materialize(_join(stale_df.select(*response_columns), assessments))
    added_df = _join_new_responses(responses, fingerprints_df, assessments).union(
        anti_join_by_fingerprint(rejoined_df, stale_df)
    )
    removed_df = anti_join_by_fingerprint(stale_df, rejoined_df)
    changes_df = materialize(
        _with_change_type(added_df, "added").union(
            _with_change_type(removed_df, "removed")
        )
    )
    release_materialized(fingerprints_df, stale_df, rejoined_df)
    return changes_df


def _collapse_changes(changes_df: DataFrame) -> DataFrame:
    """Return each row's latest change. A row is added once and never re-added after removal."""
    changelog_df = changes_df.drop(LAYER_COLUMN)
    removed_df = changelog_df.filter(col("change") == "removed")
    added_df = changelog_df.filter(col("change") == "added").drop("change")
    return _with_change_type(
        anti_join_by_fingerprint(added_df, removed_df), "added"
    ).union(removed_df)


def _get_current_rows(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter(col("change") == "added").drop("change")


def refresh_master(
    responses: DataFrame, profiles: DataFrame, base_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Apply a batch to the master under ``base_dir``; return the master and the changed rows.

    The directory holds all assessments so far, and the master as a layered changelog of added and
    removed rows. Only incoming responses and those of newly assessed students are joined, and only
    the changes are written. Changes are computed against the stored state, so rerunning a completed
    or interrupted refresh produces the same master.
    """
    spark = responses.sparkSession
    batch_keys_df = materialize(
        responses.select(JOIN_KEY).union(profiles.select(JOIN_KEY)).dropna().distinct()
    )

    def prefilter_to_batch(df: DataFrame) -> DataFrame:
        """Keep the stored rows a small batch could duplicate or change, or all for a large batch."""
        return prefilter_by_keys(df, batch_keys_df)

    assessments_table = LayeredTable(
        spark, f"{base_dir}/profiles", profiles.schema, lambda df: df
    )
    assessments_table.add(
        anti_join_by_fingerprint(
            profiles.distinct(), prefilter_to_batch(assessments_table.read())
        )
    )

    schema = _with_change_type(
        enrich(responses.limit(0), profiles.limit(0), [JOIN_KEY]), "added"
    ).schema
    master_table = LayeredTable(spark, f"{base_dir}/master", schema, _collapse_changes)
    if master_table.is_empty():
        master_table.add(
            _with_change_type(_join(responses, assessments_table.read()), "added")
        )
        return _get_current_rows(master_table.read()), master_table.read()

    existing_df = prefilter_to_batch(_get_current_rows(master_table.read()))
    reassessed_keys_df = materialize(profiles.select(JOIN_KEY).distinct())
    changes_df = _compute_changes(
        existing_df,
        responses,
        reassessed_keys_df,
        prefilter_to_batch(assessments_table.read()),
    )
    if not changes_df.isEmpty():
        master_table.add(changes_df)
    return _get_current_rows(master_table.read()), changes_df


def refresh_master_changes(
    spark: SparkSession, data_dir: str, first_build_date: date = FIRST_BUILD_DATE
) -> DataFrame:
    """Build the master as of ``first_build_date``, apply the rest, and return the changed rows."""
    responses = read_responses(spark, data_dir)
    profiles = read_profiles(spark, data_dir)
    is_initial_response = coalesce(
        col("received_at") < start_of_day(first_build_date), lit(False)
    )
    is_initial_assessment = coalesce(
        col("assessed_date") < first_build_date.isoformat(), lit(False)
    )
    base_dir = new_output_path(spark, "refresh")
    refresh_master(
        responses.filter(is_initial_response),
        profiles.filter(is_initial_assessment),
        base_dir,
    )
    _, changes_df = refresh_master(
        responses.filter(~is_initial_response),
        profiles.filter(~is_initial_assessment),
        base_dir,
    )
    return changes_df.select(
        "change",
        "record_id",
        "student_id",
        "received_at",
        "stress_level",
        "assessed_date",
        "anxiety_score",
        "stress_level_right",
    )
