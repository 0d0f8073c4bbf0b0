"""Extract and transform all drop folders in one run, even though their schemas differ.

No single schema fits all drops, so each record is stored as a map from normalized column name to
value. Numbers are canonicalized, so ``19`` and ``19.0`` compare equal. If a column name is
duplicated, only the first occurrence is used.
"""

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count_if,
    get,
    lit,
    map_from_arrays,
    transform,
    try_element_at,
    when,
)

from evenkeel.config import (
    BUCKET_COLUMN,
    CURATED_STRESS_LEVELS,
    CURATED_STUDENT,
    LEVEL_COLUMN,
    MASTER_TABLE,
    PRIMARY_FILE,
    SECONDARY_FILE,
    INGESTED_AT_COLUMN,
)
from evenkeel.functions import csv_text
from evenkeel.functions.cells import canonical_number
from evenkeel.functions.columns import null_if_empty
from evenkeel.functions.names import STANDARD_NORMALIZER
from evenkeel.operators.buckets import bucket, compute_group_cuts_from_text
from evenkeel.operators.enrich import common_join_keys
from evenkeel.operators.skew import salted_join, lookup_join
from evenkeel.plans.extract import MISSING, find_missing, resolve_inputs, stage_inputs
from evenkeel.plans.transform import now
from evenkeel.sources.csv_documents import CsvDocuments
from evenkeel.sources.landing import list_drops, read_drop_records
from evenkeel.sources.tables import read_landing
from evenkeel.workspace import run_concurrently, materialize, new_output_path, store

# Maps each required file to the layout column that holds its column names.
_NAMES_COLUMN_BY_FILE = {
    PRIMARY_FILE: "primary_names",
    SECONDARY_FILE: "secondary_names",
}


def _get_drop_layouts(headers_df: DataFrame) -> DataFrame:
    """Return each drop's ``join_key`` (null if none) and the distinct column names of both files."""
    primary_names, secondary_names = (
        STANDARD_NORMALIZER.of_array(
            F.max(when(col("staged_name") == file_name, col("header")))
        )
        for file_name in (PRIMARY_FILE, SECONDARY_FILE)
    )
    return headers_df.groupBy("drop_id").agg(
        get(common_join_keys(primary_names, secondary_names), 0).alias("join_key"),
        array_distinct(primary_names).alias(_NAMES_COLUMN_BY_FILE[PRIMARY_FILE]),
        array_distinct(secondary_names).alias(_NAMES_COLUMN_BY_FILE[SECONDARY_FILE]),
    )


def _header_positions(header: Column) -> Column:
    """Return the zero-based index of the first occurrence of each distinct column name."""
    names = STANDARD_NORMALIZER.of_array(header)
    distinct_names = array_distinct(names)
    return transform(
        distinct_names, lambda name: array_position(names, name).cast("int") - 1
    )


def _deduplicate_records(
    records_df: DataFrame, layouts_df: DataFrame, file_name: str, run_time: datetime
) -> DataFrame:
    """Deduplicate one file's records per drop, adding the join key value and ingestion timestamp.

    Only the values are shuffled and materialized. Column names are attached afterwards.
    """
    fields = transform("positions", lambda i: null_if_empty(get("fields", i)))
    cells = transform(fields, lambda field: canonical_number(field)).alias("cells")
    deduped_df = materialize(records_df.select("drop_id", cells).distinct())
    joined_df = lookup_join(
        deduped_df,
        layouts_df.select("drop_id", "join_key", _NAMES_COLUMN_BY_FILE[file_name]),
        ["drop_id"],
    )
    return joined_df.withColumn(
        "record", map_from_arrays(_NAMES_COLUMN_BY_FILE[file_name], "cells")
    ).select(
        "drop_id",
        try_element_at("record", "join_key").alias("join_value"),
        "record",
        lit(run_time).alias(INGESTED_AT_COLUMN),
    )


def _add_file_buckets(primary_df: DataFrame) -> DataFrame:
    """Bucket records using their file's cut points, if all of its stress levels are numeric."""
    stress_level = try_element_at("record", lit(LEVEL_COLUMN))
    cuts_df = compute_group_cuts_from_text(
        primary_df.select("drop_id", stress_level.alias(LEVEL_COLUMN)), ["drop_id"]
    )
    joined_df = lookup_join(
        primary_df,
        materialize(cuts_df.select("drop_id", "cut_low", "cut_high")),
        ["drop_id"],
    )
    label = bucket(stress_level.try_cast("double"), col("cut_low"), col("cut_high"))
    return joined_df.select(*primary_df.columns, label.alias(BUCKET_COLUMN))


def _count_rows_per_drop(tables: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = [
        df.select("drop_id", lit(name).alias("table")) for name, df in tables.items()
    ]
    counts = [count_if(col("table") == name).alias(name) for name in tables]
    return reduce(DataFrame.union, tagged_dfs).groupBy("drop_id").agg(*counts)


def _write_drop_tables(
    layouts_df: DataFrame,
    read_records: Callable[[str], DataFrame],
    output_dir: str,
    run_time: datetime | None,
) -> DataFrame:
    """Write the three tables from records with ``drop_id``, ``fields`` and ``positions`` columns."""
    run_time = run_time or now()

    def read_deduplicated(file_name: str) -> DataFrame:
        return _deduplicate_records(
            read_records(file_name), layouts_df, file_name, run_time
        )

    student_df, stress_levels_df = run_concurrently(
        layouts_df.sparkSession,
        lambda: store(
            _add_file_buckets(read_deduplicated(PRIMARY_FILE)),
            f"{output_dir}/{CURATED_STUDENT}",
        ),
        lambda: store(
            read_deduplicated(SECONDARY_FILE), f"{output_dir}/{CURATED_STRESS_LEVELS}"
        ),
    )
    right_df = stress_levels_df.select(
        "drop_id", "join_value", col("record").alias("record_right")
    )
    master_df = store(
        salted_join(student_df, right_df, ["drop_id", "join_value"]),
        f"{output_dir}/{MASTER_TABLE}",
    )

    tables = {
        "primary_rows": student_df,
        "secondary_rows": stress_levels_df,
        "master_rows": master_df,
    }
    join_keys_df = layouts_df.select("drop_id", "join_key")
    return join_keys_df.join(_count_rows_per_drop(tables), "drop_id", "left").fillna(
        0, list(tables)
    )


def transform_drops(
    staged_df: DataFrame, output_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Write the curated and master records for all staged drops, overwriting any previous run.

    Returns one row per drop with its join key and the row counts of its three tables.
    """
    layouts_df = materialize(
        _get_drop_layouts(CsvDocuments(staged_df, ["drop_id", "staged_name"]).headers())
    )

    def read_records(file_name: str) -> DataFrame:
        files_df = staged_df.filter(col("staged_name") == file_name)
        return CsvDocuments(files_df, ["drop_id"]).records(positions=_header_positions)

    return _write_drop_tables(layouts_df, read_records, output_dir, run_time)


def _build_status_report(built_df: DataFrame, missing_df: DataFrame) -> DataFrame:
    skipped_df = missing_df.select(
        "drop_id", lit("missing_input").alias("status")
    ).distinct()
    return built_df.select(
        "drop_id", lit("built").alias("status"), *built_df.columns[1:]
    ).unionByName(skipped_df, allowMissingColumns=True)


def run_drops(
    landing_df: DataFrame, output_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Extract and transform every drop. Drops with a missing file are reported and skipped."""
    if not output_dir:
        raise ValueError("The run needs an output folder.")
    staged_df, missing_df = stage_inputs(landing_df, f"{output_dir}/extract")
    return _build_status_report(
        transform_drops(staged_df, f"{output_dir}/transform", run_time), missing_df
    )


def run_drop_folders(
    spark: SparkSession,
    root_dir: str,
    output_dir: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Like ``run_drops``, for filesystem folders. Files of any size are read in place, by line."""
    if not output_dir:
        raise ValueError("The run needs an output folder.")
    landing_df = list_drops(spark, root_dir)
    missing_df = store(find_missing(landing_df), f"{output_dir}/extract/{MISSING}")
    lines_df = read_drop_records(spark, root_dir)
    inputs_df = resolve_inputs(landing_df).join(
        lines_df.filter("is_header"), "file_id", "left"
    )
    headers_df = materialize(
        inputs_df.withColumn("header", csv_text.parse_header_fields(col("record")))
    )
    layouts_df = materialize(_get_drop_layouts(headers_df))

    def read_records(file_name: str) -> DataFrame:
        positions = _header_positions(col("header")).alias("positions")
        files_df = headers_df.filter(col("staged_name") == file_name).select(
            "file_id", "drop_id", positions
        )
        records_df = lookup_join(
            lines_df.filter("NOT is_header"), materialize(files_df), ["file_id"]
        )
        fields = csv_text.fields(col("record"))
        return records_df.dropna(subset="drop_id").withColumn("fields", fields)

    return _build_status_report(
        _write_drop_tables(
            layouts_df, read_records, f"{output_dir}/transform", run_time
        ),
        missing_df,
    )


def run_drops_to_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build curated and master records for every drop folder and return each drop's status."""
    return run_drops(read_landing(spark, data_dir), new_output_path(spark, "drops"))
