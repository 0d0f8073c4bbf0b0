"""File manifests, schema inference and malformed line detection for landing CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    count,
    get,
    lit,
    octet_length,
    posexplode,
    struct,
    when,
)

from evenkeel.functions import csv_text
from evenkeel.functions.cells import compatible_type_mask, narrowest_type
from evenkeel.functions.columns import null_if_empty
from evenkeel.sources.csv_documents import CsvDocuments
from evenkeel.sources.landing import file_key, is_top_level_csv, is_csv
from evenkeel.sources.tables import read_landing
from evenkeel.workspace import new_output_path, store


def build_manifest(landing_df: DataFrame) -> DataFrame:
    """Count the CSV files per drop and lowercased name, and return the first by path.

    For directories on disk, pass the output of ``list_drops``, which has sizes but no content.
    """
    content_size = octet_length("content").cast("bigint").alias("size_bytes")
    size_col = "size_bytes" if "size_bytes" in landing_df.columns else content_size
    files_df = landing_df.filter(is_top_level_csv()).select(
        "drop_id",
        file_key().alias("file_key"),
        struct("file_path", "file_id", "modified_at", size_col).alias("file"),
    )
    manifest_df = files_df.groupBy("drop_id", "file_key").agg(
        count("*").alias("n_files"), F.min("file").alias("file")
    )
    return manifest_df.select(
        "drop_id",
        "file_key",
        "n_files",
        "file.file_id",
        "file.modified_at",
        "file.size_bytes",
    )


def infer_schemas(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, for each column of each file."""
    records_df = CsvDocuments(files_df, ["file_id"]).records(
        keep_empty=True, headers=lambda header: header
    )
    columns_df = records_df.select(
        "file_id", "fields", posexplode("headers").alias("index", "header")
    )
    cells_df = columns_df.select(
        "file_id",
        (col("index") + 1).alias("position"),
        "header",
        null_if_empty(get("fields", col("index"))).alias("cell"),
    )
    return cells_df.groupBy("file_id", "position", "header").agg(
        narrowest_type(bit_and(compatible_type_mask("cell"))).alias("inferred_type"),
        count("cell").alias("n_values"),
    )


def find_malformed_lines(files_df: DataFrame) -> DataFrame:
    """Return the lines with invalid quoting or a field count that differs from the header's.

    If a header has invalid quoting, only it is reported, as the other lines cannot be validated.
    """
    line = col("line")
    lines_df = (
        CsvDocuments(files_df, ["file_id"])
        .lines(expected_fields=csv_text.field_count)
        .filter(line != "")
    )
    checkable_df = lines_df.filter(
        col("expected_fields").isNotNull() | (col("line_no") == col("header_no"))
    )
    expected = col("expected_fields")
    actual = col("found_fields")
    reason = (
        when(actual.isNull(), "quoting")
        .when(actual < expected, "too_few")
        .otherwise("too_many")
    )
    malformed_df = checkable_df.withColumn(
        "found_fields", csv_text.field_count(line)
    ).filter(coalesce(actual != expected, lit(True)))
    return malformed_df.select(
        "file_id",
        "line_no",
        reason.alias("reason"),
        when(actual.isNotNull(), expected).alias("expected_fields"),
        "found_fields",
        "line",
    )


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each drop's CSV files by lowercased name, with counts that expose name collisions."""
    return build_manifest(read_landing(spark, data_dir))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column of every top-level CSV file."""
    return infer_schemas(read_landing(spark, data_dir).filter(is_top_level_csv()))


def csv_quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the lines a permissive reader would silently pad, truncate or misparse."""
    files_df = read_landing(spark, data_dir).filter(is_csv())
    return store(
        find_malformed_lines(files_df), new_output_path(spark, "quarantined-lines")
    )
