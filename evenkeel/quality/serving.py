"""Dry-run the PostgreSQL load: plan each file's table schema and report what would fail."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrays_zip,
    bit_and,
    bool_or,
    col,
    collect_list,
    count,
    create_map,
    format_string,
    left,
    lit,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType

from evenkeel.functions.cells import compatible_type_mask, narrowest_type
from evenkeel.functions.names import STANDARD_NORMALIZER
from evenkeel.sources.csv_documents import CsvDocuments, align_fields_to_header
from evenkeel.sources.jdbc import get_postgres_type
from evenkeel.sources.tables import read_forms
from evenkeel.workspace import new_output_path, store

# PostgreSQL silently truncates identifiers to this many bytes, and rejects NUL in names and values.
MAX_NAME_BYTES = 63
NUL = "\x00"

# Target PostgreSQL type for each inferred column type.
SQL_TYPES = {
    "int": "integer",
    "bigint": "bigint",
    "double": "double precision",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp",
    "string": "text",
}


def served_name(header: Column) -> Column:
    """Normalize a header and truncate it to PostgreSQL's identifier limit at a character boundary."""
    name = left(STANDARD_NORMALIZER.of_column(header), lit(MAX_NAME_BYTES))
    lengths = sequence(lit(1), lit(MAX_NAME_BYTES))
    valid_lengths = F.filter(
        lengths, lambda n: octet_length(left(name, n)) <= MAX_NAME_BYTES
    )
    return when(octet_length(name) <= MAX_NAME_BYTES, name).otherwise(
        left(name, size(valid_lengths))
    )


def validate_sql_types(spark: SparkSession) -> None:
    """Raise if Spark's PostgreSQL dialect, which the load uses, disagrees with ``SQL_TYPES``."""
    for inferred_type, expected_type in SQL_TYPES.items():
        spark_type = DataType.fromDDL(
            "timestamp_ntz" if inferred_type == "timestamp" else inferred_type
        )
        if (actual_type := get_postgres_type(spark, spark_type)) != expected_type:
            raise RuntimeError(
                f"The load serves {inferred_type} as {actual_type}, not as {expected_type}."
            )


def plan_columns(files_df: DataFrame) -> DataFrame:
    """Return ``served_name``, the narrowest ``sql_type`` and any ``problem`` per header field."""
    documents = CsvDocuments(files_df, ["file_id"])
    records_df = documents.records(width=size)
    cells_df = records_df.select(
        "file_id",
        posexplode(align_fields_to_header(col("fields"), col("width"))).alias(
            "at", "cell"
        ),
    )
    stats_df = cells_df.groupBy("file_id", "at").agg(
        bit_and(compatible_type_mask("cell", strict=True)).alias("types"),
        bool_or(col("cell").contains(NUL)).alias("has_nul"),
    )
    names_df = documents.headers().select(
        "file_id", transform("header", served_name).alias("names")
    )
    first_indexes = transform(
        "names", lambda name: array_position("names", name) - 1
    ).alias("first")
    zipped = arrays_zip("names", first_indexes)
    fields_df = names_df.select("file_id", posexplode(zipped).alias("at", "field"))
    name, index = col("field.names"), col("at")
    problem = (
        when(name == "", "empty_name")
        .when(col("field.first") < index, "name_clash")
        .when(name.contains(NUL) | col("has_nul"), "nul_character")
    )
    sql_type_map = create_map(
        *(lit(type_name) for pair in SQL_TYPES.items() for type_name in pair)
    )
    return fields_df.join(stats_df, ["file_id", "at"], "left").select(
        "file_id",
        (index + 1).alias("position"),
        name.alias("served_name"),
        sql_type_map[narrowest_type(col("types"))].alias("sql_type"),
        problem.alias("problem"),
    )


def build_create_statements(columns_df: DataFrame) -> DataFrame:
    """Build a CREATE TABLE ``statement`` for each file whose columns all pass validation."""
    escaped_name = replace("served_name", lit('"'), lit('""'))
    definition = format_string('"%s" %s', escaped_name, "sql_type").alias("definition")
    definitions = sort_array(collect_list(struct("position", definition)))["definition"]
    statement = format_string(
        'CREATE TABLE IF NOT EXISTS "form_%s" (%s)',
        "file_id",
        array_join(definitions, ", "),
    )
    statements_df = columns_df.groupBy("file_id").agg(
        statement.alias("statement"), count("problem").alias("n")
    )
    return statements_df.filter("n = 0").drop("n")


def dry_run(files_df: DataFrame, output_path: str) -> dict[str, DataFrame]:
    """Write the planned ``columns`` and ``statements`` under ``output_path``. No database is used."""
    validate_sql_types(files_df.sparkSession)
    columns_df = store(plan_columns(files_df), f"{output_path}/columns")
    statements_df = store(
        build_create_statements(columns_df), f"{output_path}/statements"
    )
    return {"columns": columns_df, "statements": statements_df}


def postgres_load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PostgreSQL column for each form export field, and any reason it would not load."""
    return dry_run(read_forms(spark, data_dir), new_output_path(spark, "dry-run"))[
        "columns"
    ]
