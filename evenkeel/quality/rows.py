"""Row-level checks on raw tables: duplicates, key conflicts, invalid values and column profiles."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import NumericType, StructField

from evenkeel.config import LEVEL_COLUMN
from evenkeel.functions.cells import PARSERS
from evenkeel.functions.columns import (
    all_of,
    any_of,
    to_day,
    finite_or_null,
    is_finite,
    named,
    matching_condition_names,
    quoted,
)
from evenkeel.operators.casting import get_columns_to_cast
from evenkeel.operators.dedup import FINGERPRINT_COLUMNS, fingerprint
from evenkeel.operators.skew import salted_semi_join
from evenkeel.sources.tables import (
    RAW_TABLES,
    read_responses,
    read_survey_tables,
    read_table,
)
from evenkeel.workspace import (
    materialize,
    new_output_path,
    create_small_dataframe,
    store,
)

# Values are profiled as one of these types. Only numbers get a min/max, as it is meaningless for IDs.
_VALUE_FIELD_TYPES = {
    "number": "double",
    "id": "bigint",
    "time": "timestamp_ntz",
    "text": "string",
}


def remove_duplicates(df: DataFrame, output_path: str) -> DataFrame:
    """Write and return the distinct rows, with each row's occurrence count in ``n_copies``."""
    return store(
        df.groupBy(*map(named, df.columns)).agg(count("*").alias("n_copies")),
        output_path,
    )


def count_duplicates_by_day(deduplicated_df: DataFrame) -> DataFrame:
    """Count the rows that ``remove_duplicates`` read, kept and removed, per day received."""
    n_copies = col("n_copies")
    return deduplicated_df.groupBy(to_day("received_at").alias("day")).agg(
        F.sum(n_copies).alias("n_rows"),
        count("*").alias("n_kept"),
        F.sum(n_copies - 1).alias("n_removed"),
        count_if(n_copies > 1).alias("n_repeated"),
        F.max(n_copies).alias("max_copies"),
    )


def find_key_conflicts(df: DataFrame, key: str = "record_id") -> DataFrame:
    """Return the keys that have multiple distinct rows, and the columns in which those rows differ.

    Conflicts are rare, so the keys are found by fingerprint first and only their rows are compared.
    """
    keyed_df = df.filter(col(key).isNotNull())
    has_conflict = any_of(
        F.min(hash_col) != F.max(hash_col) for hash_col in FINGERPRINT_COLUMNS
    ).alias("rivalled")
    conflict_keys_df = (
        keyed_df.select(key, *fingerprint(df))
        .groupBy(key)
        .agg(has_conflict)
        .filter("rivalled")
    )
    versions_df = salted_semi_join(
        keyed_df.distinct(),
        materialize(conflict_keys_df.select(key)),
        left_keys=keyed_df,
    )

    def has_multiple_values(column: Column) -> Column:
        is_partly_null = count(column).between(1, count("*") - 1)
        return is_partly_null | (F.min(column) != F.max(column))

    return versions_df.groupBy(key).agg(
        count("*").alias("n_versions"),
        matching_condition_names(
            {name: has_multiple_values(named(name)) for name in df.columns}
        ).alias("differing"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def quarantine_invalid(
    responses_df: DataFrame, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Validate and write the distinct responses, and return ``(quarantined, accepted)``.

    A row is quarantined if it cannot be joined, bucketed or fully cast; ``failed_columns`` says
    why. A single write produces the partitions ``outcome=quarantined`` and ``outcome=accepted``.
    """
    failure_conditions = {
        "student_id": col("student_id").isNull(),
        LEVEL_COLUMN: finite_or_null(LEVEL_COLUMN).isNull(),
    }
    for name, target_type in get_columns_to_cast(responses_df).items():
        failure_conditions[name] = (
            named(name).isNotNull() & PARSERS[target_type](name).isNull()
        )
    validated_df = responses_df.distinct().withColumn(
        "failed_columns", matching_condition_names(failure_conditions)
    )
    outcome = when(size("failed_columns") > 0, "quarantined").otherwise("accepted")
    stored_df = store(
        validated_df.withColumn("outcome", outcome), output_path, ["outcome"]
    )
    return (
        stored_df.filter(col("outcome") == "quarantined").drop("outcome"),
        stored_df.filter(col("outcome") == "accepted").drop(
            "outcome", "failed_columns"
        ),
    )


def _typed_value_sql(field: StructField) -> str:
    """Build SQL that wraps a value in a struct with one field per type, so all columns share a schema."""
    source_type = field.dataType.simpleString()
    target_field = "number" if isinstance(field.dataType, NumericType) else "text"
    target_field = {"bigint": "id", "timestamp_ntz": "time"}.get(
        source_type, target_field
    )
    cast_exprs = [
        f"CAST({quoted(field.name) if name == target_field else 'NULL'} AS {field_type}) AS {name}"
        for name, field_type in _VALUE_FIELD_TYPES.items()
    ]
    return f"struct({', '.join(cast_exprs)})"


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    typed_values = expr(f"array({', '.join(map(_typed_value_sql, df.schema))})")
    cells_df = df.select(posexplode(typed_values).alias("position", "cell")).select(
        "position", "cell.*"
    )
    value_counts_df = cells_df.groupBy(*cells_df.columns).agg(count("*").alias("n"))

    is_null = all_of(map(isnull, _VALUE_FIELD_TYPES))
    is_unusable = coalesce(~is_finite("number"), col("text") == "", lit(False))
    stats_df = value_counts_df.groupBy("position").agg(
        F.sum("n").alias("n_rows"),
        F.sum(when(is_null, col("n"))).alias("n_null"),
        F.sum(when(is_unusable, col("n"))).alias("n_unusable"),
        count_if(~is_null & ~is_unusable).alias("n_distinct"),
        F.min(finite_or_null("number")).alias("min_value"),
        F.max(finite_or_null("number")).alias("max_value"),
    )
    column_rows = [
        (position, table_name, column) for position, column in enumerate(df.columns)
    ]
    columns_df = create_small_dataframe(
        df.sparkSession,
        column_rows,
        "position int, table_name string, column_name string",
    )
    count_columns = ["n_rows", "n_null", "n_unusable", "n_distinct"]
    return (
        columns_df.join(stats_df, "position", "left")
        .drop("position")
        .fillna(0, count_columns)
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's null, unusable (empty, NaN, infinite) and distinct counts, and range.

    Each table is scanned once, and counts are pre-aggregated per distinct value before the shuffle.
    """
    return reduce(
        DataFrame.union, [_profile_table(name, df) for name, df in tables.items()]
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and whether it is non-empty, without reading any columns."""
    count_dfs = [
        df.agg(lit(name).alias("table_name"), count("*").alias("n_rows"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, count_dfs).withColumn("has_rows", col("n_rows") > 0)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of all raw tables as a quick check for empty deliveries."""
    return count_rows({name: read_table(spark, data_dir, name) for name in RAW_TABLES})


def dedup_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the responses without exact duplicates, and report duplicate counts per day received."""
    return count_duplicates_by_day(
        remove_duplicates(
            read_responses(spark, data_dir), new_output_path(spark, "deduplicated")
        )
    )


def conflicting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the submissions that still have multiple versions after deduplication."""
    return find_key_conflicts(read_responses(spark, data_dir))


def quarantine_invalid_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the responses that fail validation, and list their failing columns."""
    quarantined_df, _ = quarantine_invalid(
        read_responses(spark, data_dir), new_output_path(spark, "checked")
    )
    return quarantined_df.select(
        "record_id", "student_id", "received_at", "failed_columns"
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both raw tables before a run."""
    return profile_tables(read_survey_tables(spark, data_dir))
