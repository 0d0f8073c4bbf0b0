"""Build one curated table from form exports, using manually confirmed column mappings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    max_by,
    size,
    struct,
    transform,
    when,
)

from evenkeel.config import (
    BUCKET_COLUMN,
    LEVEL_COLUMN,
    MEAN_ALIASES,
    INGESTED_AT_COLUMN,
)
from evenkeel.functions.cells import as_number, canonical_number
from evenkeel.operators.buckets import bucket, compute_group_cuts
from evenkeel.operators.skew import lookup_join
from evenkeel.plans.transform import now
from evenkeel.sources.csv_documents import CsvDocuments, align_fields_to_header
from evenkeel.sources.tables import read_confirmations, read_forms
from evenkeel.workspace import materialize, new_output_path, store

TEXT_COLUMNS = ("student_id", "gender", "department", "class", "year", "course")
NUMBER_COLUMNS = tuple(MEAN_ALIASES)


def get_confirmed_positions(confirmations: DataFrame) -> DataFrame:
    """Return a ``positions`` struct per file with the first zero-based index of each standard name.

    Only the latest confirmation of a field is used, even if it clears the mapping.
    """
    grouped_by_field = confirmations.filter(col("position") > 0).groupBy(
        "file_id", "position"
    )
    latest_names_df = grouped_by_field.agg(
        max_by("confirmed_name", "confirmation_id").alias("name")
    )
    first_positions = [
        F.min(when(col("name") == name, col("position") - 1)).alias(name)
        for name in (*TEXT_COLUMNS, *NUMBER_COLUMNS)
    ]
    return latest_names_df.groupBy("file_id").agg(
        struct(*first_positions).alias("positions")
    )


def _deduplicate_records(forms: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Deduplicate each file's records and select the mapped columns.

    Only numeric columns are compared by numeric value. All others are compared as text.
    """
    files_df = forms.join(get_confirmed_positions(confirmations), "file_id", "left")
    records_df = CsvDocuments(files_df, ["file_id", "positions"]).records(width=size)
    positions = col("positions")

    def normalize_cell(cell: Column, index: Column) -> Column:
        is_numeric_column = index.isin(*(positions[name] for name in NUMBER_COLUMNS))
        return when(is_numeric_column, canonical_number(cell)).otherwise(cell)

    cells = transform(
        align_fields_to_header(col("fields"), col("width")), normalize_cell
    ).alias("cells")
    deduped_df = records_df.select("file_id", "positions", cells).distinct()
    return deduped_df.select(
        "file_id",
        *(get("cells", positions[name]).alias(name) for name in TEXT_COLUMNS),
        *(
            as_number(get("cells", positions[name])).alias(name)
            for name in NUMBER_COLUMNS
        ),
    )


def curate_forms(
    forms: DataFrame, confirmations: DataFrame, run_time: datetime
) -> DataFrame:
    """Deduplicate form records, bucket them by per-file cut points and add an ingestion timestamp.

    A file with no confirmations yields rows of nulls, and an empty file yields no rows.
    """
    deduped_df = materialize(_deduplicate_records(forms, confirmations))
    level_counts_df = materialize(
        deduped_df.groupBy("file_id", LEVEL_COLUMN).agg(count("*").alias("n_rows"))
    )
    cuts_df = compute_group_cuts(
        level_counts_df, ["file_id"], LEVEL_COLUMN, "n_rows"
    ).select("file_id", "cut_low", "cut_high")
    label = bucket(LEVEL_COLUMN, col("cut_low"), col("cut_high")).alias(BUCKET_COLUMN)
    joined_df = lookup_join(deduped_df, materialize(cuts_df), ["file_id"])
    return joined_df.select(
        *deduped_df.columns, label, lit(run_time).alias(INGESTED_AT_COLUMN)
    )


def curate_confirmed_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all form exports to one table with confirmed column names and stress level buckets."""
    curated_df = curate_forms(
        read_forms(spark, data_dir), read_confirmations(spark, data_dir), now()
    )
    return store(curated_df, f"{new_output_path(spark, 'forms')}/curated_forms").drop(
        INGESTED_AT_COLUMN
    )
