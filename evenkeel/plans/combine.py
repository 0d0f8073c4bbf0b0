"""Combine the responses from all landed primary files into one table with an explicit schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from evenkeel.config import PRIMARY_FILE
from evenkeel.functions.cells import PARSERS
from evenkeel.functions.names import STANDARD_NORMALIZER
from evenkeel.sources.csv_documents import CsvDocuments
from evenkeel.sources.landing import file_key
from evenkeel.sources.tables import read_landing
from evenkeel.workspace import new_output_path, store

RESPONSE_COLUMNS = {
    "student_id": "string",
    "gender": "string",
    "department": "string",
    "age": "double",
    "stress_level": "double",
    "sleep_duration": "double",
    "study_hours": "double",
    "survey_date": "date",
}


def combine_files(
    files_df: DataFrame, column_types: Mapping[str, str] = RESPONSE_COLUMNS
) -> DataFrame:
    """Return one row per CSV record, matching columns by normalized header name in any order."""
    raw_df = CsvDocuments(files_df, ["file_id"]).columns(
        list(column_types), STANDARD_NORMALIZER
    )
    parsed_columns = {
        name: PARSERS[dtype](name)
        for name, dtype in column_types.items()
        if dtype != "string"
    }
    return raw_df.withColumns(parsed_columns).select(
        "file_id", "record_no", *column_types
    )


def csv_read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records from all primary files to one Parquet table and return it."""
    primary_files_df = read_landing(spark, data_dir).filter(file_key() == PRIMARY_FILE)
    return store(combine_files(primary_files_df), new_output_path(spark, "responses"))
