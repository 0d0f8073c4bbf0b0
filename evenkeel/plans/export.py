"""Export the master table as CSV files that can be uploaded to the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.operators.dedup import select_distinct_rows
from evenkeel.operators.enrich import enrich
from evenkeel.sources.csv_files import read_export, write_export
from evenkeel.sources.tables import read_profiles, read_responses
from evenkeel.workspace import materialize, new_output_path

RESPONSE_COLUMNS = (
    "record_id",
    "student_id",
    "gender",
    "department",
    "class",
    "year",
    "course",
    "stress_level",
    "sleep_duration",
    "study_hours",
    "remarks",
)
PROFILE_COLUMNS = ("student_id", "anxiety_score", "stress_level")


def export_master(
    responses: DataFrame, profiles: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the export at ``output_dir`` and return the records read back from it."""
    master_df = enrich(
        select_distinct_rows(responses, *RESPONSE_COLUMNS),
        materialize(select_distinct_rows(profiles, *PROFILE_COLUMNS)),
        left_keys=responses,
    )
    write_export(master_df, output_dir)
    return read_export(responses.sparkSession, output_dir, master_df.schema)


def export_master_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master table as CSV and read it back to show that the round trip is lossless."""
    responses = read_responses(spark, data_dir)
    profiles = read_profiles(spark, data_dir)
    return export_master(responses, profiles, new_output_path(spark, "export"))
