"""Readers for the raw tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel import filesystem

RESPONSES = "survey_responses"
PROFILES = "stress_profiles"
LANDING = "drop_files"
SESSIONS = "dashboard_sessions"
VIEWS = "dashboard_views"
FORMS = "form_files"
CONFIRMATIONS = "header_confirmations"
RAW_TABLES = (RESPONSES, PROFILES, LANDING, SESSIONS, VIEWS)

# Streaming reads cannot infer a schema, so the two streamed tables declare theirs explicitly.
RESPONSE_SCHEMA = """
    record_id bigint, student_id bigint, user_id bigint, gender string, age int,
    department string, class string, year int, course string, stress_level double,
    sleep_duration double, study_hours double, fill_seconds double, gpa string,
    screen_time string, survey_date string, submit_time string, received_at timestamp_ntz,
    remarks string
"""
LANDING_SCHEMA = """
    file_id bigint, drop_id bigint, file_path string, modified_at timestamp_ntz, content string
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(filesystem.escape_glob(f"{data_dir}/{name}.parquet"))


def arrivals_glob(data_dir: str, name: str) -> str:
    """Return a glob for streaming a table, whether it is a single file or a growing directory."""
    return f"{filesystem.escape_glob(str(data_dir))}/{{{name}.parquet}}"


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the students' survey responses, one row per delivered line."""
    return read_table(spark, data_dir, RESPONSES)


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the counsellors' assessments, one row per delivered line."""
    return read_table(spark, data_dir, PROFILES)


def read_survey_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in (RESPONSES, PROFILES)}


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table, one row per file. A drop is one source folder sent by one campus."""
    return read_table(spark, data_dir, LANDING)


def read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dashboard sessions, including the CSV text of any upload."""
    return read_table(spark, data_dir, SESSIONS)


def read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dashboard's saved filter selections."""
    return read_table(spark, data_dir, VIEWS)


def read_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the online form exports, one CSV file per row, with full questions as headers."""
    return read_table(spark, data_dir, FORMS)


def read_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of user-confirmed mappings from form export fields to standard names."""
    return read_table(spark, data_dir, CONFIRMATIONS)
