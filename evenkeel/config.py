"""Shared constants and accessors for the Spark session settings used by the jobs.

Behaviour is driven by column names: if a table lacks one of these columns, the corresponding join,
bucketing, filter or mean is skipped.
"""

import re
from fractions import Fraction

from pyspark.sql import SparkSession

# Input files required in every source folder.
PRIMARY_FILE = "stress_dataset.csv"
SECONDARY_FILE = "stressleveldataset.csv"
REQUIRED_FILES = (PRIMARY_FILE, SECONDARY_FILE)

# Tables written by the transform step and published by the load step.
CURATED_STUDENT = "curated_student"
CURATED_STRESS_LEVELS = "curated_stress_levels"
MASTER_TABLE = "master_table"
PUBLISHED_TABLES = (CURATED_STUDENT, CURATED_STRESS_LEVELS, MASTER_TABLE)

# Candidate join keys for the two input files, in priority order.
JOIN_KEYS = ("student_id", "id", "user_id", "uid", "record_id", "stress_level")

# Quantile bucketing: input and output columns, boundary quantiles, and labels in ascending order.
LEVEL_COLUMN = "stress_level"
BUCKET_COLUMN = "stress_bucket"
BUCKET_QUANTILES = (Fraction(33, 100), Fraction(66, 100))
BUCKET_LABELS = ("low", "moderate", "high")
# Maximum rank error of a bucket boundary in the transform step, as a fraction of the value count.
QUANTILE_RELATIVE_ERROR = 0.05

# Column holding each row's ingestion timestamp.
INGESTED_AT_COLUMN = "ingested_at"

# Column name keywords that suggest a date or timestamp type.
TEMPORAL_HINTS = ("date", "time")

# Dashboard settings: filters in display order, aliases of averaged columns, and chart sizes.
FACETS = ("gender", "department", "class", "year", "course", "stress_bucket")
MEAN_ALIASES = {
    "stress_level": "avg_stress",
    "sleep_duration": "avg_sleep",
    "study_hours": "avg_study",
}
HISTOGRAM_BINS = 30
PREVIEW_ROWS = 200

# Continuous response measures and counsellor-assessed factors.
MEASURES = ("stress_level", "sleep_duration", "study_hours", "fill_seconds")
FACTORS = (
    "anxiety_score",
    "sleep_quality",
    "study_load",
    "peer_pressure",
    "social_support",
    "money_worry",
)

# Manually entered columns and the types that their valid values are cast to.
MANUAL_ENTRY_TYPES = {
    "gpa": "double",
    "screen_time": "double",
    "resting_pulse": "double",
    "form_version": "double",
    "survey_date": "date",
    "assessed_date": "date",
    "submit_time": "timestamp",
}

HOT_KEY_SETTING = "spark.evenkeel.hotKeyRows"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at or below which a key is not worth splitting across tasks."""
    return int(spark.conf.get(HOT_KEY_SETTING, "2000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")
