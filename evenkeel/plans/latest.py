"""Upsert batches into a table that holds the latest version of each submission."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, year
from pyspark.sql.types import StructType

from evenkeel.sources.layered import LayeredTable
from evenkeel.sources.stored import BatchTable, collect_distinct_values
from evenkeel.sources.tables import read_responses
from evenkeel.workspace import run_concurrently, new_output_path, store

RECORD_KEY = "record_id"

# Versions of a submission are ordered by these columns, in priority order. Nulls sort lowest.
VERSION_COLUMNS = (
    "received_at",
    "stress_level",
    "sleep_duration",
    "study_hours",
    "student_id",
    "course",
)


def _get_latest_versions(df: DataFrame) -> DataFrame:
    grouped_by_key = df.groupBy(RECORD_KEY)
    return grouped_by_key.agg(F.max(struct(*VERSION_COLUMNS)).alias("latest")).select(
        RECORD_KEY, "latest.*"
    )


class LatestResponses:
    """Maintains the ``latest`` (one row per submission) and ``rejected`` (null ID) tables.

    The highest version is kept regardless of arrival order. Merges are therefore idempotent and
    order-independent, and unfinished batches can simply be retried after a failure. Each merge
    writes only its own batch.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self._spark = spark
        latest_schema = StructType(
            [schema[name] for name in (RECORD_KEY, *VERSION_COLUMNS)]
        )
        self.latest = LayeredTable(
            spark, f"{folder}/latest", latest_schema, _get_latest_versions
        )
        self.rejected = BatchTable(spark, f"{folder}/rejected", schema)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(col(RECORD_KEY).isNotNull()).select(
            RECORD_KEY, *VERSION_COLUMNS
        )
        run_concurrently(
            self._spark,
            lambda: self.latest.add(_get_latest_versions(valid_df)),
            lambda: self.rejected.append(
                batch_df.filter(col(RECORD_KEY).isNull()), batch_id
            ),
        )


def upsert_by_month(responses: DataFrame, folder: str) -> LatestResponses:
    """Upsert responses in one batch per arrival month, with ID ``yyyyMM`` (0 for a null month).

    The input is partitioned in a single pass, so each merge reads only its own batch.
    """
    month = coalesce(year("received_at") * 100 + F.month("received_at"), lit(0))
    batches_df = store(
        responses.withColumn("delivery", month), f"{folder}/deliveries", ["delivery"]
    )
    tables = LatestResponses(responses.sparkSession, folder, responses.schema)
    for batch_id in sorted(collect_distinct_values(batches_df, "delivery")):
        tables.merge(
            batches_df.filter(col("delivery") == batch_id).drop("delivery"), batch_id
        )
    return tables


def upsert_latest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all responses month by month into an empty table and return it."""
    return upsert_by_month(
        read_responses(spark, data_dir), new_output_path(spark, "latest")
    ).latest.read()
