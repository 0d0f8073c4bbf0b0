"""Ingest landed files incrementally, tracking content hashes so that none is loaded twice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, struct, when, year
from pyspark.sql.types import StructType

from evenkeel.operators.skew import lookup_join
from evenkeel.sources.landing import is_top_level_csv
from evenkeel.sources.stored import BatchTable, collect_distinct_values
from evenkeel.sources.tables import read_landing
from evenkeel.workspace import cached, new_output_path, store

_CONTENT_COLUMNS = ("file_id", "drop_id", "file_path", "modified_at", "content")


class FileLedger:
    """Maintains the ``ledger`` (every file seen) and ``content`` (deduplicated contents) tables.

    A run reads only runs with lower IDs and overwrites its own partition in both tables, so
    retrying an interrupted run creates no duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str, landing_schema: StructType):
        file_id_type = landing_schema["file_id"].dataType
        ledger_schema = StructType(
            [landing_schema["file_id"], landing_schema["drop_id"]]
        ).add("status", "string")
        ledger_schema = ledger_schema.add("original_file_id", file_id_type).add(
            "sha256", "string"
        )
        self.ledger = BatchTable(spark, f"{folder}/ledger", ledger_schema)
        self.content = BatchTable(
            spark,
            f"{folder}/content",
            StructType([landing_schema[name] for name in _CONTENT_COLUMNS]),
        )

    def _judge(self, digests_df: DataFrame, run_id: int) -> DataFrame:
        """Build a run's ledger entries. The earliest file with a given hash is the original."""
        previously_ingested_df = self.ledger.read(before=run_id).filter(
            col("status") == "ingested"
        )
        candidates_df = digests_df.select(
            "sha256", lit(True).alias("is_new"), "modified_at", "file_id"
        ).union(
            previously_ingested_df.select("sha256", lit(False), lit(None), "file_id")
        )
        first_file_id = F.min(struct("is_new", "modified_at", "file_id"))["file_id"]
        files_df = lookup_join(
            digests_df,
            candidates_df.groupBy("sha256").agg(first_file_id.alias("original")),
            ["sha256"],
        )
        is_empty = col("empty")
        original_file_id = col("original")
        status = when(is_empty, "empty").when(
            original_file_id == col("file_id"), "ingested"
        )
        return files_df.select(
            "file_id",
            "drop_id",
            status.otherwise("duplicate").alias("status"),
            when(~is_empty, original_file_id).alias("original_file_id"),
            "sha256",
        )

    def ingest(self, files_df: DataFrame, run_id: int) -> None:
        """Record files not yet in the ledger as ``ingested``, ``duplicate`` or ``empty``."""
        digests_df = files_df.select(
            "file_id",
            "drop_id",
            "modified_at",
            sha2("content", 256).alias("sha256"),
            (col("content") == "").alias("empty"),
        ).join(self.ledger.read(before=run_id), "file_id", "anti")
        with cached(digests_df), cached(self._judge(digests_df, run_id)) as entries_df:
            ingested_df = entries_df.filter(col("status") == "ingested")
            # Write the content first so the ledger never references content that is not stored.
            self.content.append(
                files_df.select(*_CONTENT_COLUMNS).join(ingested_df, "file_id", "semi"),
                run_id,
            )
            self.ledger.append(entries_df, run_id)


def ingest_by_month(landing_df: DataFrame, folder: str) -> FileLedger:
    """Ingest the top-level CSV files in one run per arrival month, with run ID ``yyyyMM``."""
    month = year("modified_at") * 100 + F.month("modified_at")
    arrivals_df = store(
        landing_df.filter(is_top_level_csv()).withColumn("run", month),
        f"{folder}/arrivals",
        ["run"],
    )
    tables = FileLedger(landing_df.sparkSession, folder, landing_df.schema)
    for run_id in sorted(collect_distinct_values(arrivals_df, "run")):
        tables.ingest(arrivals_df.filter(col("run") == run_id), run_id)
    return tables


def ingest_new_files_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed files month by month and return the ledger."""
    return ingest_by_month(
        read_landing(spark, data_dir), new_output_path(spark, "ledger")
    ).ledger.read()
