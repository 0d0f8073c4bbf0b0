"""Plain Parquet tables with crash-safe incremental writes.

Any Parquet reader can read these tables. Each supports a single writer at a time.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from evenkeel import filesystem
from evenkeel.functions.columns import isin_null_safe, named
from evenkeel.workspace import create_small_dataframe, store


def collect_distinct_values(df: DataFrame, column: str | Column) -> list:
    """Collect the distinct values of a low-cardinality column, such as a day or a month."""
    return [value for (value,) in df.select(column).distinct().collect()]


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not filesystem.exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    return (
        spark.read.schema(schema)
        .parquet(filesystem.escape_glob(path))
        .select(*map(named, schema.names))
    )


class BatchTable:
    """An append-only table partitioned by batch ID.

    A retried batch overwrites its own partition, so each row is appended exactly once.
    """

    BATCH = "batch"

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = path
        self._schema = StructType(list(schema)).add(self.BATCH, "long")

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return its rows as read back from storage."""
        return store(df, f"{self._path}/{self.BATCH}={batch_id}")

    def read(self, before: int | None = None) -> DataFrame:
        df = _read_parquet(self._spark, self._path, self._schema)
        return (df if before is None else df.filter(col(self.BATCH) < before)).drop(
            self.BATCH
        )


class PartitionedTable:
    """A table partitioned by one column and updated by dynamic partition overwrite.

    Spark overwrites a partition by deleting it and moving the new one in, so a crash in between
    would lose rows. New data is therefore staged in ``<path>.pending`` first, and an interrupted
    overwrite is replayed from there before the table is next used.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, column: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._column = column
        self._pending = f"{path}.pending/rows"
        self._unfinished = f"{path}.pending/unfinished.json"

    def exists(self) -> bool:
        return filesystem.exists(self._spark, self._path)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        self._finish()
        df = _read_parquet(self._spark, self._path, self._schema)
        return (
            df
            if partitions is None
            else df.filter(isin_null_safe(self._column, partitions))
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which may be derived from this table."""
        self._finish()
        if not self.exists():
            self._overwrite(df)
            return
        pending_df = store(df, self._pending)
        filesystem.write_json(self._spark, self._unfinished, True)
        self._apply(pending_df)

    def _finish(self) -> None:
        if filesystem.read_json(self._spark, self._unfinished):
            self._apply(_read_parquet(self._spark, self._pending, self._schema))

    def _apply(self, pending_df: DataFrame) -> None:
        self._overwrite(pending_df)
        filesystem.write_json(self._spark, self._unfinished, False)

    def _overwrite(self, df: DataFrame) -> None:
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        writer = df.hint("rebalance", self._column).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._path, mode="overwrite", partitionBy=self._column)
