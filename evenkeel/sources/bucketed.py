"""Tables bucketed by join key, so that Spark can join them without a shuffle."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from evenkeel import filesystem
from evenkeel.functions.columns import isin_null_safe, named, quoted

BUCKET_COLUMN = "_bucket"
_BATCH = "_batch"


@dataclass(frozen=True)
class BucketedTable:
    """A table written incrementally in numbered batches, each with one sorted file per bucket.

    Spark gets bucketing metadata only from its catalog, so reading registers an external table.
    The data files persist independently of the catalog.

    Attributes:
        name: the catalog table name. Tables that differ in any other attribute must not share it.
    """

    spark: SparkSession
    path: str
    name: str
    schema: StructType
    keys: Sequence[str]
    buckets: int

    def bucket(self) -> Column:
        """Return the bucket ID expression, matching Spark's writer and hash partitioning."""
        return pmod(F.hash(*map(named, self.keys)), lit(self.buckets))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any previous attempt with the same batch ID."""
        bucketed_df = df.select(
            *map(named, self.schema.names), self.bucket().alias(BUCKET_COLUMN)
        )
        writer = bucketed_df.repartition(self.buckets, *map(named, self.keys)).write
        writer = (
            writer.partitionBy(BUCKET_COLUMN)
            .bucketBy(self.buckets, *self.keys)
            .sortBy(*self.keys)
        )
        batch_path = filesystem.qualify_path(
            self.spark, f"{self.path}/{_BATCH}={batch_id}"
        )
        try:
            writer.options(
                path=batch_path, partitionOverwriteMode="static"
            ).saveAsTable(f"{self.name}_batch", "parquet", "overwrite")
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}_batch")

    def read(
        self, max_batch_id: int, bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read all batches up to and including ``max_batch_id``, with their ``BUCKET_COLUMN``.

        Partition pruning ensures that only files of the requested batches and buckets are opened.
        """
        keys_sql = ", ".join(map(quoted, self.keys))
        location = filesystem.qualify_path(self.spark, self.path)
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} "
            f"({self.schema.toNullable().toDDL()}, {_BATCH} int, {BUCKET_COLUMN} int) USING parquet "
            f"PARTITIONED BY ({_BATCH}, {BUCKET_COLUMN}) "
            f"CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql}) INTO {self.buckets} BUCKETS "
            f"LOCATION '{escaped_location}'"
        )
        if max_batch_id:
            self.spark.catalog.recoverPartitions(self.name)
        df = (
            self.spark.table(self.name).filter(col(_BATCH) <= max_batch_id).drop(_BATCH)
        )
        return (
            df
            if bucket_ids is None
            else df.filter(isin_null_safe(BUCKET_COLUMN, bucket_ids))
        )
