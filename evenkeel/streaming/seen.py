"""Streaming deduplication with state that never expires."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import DateType, LongType, StructField, StructType

from evenkeel.functions.columns import to_day, isin_null_safe, named
from evenkeel.operators.dedup import FINGERPRINT_COLUMNS, deduplicate_with_counts
from evenkeel.sources.layered import LayeredTable
from evenkeel.sources.stored import BatchTable, collect_distinct_values

_DAY_COLUMN = "arrival_day"
_STATE_SCHEMA = StructType(
    [
        StructField(_DAY_COLUMN, DateType()),
        *(StructField(name, LongType()) for name in (*FINGERPRINT_COLUMNS, "batch")),
    ]
)


class DeduplicatingSink:
    """A sink that appends each distinct row of a stream to a stored table exactly once.

    State is a second table of row fingerprints, compacted as it grows so that each batch opens
    few files regardless of how many batches preceded it. Duplicates share the same
    ``received_at``, so only state for the days in the batch is read. Unlike streaming
    ``dropDuplicates``, this aggregates duplicates before the shuffle, so a heavily duplicated row
    does not overload a single task.

    Args:
        df: The stream, or any DataFrame with the same columns.
        keep: Columns to store for each row.
        stamp: Optional name of a column to populate with the ingestion timestamp.
    """

    def __init__(
        self, df: DataFrame, path: str, *keep: str | Column, stamp: str | None = None
    ):
        self._keep = [*map(named, keep), to_day("received_at").alias(_DAY_COLUMN)]
        self._stamp = {stamp: current_timestamp()} if stamp else {}
        self._table = BatchTable(
            df.sparkSession, path, self._distinct(df).withColumns(self._stamp).schema
        )
        self._memory = LayeredTable(
            df.sparkSession,
            f"{path}.seen",
            _STATE_SCHEMA,
            lambda layers_df: layers_df,
            order=[_DAY_COLUMN],
        )

    def _distinct(self, df: DataFrame) -> DataFrame:
        return deduplicate_with_counts(df, *self._keep).drop("n_copies")

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the distinct rows not seen in any earlier batch."""
        new_df = self._distinct(batch_df)
        if batch_id > 0:
            days = collect_distinct_values(batch_df, to_day("received_at"))
            seen_df = self._memory.read().filter(
                isin_null_safe(_DAY_COLUMN, days) & (col("batch") < batch_id)
            )
            new_df = new_df.join(seen_df, list(FINGERPRINT_COLUMNS), "anti").select(
                *map(named, new_df.columns)
            )
        appended_df = self._table.append(new_df.withColumns(self._stamp), batch_id)
        self._memory.add(appended_df.withColumn("batch", lit(batch_id).cast("bigint")))
        return appended_df

    def read(self) -> DataFrame:
        return self._table.read().drop(_DAY_COLUMN, *FINGERPRINT_COLUMNS)
