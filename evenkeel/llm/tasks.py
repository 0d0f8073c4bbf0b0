"""Helpers for passing documents to Python workers in size-bounded slices of Arrow batches."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from evenkeel.config import get_shuffle_partitions
from evenkeel.functions.columns import named
from evenkeel.workspace import materialize, session_settings

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 1 << 20
# Split even a small corpus into this many partitions so the work is spread across tasks.
MIN_PARTITIONS = 64
# Cap the task count, since Spark tracks state for every task in a stage.
MAX_TASKS = 500_000
_BYTES_PER_ROW = 64
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def utf8(text: str | Column = "text") -> Column:
    """Convert a text column to binary that is always valid UTF-8 and never null."""
    return make_valid_utf8(coalesce(named(text), lit(""))).cast("binary")


def document_key(*content_cols: str) -> Column:
    """Build a non-null key that distinguishes documents even when ids are null or duplicated.

    The struct fields are declared nullable to match the materialized schema. Otherwise, joining to
    a materialized key would add a cast and reshuffle documents already partitioned by this key.
    """
    hash_inputs = (
        expr for name in (*content_cols, "text") for expr in (isnull(name), col(name))
    )
    key = struct(col("doc_id"), xxhash64(*hash_inputs))
    return key.cast("struct<doc_id: bigint, content: bigint>")


def temp_column_name(table: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing = {name.lower() for name in table.columns}
    return next(name for i in count() if (name := f"_work_{i}") not in existing)


def settle(table: DataFrame, **options: str) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up the shuffle files used to build it."""
    with session_settings(table.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(table, **options)


def _cuts(texts: pa.Array, max_bytes: int) -> Iterable[tuple[int, int]]:
    """Split rows into consecutive ranges of at most ``max_bytes``, excluding each first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, dtype=np.int64
    )
    return pairwise(
        [
            0,
            *(np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1).tolist(),
            len(texts),
        ]
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``max_bytes`` in ``column``, which must be non-null."""
    return (
        batch[start:end]
        for batch in filter(len, batches)
        for start, end in _cuts(batch[column], max_bytes)
    )


def make_text_udf(
    func: Callable[[list[bytes]], pa.Array | list | np.ndarray],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[str | Column], Column]:
    """Create an Arrow UDF from a function that maps a slice of texts to one value per text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            func(texts[start:end].to_pylist())
            for start, end in _cuts(texts, slice_bytes)
        ]
        return pa.concat_arrays(
            [
                (
                    chunk.cast(arrow_type)
                    if isinstance(chunk, pa.Array)
                    else pa.array(chunk, arrow_type)
                )
                for chunk in chunks
            ]
        )

    udf = arrow_udf(apply, spark_type)
    return lambda text: udf(utf8(text))


def map_text_slices(
    df: DataFrame,
    func: Callable[[list[bytes], pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice's texts and record batch, and return the rows it produces."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in slice_batches(batches, "text", slice_bytes):
            yield func(batch_slice["text"].to_pylist(), batch_slice)

    return df.withColumn("text", utf8()).mapInArrow(apply, schema)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row as a tuple, for row-by-row processing."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def make_arrow_mapper(
    make_rows: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], schema: str
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adapt a tuple generator for ``mapInArrow``, emitting batches of about ``SLICE_BYTES``."""
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in make_rows(batches):
            buffer.append(row)
            buffer_size += _BYTES_PER_ROW + sum(
                len(value) for value in row if isinstance(value, str)
            )
            if buffer_size >= SLICE_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))

    return apply


def repartition_and_group(df: DataFrame, key: str, num_tasks: int) -> GroupedData:
    """Group rows by ``key``, using an explicit partition count that Spark will not coalesce."""
    return df.repartition(min(num_tasks, MAX_TASKS), key).groupBy(key)


class Parts(NamedTuple):
    """The number of logical hash partitions and the number of Spark tasks that process them."""

    count: int
    tasks: int

    @classmethod
    def for_load(
        cls, spark: SparkSession, total_load: int, load_per_task: int
    ) -> "Parts":
        """Scale the partition and task counts with the total load to bound the load per task."""
        required_tasks = math.ceil(total_load / load_per_task)
        num_partitions = max(required_tasks, MIN_PARTITIONS)
        return cls(
            num_partitions,
            min(
                max(required_tasks, get_shuffle_partitions(spark)),
                num_partitions,
                MAX_TASKS,
            ),
        )

    def group(self, df: DataFrame) -> GroupedData:
        """Group rows by ``part``, assigned to tasks round-robin because hashing would skew them."""
        with_task_id = df.withColumn("task", (col("part") % self.tasks).cast("int"))
        return with_task_id.repartitionById(self.tasks, "task").groupBy("task", "part")


def to_struct_lists(offsets: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Build one list of structs for each range of rows delimited by ``offsets``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)
