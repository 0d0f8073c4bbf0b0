"""Scratch storage for intermediate tables, and helpers for writing and reading back tables.

Intermediate results are written to the shared directory set by ``spark.checkpoint.dir``, so they
survive executor loss.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from queue import Empty, SimpleQueue
from threading import Thread
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel import filesystem
from evenkeel.functions.columns import named

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OBSERVATION_SECONDS = 10

Result = TypeVar("Result")

_scratch_folders: dict[str, str] = {}
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@cache
def _create_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="evenkeel-", ignore_cleanup_errors=True)


def get_local_folder() -> Path:
    """Return a local temp directory that lasts until the process exits. Not for cluster use."""
    return Path(_create_temp_folder().name)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run as threads in the driver, which excludes ``local-cluster``."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach; a temporary one only in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return str(get_local_folder())


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for a job with no output location."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_scratch_folder(spark: SparkSession) -> str:
    """Return this process's directory for intermediate tables, which is deleted on exit."""
    parent = get_shared_folder(spark)
    if parent not in _scratch_folders:
        folder = f"{parent}/scratch-{uuid.uuid4().hex}"
        filesystem.create_temp_dir(spark, folder)
        _scratch_folders[parent] = folder
    return _scratch_folders[parent]


def store(
    table: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Overwrite ``path`` with a Parquet table and return a DataFrame that reads it back."""
    writer = table.write.options(partitionOverwriteMode="static", **options)
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    stored_df = table.sparkSession.read.schema(table.schema).parquet(
        filesystem.escape_glob(path)
    )
    return stored_df.select(*map(named, table.columns)) if partition_by else stored_df


def materialize(table: DataFrame, **options: str) -> DataFrame:
    """Write a DataFrame to scratch storage so it is computed only once and its size is known."""
    path = f"{_get_scratch_folder(table.sparkSession)}/{uuid.uuid4().hex}"
    stored_df = store(table, path, **options)
    _scratch_tables[stored_df] = path
    return stored_df


def materialize_with_metrics(
    table: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass.

    Spark delivers observed metrics through a listener event, which may be dropped under load. On
    timeout, the metrics are recomputed from the stored table.
    """
    observation = Observation()
    metrics_queue = SimpleQueue()
    aliased_aggregates = (
        aggregate.alias(str(index)) for index, aggregate in enumerate(aggregates)
    )
    stored_df = materialize(table.observe(observation, *aliased_aggregates))
    Thread(target=lambda: metrics_queue.put(observation.get), daemon=True).start()
    try:
        metrics = metrics_queue.get(timeout=OBSERVATION_SECONDS).values()
    except Empty:
        metrics = None
    return stored_df, list(metrics or stored_df.agg(*aggregates).first())


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files behind DataFrames returned by ``materialize``. Do not read them afterwards.

    Other DataFrames are ignored.
    """
    for table in tables:
        if path := _scratch_tables.pop(table, None):
            filesystem.remove_temp_dir(table.sparkSession, path)


@contextmanager
def session_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Override session config values within a block and restore them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a block. Lost partitions are recomputed."""
    if table.is_cached:
        yield table
        return
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
