"""Helpers for reading file streams and writing their micro-batches to stored tables.

Spark checkpoints a stream's progress and, on restart, replays the unfinished batch with the same
rows and batch ID. All sinks here are idempotent, so no row is lost or counted twice. No stream
uses a watermark, so late data is always processed.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from evenkeel.sources import tables

_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under a path, including files with old modification times."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def read_responses_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    path = tables.arrivals_glob(data_dir, tables.RESPONSES)
    return read_parquet_stream(spark, path, tables.RESPONSE_SCHEMA, files_per_batch)


def read_landing_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    path = tables.arrivals_glob(data_dir, tables.LANDING)
    return read_parquet_stream(spark, path, tables.LANDING_SCHEMA, files_per_batch)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this block, unless a provider is set."""
    if spark.conf.get(_PROVIDER_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_PROVIDER_SETTING, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_PROVIDER_SETTING)


def follow(
    stream_df: DataFrame,
    folder: str,
    on_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Process all available data, or run until stopped if ``every`` is set (e.g. ``"1 minute"``).

    The checkpoint is stored in ``folder``, and the next call with that folder resumes from it.
    """
    session_aqe = stream_df.sparkSession.conf.get(_ADAPTIVE_SETTING)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution for stateful streams, but table writes need it.
        session = batch_df.sparkSession
        stream_aqe = session.conf.get(_ADAPTIVE_SETTING)
        session.conf.set(_ADAPTIVE_SETTING, session_aqe)
        try:
            on_batch(batch_df, batch_id)
        finally:
            session.conf.set(_ADAPTIVE_SETTING, stream_aqe)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/progress"
    )
    query = writer.foreachBatch(process_batch).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
