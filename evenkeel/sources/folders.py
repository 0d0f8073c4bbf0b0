"""Distributed file listing and copying with Spark, for any number of files of any size."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    substr,
)

from evenkeel import filesystem
from evenkeel.sources import task_files
from evenkeel.sources.task_files import (
    copy_range,
    finish_copy,
    flat_map_rows,
    list_folder,
)
from evenkeel.workspace import materialize, materialize_with_metrics

RANGE_BYTES = 128 << 20
# Each file or folder needs a few file system requests, so limit the number handled per task.
ENTRIES_PER_TASK = 2000


def distribute_work(
    df: DataFrame, num_tasks: int, *partition_cols: str | Column
) -> DataFrame:
    """Repartition small but expensive rows that Spark would otherwise process in a single task."""
    return df.repartition(
        max(num_tasks, df.sparkSession.sparkContext.defaultParallelism), *partition_cols
    )


def list_files(spark: SparkSession, root: str, depth: int | None = None) -> DataFrame:
    """Recursively list the files in a folder, including hidden and empty ones, without opening any.

    The tree is traversed breadth-first, with each level's folders distributed across tasks. File
    systems cannot split a folder's listing, so each folder is listed by a single task. Folders
    whose names start with ``.`` or ``_`` hold other tools' internal files and are skipped.

    Args:
        depth: maximum number of folder levels to descend; unlimited by default.

    Returns:
        ``folder`` (relative to the root, with a trailing slash unless empty), ``name``,
        ``size_bytes``, ``modified_ns`` (since the Unix epoch) and the full ``path``.
    """
    if not filesystem.exists(spark, root):
        raise FileNotFoundError(root)
    base_path = filesystem.qualify_path(spark, root).rstrip("/") + "/"
    is_visible_folder = ~col("is_file") & ~col("name").rlike(r"\A[._]")
    folders_df = spark.range(1, numPartitions=1).select(lit("").alias("folder"))
    files_by_depth = []
    while True:
        entries_df = flat_map_rows(
            folders_df,
            lambda folder: list_folder(base_path + folder),
            "name string, is_file boolean, size_bytes bigint, modified_ns bigint",
        )
        entries_df, (n_folders,) = materialize_with_metrics(
            entries_df, count_if(is_visible_folder)
        )
        files_by_depth.append(entries_df.filter("is_file").drop("is_file"))
        if not n_folders or len(files_by_depth) - 1 == depth:
            files_df = reduce(DataFrame.union, files_by_depth)
            return files_df.withColumn("path", concat(lit(base_path), "folder", "name"))
        subfolder = concat("folder", "name", lit("/")).alias("folder")
        folders_df = distribute_work(
            entries_df.filter(is_visible_folder).select(subfolder),
            n_folders // ENTRIES_PER_TASK,
        )


def copy_files(
    files_df: DataFrame, output_dir: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Copy files byte for byte, and return each ``target`` with the ``crc32`` of its copy.

    Tasks copy byte ranges in parallel into a hidden staging file, buffering one megabyte at a time.
    Files are renamed to their targets only after all are complete, so readers never see a partial
    copy and an interrupted run can safely be retried. The job fails if a source changes mid-copy.

    On a mounted file system, the source's modification time is preserved. Other file systems
    support neither positional writes nor setting that time through Arrow, so each file is streamed
    by a single task.

    Args:
        files_df: ``path``, ``size_bytes`` and ``modified_ns`` from ``list_files``, and a unique
            ``target`` path relative to ``output_dir``.
    """
    base_path = (
        filesystem.qualify_path(files_df.sparkSession, output_dir).rstrip("/") + "/"
    )
    file_size = col("size_bytes")
    range_size = (
        lit(range_bytes).cast("bigint")
        if task_files.is_os_path(base_path)
        else file_size + 1
    )
    ranges_df = files_df.select(
        col("path").alias("source"),
        concat(lit(base_path), "target").alias("target"),
        file_size,
        "modified_ns",
        explode(sequence(lit(0), greatest(file_size - 1, lit(0)), range_size)).alias(
            "start"
        ),
    ).withColumn("end", least(col("start") + range_size, file_size))
    ranges_df, (n_ranges, total_bytes) = materialize_with_metrics(
        ranges_df, count("*"), F.sum(col("end") - col("start"))
    )
    num_tasks = n_ranges // ENTRIES_PER_TASK

    repartitioned_df = distribute_work(
        ranges_df, num_tasks + (total_bytes or 0) // RANGE_BYTES, "target", "start"
    )
    copied_ranges_df = flat_map_rows(repartitioned_df, copy_range, "crc_share bigint")
    checksums_df = copied_ranges_df.groupBy("target", file_size, "modified_ns").agg(
        bit_xor("crc_share").alias("crc32")
    )
    committed_df = flat_map_rows(
        distribute_work(materialize(checksums_df), num_tasks),
        finish_copy,
        "copied_bytes bigint",
    )
    relative_target = substr("target", lit(len(base_path) + 1)).alias("target")
    return materialize(committed_df.select(relative_target, "copied_bytes", "crc32"))
