"""Build the landing table, which has one row per delivered file, from source folders."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from evenkeel import filesystem
from evenkeel.config import REQUIRED_FILES
from evenkeel.functions.names import STANDARD_NORMALIZER
from evenkeel.sources.csv_records import read_records
from evenkeel.sources.folders import list_files, distribute_work
from evenkeel.sources.task_files import read_chunks, flat_map_rows
from evenkeel.workspace import create_small_dataframe

CSV_EXTENSION = ".csv"


def is_csv() -> Column:
    return col("file_path").endswith(CSV_EXTENSION)


def is_top_level_csv() -> Column:
    """Return whether a file is a CSV at the top level of its drop. ``.CSV`` does not match."""
    return is_csv() & ~col("file_path").contains("/")


def file_key() -> Column:
    return lower("file_path")


def standard_file_name() -> Column:
    """Return a CSV file's name with the standard normalizer applied to its stem."""
    stem = left("file_path", length("file_path") - len(CSV_EXTENSION))
    return concat(STANDARD_NORMALIZER.of_column(stem), lit(CSV_EXTENSION))


def matched_required_name() -> Column:
    """Return the required file name that a file matches after normalization, or null."""
    name = standard_file_name()
    return when(is_top_level_csv() & name.isin(*REQUIRED_FILES), name)


def list_drops(spark: SparkSession, root: str) -> DataFrame:
    """Return the landing table, without content, for a folder with one subfolder per drop.

    Lists the top-level files of each drop, including hidden and empty ones, with their ``path``,
    ``size_bytes`` and ``modified_ns``. ``drop_id`` is the subfolder name and ``file_id`` the path
    relative to ``root``. Timestamps are in UTC. CSV files directly in ``root`` form the drop ``.``.
    """
    is_nested = col("folder") != ""
    files_df = list_files(spark, root, depth=1).filter(
        is_nested | col("name").endswith(CSV_EXTENSION)
    )
    epoch_offset = expr("modified_ns DIV 1000 * INTERVAL '0.000001' SECOND")
    return files_df.select(
        concat("folder", "name").alias("file_id"),
        when(is_nested, substring_index("folder", "/", 1))
        .otherwise(".")
        .alias("drop_id"),
        col("name").alias("file_path"),
        (lit("1970-01-01").cast("timestamp_ntz") + epoch_offset).alias("modified_at"),
        "size_bytes",
        "modified_ns",
        "path",
    )


def read_drop_folders(spark: SparkSession, root: str) -> DataFrame:
    """Return the landing table with content, for packing many small files into one Parquet table.

    Each file is loaded into a single value. Use ``extract.stage_folders`` for files of any size.
    """

    def read_file(path: str, size_bytes: int, **_) -> Iterator[dict]:
        yield {"bytes": b"".join(read_chunks(path, 0, size_bytes))}

    files_df = flat_map_rows(
        distribute_work(list_drops(spark, root), 0), read_file, "bytes binary"
    )
    content = col("bytes").cast("string").alias("content")
    return files_df.select("file_id", "drop_id", "file_path", "modified_at", content)


def read_drop_records(spark: SparkSession, root: str) -> DataFrame:
    """Read the CSV files under ``root`` as rows of ``file_id``, ``is_header`` and ``record``."""
    prefix = filesystem.qualify_path(spark, root).rstrip("/") + "/"
    records_df = read_records(
        spark, root, recursiveFileLookup="true", pathGlobFilter=f"*{CSV_EXTENSION}"
    )
    decoded_path = url_decode(replace("path", lit("+"), lit("%2B")))
    relative_path = substr(
        regexp_replace(decoded_path, ":///", ":/"), lit(len(prefix) + 1)
    )
    return records_df.select(relative_path.alias("file_id"), "is_header", "record")


def list_drop(spark: SparkSession, folder: str) -> DataFrame:
    """List the CSV names in one source folder. A directory of part files counts as one file."""
    names = [
        name
        for name in filesystem.list_entry_names(spark, folder)
        if name.endswith(CSV_EXTENSION)
    ]
    rows = [(f"{folder}/{name}", folder, name) for name in names]
    return create_small_dataframe(
        spark, rows, "file_id string, drop_id string, file_path string"
    )
