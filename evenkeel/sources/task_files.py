"""Executor-side file operations: list a folder, copy a byte range and commit a copy.

Spark's own readers skip hidden and empty files and cannot write raw bytes, so tasks use Arrow's
file systems instead: local mounts, HDFS, S3, GCS and Azure. Every operation is idempotent.
"""

import os
import re
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 1 << 20
_ROWS_PER_BATCH = 5000
# The CRC-32 (IEEE) polynomial in reflected form, with the lowest power in the highest bit.
_CRC_POLYNOMIAL = 0xEDB88320
_URI = re.compile(r"(?:(\w+):(?://([^/]*))?)?(/.*)", re.DOTALL)

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


class SourceChanged(OSError):
    """Raised when a file has changed since it was listed, so a copy could mix old and new bytes."""


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[dict]], added_schema: str
) -> DataFrame:
    """Call ``func(**row)`` for each row and emit the row extended with each dict it yields."""
    schema = StructType([*df.schema, *StructType.fromDDL(added_schema)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        output_rows = (row | result for row in input_rows for result in func(**row))
        while batch_rows := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def is_os_path(path: str) -> bool:
    """Return whether an absolute path is local or mounted, and so supports random-access writes."""
    return _URI.fullmatch(path)[1] in (None, "file")


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Hadoop-style path to an Arrow file system and the path within it."""
    scheme, authority, fs_path = _URI.fullmatch(path).groups()
    if is_os_path(path):
        return fs.LocalFileSystem(), fs_path
    root_uri = f"{'s3' if scheme.startswith('s3') else scheme}://{authority or ''}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = fs.FileSystem.from_uri(root_uri)
    arrow_fs, base_path = _filesystem_cache[root_uri]
    return arrow_fs, base_path.rstrip("/") + fs_path


def _decode_entry_name(entry: fs.FileInfo) -> str:
    """Return an entry's name. Invalid UTF-8 is replaced for files and raises otherwise."""
    try:
        return entry.base_name
    except UnicodeDecodeError as error:
        if entry.is_file:
            return error.object.decode(errors="replace")
        raise


def list_folder(path: str) -> Iterator[dict]:
    """Yield metadata for a folder's direct children without opening them. Skips broken links."""
    arrow_fs, fs_path = resolve_filesystem(path)
    for entry in arrow_fs.get_file_info(fs.FileSelector(fs_path)):
        if entry.is_file or entry.type == fs.FileType.Directory:
            yield {
                "name": _decode_entry_name(entry),
                "is_file": entry.is_file,
                "size_bytes": entry.size,
                "modified_ns": entry.mtime_ns,
            }


def _gf2_multiply(a: int, b: int) -> int:
    """Multiply two polynomials over GF(2), modulo the CRC-32 polynomial."""
    product = 0
    for bit in reversed(range(32)):
        product ^= b * (a >> bit & 1)
        b = b >> 1 ^ _CRC_POLYNOMIAL * (b & 1)
    return product


def crc_share(crc: int, trailing_bytes: int) -> int:
    """Return a range's contribution to its file's CRC-32, given the number of bytes after it.

    The file's checksum is the XOR of the contributions of all its ranges, in any order.
    """
    shift_factor = 1 << 23
    while trailing_bytes:
        crc = _gf2_multiply(crc, shift_factor) if trailing_bytes & 1 else crc
        shift_factor = _gf2_multiply(shift_factor, shift_factor)
        trailing_bytes = trailing_bytes >> 1
    return crc


def read_chunks(path: str, start: int, end: int) -> Iterator[bytes]:
    arrow_fs, fs_path = resolve_filesystem(path)
    with arrow_fs.open_input_file(fs_path) as file:
        for offset in range(start, end, _CHUNK_BYTES):
            yield file.read_at(min(_CHUNK_BYTES, end - offset), offset)


def open_for_write_at(path: str, offset: int) -> BinaryIO:
    """Open a file for writing at ``offset``, which must be 0 unless the path is local or mounted."""
    arrow_fs, fs_path = resolve_filesystem(path)
    arrow_fs.create_dir(fs_path.rpartition("/")[0])
    if not is_os_path(path):
        return arrow_fs.open_output_stream(fs_path, compression=None)
    file = open(os.open(fs_path, os.O_WRONLY | os.O_CREAT, 0o666), "wb")
    file.seek(offset)
    return file


def _unfinished(target: str) -> str:
    folder, _, name = target.rpartition("/")
    return f"{folder}/.{name}.unfinished"


def copy_range(
    source: str, target: str, size_bytes: int, modified_ns: int, start: int, end: int
) -> Iterator[dict]:
    """Copy a byte range into the target's temporary file and checksum the bytes written."""
    with open_for_write_at(_unfinished(target), start) as temp_file:
        for chunk in read_chunks(source, start, end):
            temp_file.write(chunk)
    arrow_fs, fs_path = resolve_filesystem(source)
    source_info = arrow_fs.get_file_info(fs_path)
    if (source_info.size, source_info.mtime_ns) != (size_bytes, modified_ns):
        raise SourceChanged(source)
    crc = 0
    for chunk in read_chunks(_unfinished(target), start, end):
        crc = zlib.crc32(chunk, crc)
    yield {"crc_share": crc_share(crc, size_bytes - end)}


def finish_copy(target: str, size_bytes: int, modified_ns: int, **_) -> Iterator[dict]:
    """Move a completed copy over ``target``, preserving the source's mtime on local paths."""
    arrow_fs, temp_path = resolve_filesystem(_unfinished(target))
    final_path = resolve_filesystem(target)[1]
    # A retried task may find that the file has already been moved.
    if arrow_fs.get_file_info(temp_path).is_file:
        if is_os_path(target):
            os.truncate(temp_path, size_bytes)
            os.utime(temp_path, ns=(modified_ns, modified_ns))
        arrow_fs.move(temp_path, final_path)
    yield {"copied_bytes": arrow_fs.get_file_info(final_path).size}
