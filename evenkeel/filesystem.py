"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import json
import re
from collections.abc import Sequence
from itertools import accumulate
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_entry_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def fits_size_limit(spark: SparkSession, uris: Sequence[str], max_bytes: int) -> bool:
    """Return whether the files total at most ``max_bytes``, stopping early once it is exceeded."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    uri_class = java_class(spark, "java.net.URI")
    path_class = java_class(spark, "org.apache.hadoop.fs.Path")
    hadoop_paths = (path_class(uri_class(uri)) for uri in uris)
    sizes = (
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen()
        for path in hadoop_paths
    )
    return all(total <= max_bytes for total in accumulate(sizes))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file. Return None if it is missing or truncated by an interrupted write."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_temp_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that the caller created earlier in this application."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)
