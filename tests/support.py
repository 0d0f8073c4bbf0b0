"""Helpers for building small tables and comparing results."""

import math
import random
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel import config
from evenkeel.sources import tables
from evenkeel.workspace import session_settings

SCHEMAS = {
    tables.RESPONSES: tables.RESPONSE_SCHEMA,
    tables.PROFILES: """
        student_id bigint, age int, anxiety_score int, sleep_quality int, study_load int,
        peer_pressure int, social_support int, money_worry int, resting_pulse string,
        form_version string, assessed_date string, stress_level int
    """,
    tables.LANDING: tables.LANDING_SCHEMA,
    tables.SESSIONS: """
        session_id bigint, opened_at timestamp_ntz, source_choice string, content string
    """,
    tables.VIEWS: """
        view_id bigint, genders array<string>, departments array<string>, classes array<string>,
        years array<int>, courses array<string>, buckets array<string>
    """,
    tables.FORMS: "file_id bigint, content string",
    tables.CONFIRMATIONS: """
        confirmation_id bigint, file_id bigint, position int, confirmed_name string
    """,
}

# Force small inputs through the code paths for very large, skewed tables, using a session
# configuration that differs from the defaults as much as possible.
STRESS_TEST_SETTINGS = {
    config.HOT_KEY_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "America/Santiago",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.shuffle.partitions": "3",
}


settings = session_settings


class Stopped(Exception):
    """Raised to simulate a process crash in the middle of a job."""


@contextmanager
def stop_at(target: type, method: str, call: int = 1) -> Iterator[None]:
    """Inject ``Stopped`` just before the nth call to a method and expect the block to raise it."""
    original = getattr(target, method)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise Stopped
        return original(*args, **kwargs)

    with patch.object(target, method, fail_on_nth_call), pytest.raises(Stopped):
        yield


def write_files(folder: Path, contents: Mapping[str, str]) -> str:
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def create_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named raw table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def create_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


def write_data_dir(folder: Path, rows_by_table: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all raw tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the raw tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def read_distinct_rows(data_dir: str, name: str) -> list[dict]:
    columns, rows = run_sql(data_dir, f"SELECT DISTINCT * FROM {name}")
    return [dict(zip(columns, row)) for row in rows]


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(value, ignore_floats: bool):
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (
            (1,) if math.isnan(value) else (2, 0 if ignore_floats else round(value, 6))
        )
    if isinstance(value, (list, tuple)):
        return (2, tuple(_sort_key(item, ignore_floats) for item in value))
    return (2, value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in value and type, in any order, with a float tolerance of 1e-9."""
    actual_rows = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(rows, key=lambda row: (_sort_key(row, True), _sort_key(row, False)))
        for rows in (actual_rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row!r:.600}, expected {expected_row!r:.600}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert result_df.columns == columns
    assert_same_rows(result_df, rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return its shuffle write bytes. Requires a local session."""
    metrics_system = spark._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    counters = (
        metrics_system.getSourcesByName("executor")
        .head()
        .metricRegistry()
        .getCounters()
    )
    bytes_written = counters["shuffleBytesWritten"]
    before = bytes_written.getCount()
    action()
    assert bytes_written.getCount() > before
    return bytes_written.getCount() - before


def write_text_heavy_survey(folder: Path) -> tuple[str, int]:
    """Write a remarks-heavy survey, half from before 2025. Return its path and remarks bytes."""
    rng = random.Random(0)
    days = [datetime(2024, 10, 1), datetime(2025, 4, 1)]
    # Use random synthetic remarks so that shuffle compression cannot shrink them.
    responses = [
        {
            "student_id": n,
            "stress_level": float(n % 10),
            "received_at": days[n % 2],
            "remarks": rng.randbytes(4000).hex(),
        }
        for n in range(400)
    ]
    profiles = [
        {"student_id": n, "assessed_date": f"{days[n % 2]:%F}"} for n in range(400)
    ]
    data_dir = write_data_dir(
        folder, {tables.RESPONSES: responses, tables.PROFILES: profiles}
    )
    return data_dir, sum(len(row["remarks"]) for row in responses)


def get_parquet_mtimes(folder: Path) -> dict[str, int]:
    """Return the modification time of each Parquet file under a folder, keyed by relative path."""
    return {
        str(p.relative_to(folder)): p.stat().st_mtime_ns
        for p in folder.rglob("*.parquet")
    }
