"""Tests for JDBC reads and writes, using an embedded database in place of the server."""

from collections import Counter
from datetime import datetime
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JError, Py4JJavaError
from pyspark.sql.types import DataType
from evenkeel.sources import tables
from evenkeel.sources.jdbc import Database, RowCountMismatchError, get_postgres_type
from evenkeel.workspace import create_small_dataframe
from tests.support import assert_same_rows, collect_rows, settings, stop_at

SCHEMA = "id bigint, year int, `select` string, level double, at timestamp_ntz"
ROWS = [
    (2**63 - 1, 1, "", 0.1, datetime(2025, 3, 30, 2, 30, 0, 123456)),
    (-(2**63), -3, " two\r\nlines ", None, None),
    (None, None, "long " * 10_000, -1.0, None),
    (None, None, None, None, None),
    (None, None, None, None, None),
]


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


@pytest.fixture
def table(spark):
    return create_small_dataframe(spark, ROWS, SCHEMA)


def test_table_round_trips_with_partitioned_read(spark, database, table, strained):
    assert database.replace_table(table, "answers") == len(ROWS)
    actual_df = database.read_table(spark, "answers")
    assert actual_df.rdd.getNumPartitions() == database.connections
    assert actual_df.dtypes == table.dtypes
    assert_same_rows(actual_df, ROWS)
    assert database.count_distinct(spark, "answers", "id") == 2


def test_ensure_table_preserves_existing_schema_and_rows(spark, database, table):
    database.ensure_table(spark, "answers", table.schema)
    assert not database.has_rows(spark, "answers")
    assert database.read_table(spark, "answers").isEmpty()
    database.append(table, "answers")
    database.ensure_table(spark, "answers", table.drop("year").schema)
    assert collect_rows(
        database.describe(spark, "answers").select(
            "column_name", "sql_type", "n_filled"
        )
    ) == [
        ("id", "bigint", 2),
        ("year", "integer", 2),
        ("select", "text", 3),
        ("level", "double precision", 2),
        ("at", "timestamp", 1),
    ]


def test_replace_table_applies_schema_changes(spark, database, table):
    database.replace_table(table, "answers")
    database.replace_table(table.select("year").dropna(), "answers")
    assert_same_rows(database.read_table(spark, "answers"), [(1,), (-3,)])


def test_detects_duplicate_inserts_from_task_retry(spark, database, table, monkeypatch):
    original_write, pending_faults = Database._write, [True]

    def write_with_duplicate(self, df, name, mode, **options):
        original_write(self, df, name, mode, **options)
        if mode == "overwrite" and pending_faults and pending_faults.pop():
            original_write(self, df.limit(1), name, "append")

    monkeypatch.setattr(Database, "_write", write_with_duplicate)
    database.replace_table(table, "answers")
    assert_same_rows(database.read_table(spark, "answers"), ROWS)

    pending_faults += [True] * 3
    with pytest.raises(RowCountMismatchError):
        database.replace_table(table, "answers")


@pytest.mark.parametrize("keep_definition", [False, True])
def test_failed_load_preserves_existing_table(spark, database, table, keep_definition):
    database.replace_table(table, "answers")
    with stop_at(Database, "count_rows"):
        database.replace_table(table.limit(1), "answers", keep_definition)
    assert_same_rows(database.read_table(spark, "answers"), ROWS)
    assert database.replace_table(table.dropna(), "answers", keep_definition) == 1
    assert_same_rows(database.read_table(spark, "answers"), ROWS[:1])


def test_failed_swap_is_rolled_back(spark, database, table):
    database.replace_table(table, "answers")
    with pytest.raises(Py4JJavaError):
        database.replace_table(
            table.withColumnRenamed("year", "new"), "answers", keep_definition=True
        )
    assert_same_rows(database.read_table(spark, "answers"), ROWS)


def test_replace_tables_is_atomic(spark, database, monkeypatch):
    def make_tables(version: int) -> dict:
        return dict.fromkeys("abc", spark.range(version).toDF(f"column_{version}"))

    def get_table_states() -> set:
        return {
            (*database.schema(spark, n).names, database.count_rows(spark, n))
            for n in "abc"
        }

    database.replace_tables(make_tables(1))
    with stop_at(Database, "stage", call=3):
        database.replace_tables(make_tables(2))
    assert get_table_states() == {("column_1", 1)}

    original_transact = Database._transact

    def fail_during_swap(self, spark, *statements):
        original_transact(
            self, spark, *statements[:4], *["NO STATEMENT"] * (len(statements) > 4)
        )

    with monkeypatch.context() as patch, pytest.raises(Py4JJavaError):
        patch.setattr(Database, "_transact", fail_during_swap)
        database.replace_tables(make_tables(2))
    assert get_table_states() == {("column_1", 1)}

    assert database.replace_tables(make_tables(3)) == dict.fromkeys("abc", 3)
    assert get_table_states() == {("column_3", 3)}
    assert database.table_names(spark) == set("abc")


def test_connection_is_closed_when_rollback_fails(spark, database, monkeypatch):
    connection = Mock()
    connection.commit.side_effect = Py4JError("the first failure")
    connection.rollback.side_effect = Py4JError("the second failure")
    monkeypatch.setattr(Database, "_connect", lambda *_: connection)
    with pytest.raises(Py4JError, match="first"):
        database._transact(spark, "DROP TABLE a")
    connection.close.assert_called_once()


def test_partitioned_read_is_balanced_and_uses_index(spark, database):
    ids_df = spark.range(7000).selectExpr(
        "id % 2 AS year", f"IF(id = 0, {2**62}, id) AS id"
    )
    database.replace_table(
        ids_df.selectExpr("*", "repeat('x', 400) AS remarks"), "answers"
    )
    assert database.indexed_columns(spark, "answers") == {"id"}
    partition_ids_df = database.read_table(spark, "answers").selectExpr(
        "spark_partition_id()"
    )
    assert list(Counter(partition_ids_df.collect()).values()) == [1000] * 7

    with database._transaction(spark) as connection:
        statement = connection.createStatement()
        statement.execute("CALL SYSCS_UTIL.SYSCS_SET_RUNTIMESTATISTICS(1)")
        for predicate in database.key_ranges(spark, "answers", "id"):
            statement.executeQuery(f'SELECT * FROM "answers" WHERE {predicate}').close()
            plan = statement.executeQuery(
                "VALUES SYSCS_UTIL.SYSCS_GET_RUNTIMESTATISTICS()"
            )
            assert plan.next() and "Index Scan" in plan.getString(1)


def test_count_distinct_does_not_truncate_long_strings(spark, database):
    texts_df = create_small_dataframe(
        spark, [("x" * 40_000 + suffix,) for suffix in "aab"], "text string"
    )
    database.replace_table(texts_df, "texts")
    assert database.count_distinct(spark, "texts", "text") == 2


def test_postgres_types_match_jdbc_dialect(spark):
    expected = {
        "string": "text",
        "boolean": "boolean",
        "smallint": "smallint",
        "int": "integer",
        "bigint": "bigint",
        "float": "real",
        "double": "double precision",
        "decimal(9,2)": "numeric(9,2)",
        "date": "date",
        "timestamp_ntz": "timestamp",
    }
    assert {
        ddl: get_postgres_type(spark, DataType.fromDDL(ddl)) for ddl in expected
    } == expected


def test_from_session_reads_config_and_repr_hides_password(spark):
    # The URL and password are dummy values.
    jdbc_conf = {
        "spark.evenkeel.jdbc.url": "jdbc:postgresql://db.invalid/x",
        "spark.evenkeel.jdbc.password": "made-up",
    }
    with settings(spark, jdbc_conf):
        database = Database.from_session(spark)
    assert (database.url, database.options) == (
        "jdbc:postgresql://db.invalid/x",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(database)
