"""Read and write the serving database through Spark's JDBC data source.

Spark opens one connection per task or statement and always closes it, even on failure. It also
chooses the SQL types: for PostgreSQL, ``text``, ``integer``, ``bigint``, ``double precision``, etc.

A load writes staging tables sorted by a partition column, indexes that column, and swaps all tables
in within a single transaction. A read splits the partition column at its quantiles, so that each
connection fetches a similar number of rows through the index.
"""

import logging
import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, count, lit
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from evenkeel.filesystem import java_class
from evenkeel.functions.columns import (
    columns_of_type,
    named,
    nullify_non_finite,
    to_sql_list,
)
from evenkeel.operators.skew import row_hash
from evenkeel.workspace import (
    run_concurrently,
    get_local_folder,
    is_local_mode,
    create_small_dataframe,
)

log = logging.getLogger(__name__)

SETTING_PREFIX = "spark.evenkeel.jdbc."
_JDBC_PACKAGE = "org.apache.spark.sql.execution.datasources.jdbc"

# Maps the type aliases used by Spark's PostgreSQL dialect to their standard SQL names.
_TYPE_SYNONYMS = {"float4": "real", "float8": "double precision"}


class RowCountMismatchError(RuntimeError):
    """Raised when a database table's row count differs from the number of rows loaded into it."""


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _staging_table_name(name: str) -> str:
    return f"{name}__staging"


def _get_count_and_partition_column(df: DataFrame) -> tuple[int, str | None]:
    """Return the row count and the highest-cardinality integer column, which partitions best."""
    candidates = columns_of_type(df, IntegralType)
    distinct_aggs = (approx_count_distinct(named(name), 0.2) for name in candidates)
    row_count, *cardinalities = df.agg(count("*"), *distinct_aggs).first()
    return row_count, (
        candidates[cardinalities.index(max(cardinalities))] if candidates else None
    )


def _iter_metadata_rows(
    result_set: JavaObject, *columns: str
) -> Iterator[tuple[str, ...]]:
    """Yield the given columns from each row of a JDBC metadata result set."""
    with closing(result_set):
        while result_set.next():
            yield tuple(map(result_set.getString, columns))


def _get_dialect(spark: SparkSession, url: str) -> JavaObject:
    return java_class(spark, "org.apache.spark.sql.jdbc.JdbcDialects").get(url)


def get_postgres_type(spark: SparkSession, data_type: DataType) -> str:
    """Return the PostgreSQL type that a Spark type is written as. No connection is needed."""
    jdbc_utils = java_class(spark, f"{_JDBC_PACKAGE}.JdbcUtils")
    java_type = java_class(spark, "org.apache.spark.sql.types.DataType").fromJson(
        data_type.json()
    )
    jdbc_type = jdbc_utils.getJdbcType(
        java_type, _get_dialect(spark, "jdbc:postgresql:")
    )
    name = jdbc_type.databaseTypeDefinition().lower()
    return _TYPE_SYNONYMS.get(name, name)


@dataclass(frozen=True)
class Database:
    """A JDBC database, with its connection settings and concurrency limit.

    Attributes:
        options: additional options for Spark's JDBC source, such as ``user`` and ``password``.
        connections: maximum number of connections opened by a single read or write.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def postgres(
        cls,
        host: str,
        port: int,
        name: str,
        user: str,
        password: str,
        connections: int = 8,
    ) -> "Database":
        options = {
            "user": user,
            "password": password,
            "driver": "org.postgresql.Driver",
        }
        url = f"jdbc:postgresql://{host}:{port}/{name}?reWriteBatchedInserts=true"
        return cls(url, options, connections)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an empty in-process Derby database. Only supported in local mode."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SETTING_PREFIX}url to a database that all executors can reach."
            )
        properties = java_class(spark, "java.lang.System").getProperties()
        properties.putIfAbsent(
            "derby.stream.error.file", str(get_local_folder() / "derby.log")
        )
        return cls(f"jdbc:derby:{get_local_folder() / uuid.uuid4().hex};create=true")

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by ``spark.evenkeel.jdbc.*``, or else an embedded one."""
        options = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        if "url" not in options:
            return cls.embedded(spark)
        return cls(
            options.pop("url"),
            options,
            int(options.pop("connections", cls.connections)),
        )

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _properties(self, **overrides: str) -> dict[str, str]:
        defaults = {
            "preferTimestampNTZ": "true",
            "batchsize": "10000",
            "fetchsize": "10000",
        }
        if self._is_derby:
            # Derby stores strings as CLOBs, which it cannot compare, so disable predicate
            # pushdown and filter in Spark.
            defaults["pushDownPredicate"] = "false"
        return defaults | dict(self.options) | overrides

    def _write(self, df: DataFrame, name: str, mode: str) -> None:
        if self._is_derby:
            df = nullify_non_finite(df)
        properties = self._properties(numPartitions=str(self.connections))
        df.write.jdbc(self.url, _quote_identifier(name), mode, properties)

    def _query(self, spark: SparkSession, sql: str) -> DataFrame:
        return spark.read.jdbc(
            self.url, f"({sql}) AS answer", properties=self._properties()
        )

    def schema(self, spark: SparkSession, name: str) -> StructType:
        return spark.read.jdbc(
            self.url, _quote_identifier(name), properties=self._properties()
        ).schema

    def ensure_table(self, spark: SparkSession, name: str, schema: StructType) -> None:
        """Create the table, without keys or constraints, if it does not already exist."""
        columns = [
            lit(None).cast(column.dataType).alias(column.name) for column in schema
        ]
        self._write(spark.range(0).select(columns), name, "ignore")

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a connection that commits on success, rolls back on error and is always closed."""
        with closing(self._connect(spark)) as connection:
            try:
                connection.setAutoCommit(False)
                yield connection
                connection.commit()
            except BaseException:
                try:
                    connection.rollback()
                except Py4JError as error:
                    log.warning(
                        "Could not undo the transaction; closing it instead. %s", error
                    )
                raise

    def _connect(self, spark: SparkSession) -> JavaObject:
        settings = self._properties(url=self.url, dbtable="unused")
        scala_map = java_class(
            spark, "org.apache.spark.api.python.PythonUtils"
        ).toScalaMap(settings)
        options = java_class(spark, f"{_JDBC_PACKAGE}.JDBCOptions")(scala_map)
        return _get_dialect(spark, self.url).createConnectionFactory(options).apply(-1)

    def _transact(self, spark: SparkSession, *statements: str) -> None:
        with self._transaction(spark) as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    def table_names(self, spark: SparkSession) -> set[str]:
        with self._transaction(spark) as connection:
            tables = connection.getMetaData().getTables(
                None, connection.getSchema(), "%", None
            )
            rows = _iter_metadata_rows(tables, "TABLE_NAME", "TABLE_TYPE")
            return {
                name
                for name, table_type in rows
                if table_type and table_type.endswith("TABLE")
            }

    def indexed_columns(self, spark: SparkSession, name: str) -> set[str]:
        """Return the leading column of each index on a table."""
        with self._transaction(spark) as connection:
            metadata = connection.getMetaData()
            indexes = metadata.getIndexInfo(
                None, connection.getSchema(), name, False, True
            )
            rows = _iter_metadata_rows(indexes, "COLUMN_NAME", "ORDINAL_POSITION")
            return {column for column, position in rows if position == "1"}

    def stage(
        self, df: DataFrame, name: str, max_attempts: int = 3
    ) -> tuple[int, str | None]:
        """Load rows into a staging table and return the row count and partition column.

        Each connection writes one sorted key range, so that a range spans few pages. A task that
        fails right after committing is retried and inserts duplicates. Comparing the source and
        target row counts detects this, in which case the load is retried.
        """
        expected_count, key = _get_count_and_partition_column(df)
        log.info("Loading %s (%s rows)", name, f"{expected_count:,}")
        partitioned_df = df.repartition(self.connections)
        if key:
            ranged_df = df.repartitionByRange(
                self.connections, named(key), row_hash(df)
            )
            partitioned_df = ranged_df.sortWithinPartitions(named(key))
        for _ in range(max_attempts):
            self._write(partitioned_df, _staging_table_name(name), "overwrite")
            actual_count = self.count_rows(df.sparkSession, _staging_table_name(name))
            if actual_count == expected_count:
                return actual_count, key
            log.warning(
                "%s has %d rows instead of %d",
                _staging_table_name(name),
                actual_count,
                expected_count,
            )
        raise RowCountMismatchError(
            f"{_staging_table_name(name)} has {actual_count} rows instead of {expected_count}."
        )

    def _copy(self, df: DataFrame, name: str) -> list[str]:
        columns = ", ".join(map(_quote_identifier, df.columns))
        staging = _quote_identifier(_staging_table_name(name))
        insert_sql = f"INSERT INTO {_quote_identifier(name)} ({columns}) SELECT {columns} FROM {staging}"
        return [insert_sql, f"DROP TABLE {staging}"]

    def append(self, df: DataFrame, name: str) -> None:
        """Append rows atomically. Derby does not support NaN or infinity, so they become null."""
        self.ensure_table(df.sparkSession, name, df.schema)
        self.stage(df, name)
        self._transact(df.sparkSession, *self._copy(df, name))

    def replace_tables(
        self, tables: Mapping[str, DataFrame], keep_definition: bool = False
    ) -> dict[str, int]:
        """Atomically overwrite several tables and return their row counts.

        All tables are staged, then swapped in or created in a single transaction, so an interrupted
        load replaces either all of them or none. The next load overwrites leftover staging tables.

        Args:
            keep_definition: reload existing tables in place to preserve their grants, indexes and
                views. This costs an extra copy of the rows inside the database.
        """
        spark = next(iter(tables.values())).sparkSession
        existing_tables = self.table_names(spark)
        preserved_tables = existing_tables if keep_definition else set()

        def stage_and_index(name: str) -> int:
            row_count, key = self.stage(tables[name], name)
            if key and name not in preserved_tables:
                index_target = f"{_quote_identifier(_staging_table_name(name))} ({_quote_identifier(key)})"
                self._transact(
                    spark, f"CREATE INDEX read_key_{uuid.uuid4().hex} ON {index_target}"
                )
            return row_count

        def build_swap_sql(name: str) -> list[str]:
            target = _quote_identifier(name)
            staging = _quote_identifier(_staging_table_name(name))
            if name in preserved_tables:
                return [f"DELETE FROM {target}", *self._copy(tables[name], name)]
            rename_template = (
                "RENAME TABLE {} TO {}"
                if self._is_derby
                else "ALTER TABLE {} RENAME TO {}"
            )
            drop_statements = (
                [f"DROP TABLE {target}"] if name in existing_tables else []
            )
            return [*drop_statements, rename_template.format(staging, target)]

        row_counts = run_concurrently(
            spark, *(partial(stage_and_index, name) for name in tables)
        )
        self._transact(
            spark, *(statement for name in tables for statement in build_swap_sql(name))
        )
        return dict(zip(tables, row_counts))

    def replace_table(
        self, df: DataFrame, name: str, keep_definition: bool = False
    ) -> int:
        """Atomically overwrite a single table. See ``replace_tables``."""
        return self.replace_tables({name: df}, keep_definition)[name]

    def count_rows(self, spark: SparkSession, name: str) -> int:
        return self._query(
            spark, f"SELECT COUNT(*) AS n FROM {_quote_identifier(name)}"
        ).first()[0]

    def count_distinct(self, spark: SparkSession, name: str, column: str) -> int:
        """Count distinct values in the database, or in Spark for text that Derby cannot compare."""
        if self._is_derby and isinstance(
            self.schema(spark, name)[column].dataType, StringType
        ):
            return (
                self.read_table(spark, name)
                .agg(F.count_distinct(named(column)))
                .first()[0]
            )
        sql = f"SELECT COUNT(DISTINCT {_quote_identifier(column)}) AS n FROM {_quote_identifier(name)}"
        return self._query(spark, sql).first()[0]

    def mean(self, spark: SparkSession, name: str, column: str) -> float | None:
        """Return the mean of a numeric column, computed in the database."""
        cast_expr = f"CAST({_quote_identifier(column)} AS DOUBLE PRECISION)"
        return self._query(
            spark, f"SELECT AVG({cast_expr}) AS n FROM {_quote_identifier(name)}"
        ).first()[0]

    def has_rows(self, spark: SparkSession, name: str) -> bool:
        """Return whether a table is non-empty. Connection failures raise instead of being False."""
        sql = f"SELECT 1 AS n FROM {_quote_identifier(name)} FETCH FIRST 1 ROWS ONLY"
        return not self._query(spark, sql).isEmpty()

    def describe(self, spark: SparkSession, name: str) -> DataFrame:
        """Return each column's SQL type and non-null count, with counts taken in the database."""
        schema = self.schema(spark, name)
        count_exprs = [
            f"COUNT(CASE WHEN {_quote_identifier(column)} IS NOT NULL THEN 1 END) AS c{index}"
            for index, column in enumerate(schema.names)
        ]
        sql = f"SELECT COUNT(*) AS n, {', '.join(count_exprs)} FROM {_quote_identifier(name)}"
        n_rows, *non_null_counts = self._query(spark, sql).first()
        rows = [
            (
                name,
                column.name,
                position,
                get_postgres_type(spark, column.dataType),
                n_rows,
                n_non_null,
            )
            for position, (column, n_non_null) in enumerate(
                zip(schema, non_null_counts), start=1
            )
        ]
        return create_small_dataframe(
            spark,
            rows,
            "table_name string, column_name string, position int, sql_type string, "
            "n_rows bigint, n_filled bigint",
        )

    def key_ranges(self, spark: SparkSession, name: str, key: str) -> list[str]:
        """Return one predicate per connection: one for null keys, the rest for balanced key ranges.

        The database ranks the keys, which needs only the index, and returns those at the quantiles.
        Outliers therefore do not skew the ranges, although equal keys always fall in the same one.
        """
        quoted_key = _quote_identifier(key)
        n_ranges = self.connections - 1
        keys_sql = f"SELECT {quoted_key} AS k FROM {_quote_identifier(name)} WHERE {quoted_key} IS NOT NULL"
        n_keys = self._query(
            spark, f"SELECT COUNT(*) AS n FROM ({keys_sql}) AS filled"
        ).first()[0]
        ranks = [
            max(math.ceil(n_keys * i / n_ranges), 1) for i in range(1, n_ranges + 1)
        ]
        # Derby does not support ORDER BY in a window, but ROW_NUMBER follows a subquery's order.
        window, source_sql = (
            ("", f"{keys_sql} ORDER BY k")
            if self._is_derby
            else ("ORDER BY k", keys_sql)
        )
        ranked_sql = (
            f"SELECT ROW_NUMBER() OVER ({window}) AS n, k FROM ({source_sql}) AS filled"
        )
        quantiles_sql = f"SELECT n, k FROM ({ranked_sql}) AS numbered WHERE n IN ({to_sql_list(ranks)})"
        key_by_rank = dict(self._query(spark, quantiles_sql).collect())
        boundaries = [
            None,
            *sorted(key_by_rank.get(rank, 0) for rank in ranks[:-1]),
            None,
        ]

        def build_predicate(low: int | None, high: int | None) -> str:
            lower_clause = (
                f"{quoted_key} IS NOT NULL" if low is None else f"{quoted_key} > {low}"
            )
            return (
                lower_clause
                if high is None
                else f"{lower_clause} AND {quoted_key} <= {high}"
            )

        return [
            f"{quoted_key} IS NULL",
            *(build_predicate(*bounds) for bounds in pairwise(boundaries)),
        ]

    def read_table(
        self, spark: SparkSession, name: str, key: str | None = None
    ) -> DataFrame:
        """Read a table in parallel, partitioned by the ``key_ranges`` of a column.

        ``key`` is an integer column and defaults to the first indexed one; ``replace_tables``
        creates such an index. A table without integer columns is read over a single connection.
        """
        unpartitioned_df = spark.read.jdbc(
            self.url, _quote_identifier(name), properties=self._properties()
        )
        if not self.has_rows(spark, name):
            return unpartitioned_df.limit(0)
        candidates = [key] if key else columns_of_type(unpartitioned_df, IntegralType)
        if not candidates or self.connections < 2:
            return unpartitioned_df
        indexed = self.indexed_columns(spark, name)
        key = next(
            (column for column in candidates if column in indexed), candidates[0]
        )
        if key not in indexed:
            log.warning(
                "%s has no index on %s, so each connection scans all of it.", name, key
            )
        predicates = self.key_ranges(spark, name, key)
        return spark.read.jdbc(
            self.url,
            _quote_identifier(name),
            predicates=predicates,
            properties=self._properties(),
        )
