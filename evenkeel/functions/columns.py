"""Expression helpers for referencing columns and handling null, empty and non-finite values."""

import math
import operator
from collections.abc import Collection, Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, lit, trunc, when
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def named(column: str | Column) -> Column:
    """Reference a column by exact name, even with dots or spaces. A Column is returned as is."""
    return col(quoted(column)) if isinstance(column, str) else column


def to_sql_list(values: Iterable[int | date]) -> str:
    """Format integers or dates as SQL literals. Unlike ``lit``, this is correct in any century."""
    return ", ".join(
        f"DATE '{value}'" if isinstance(value, date) else str(value) for value in values
    )


def isin_null_safe(column: str, values: Collection[int | date | None]) -> Column:
    """Like ``isin``, except that None in ``values`` matches nulls."""
    literals = to_sql_list(value for value in values if value is not None)
    in_list = expr(f"{quoted(column)} IN ({literals})") if literals else lit(False)
    return in_list | named(column).isNull() if None in values else in_list


def columns_of_type(df: DataFrame, *types: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def text_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, StringType)


def numeric_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, NumericType)


def floating_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, DoubleType, FloatType)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def is_finite(column: str | Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    value = named(column)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(column: str | Column) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return when(is_finite(column), named(column))


def null_if_empty(column: str | Column) -> Column:
    """Replace empty strings with null."""
    return when(named(column) != "", named(column))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    return df.withColumns({name: finite_or_null(name) for name in floating_columns(df)})


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    return array_compact(
        array(*[when(conditions[name], name) for name in sorted(conditions)])
    )


def start_of_day(day: date) -> Column:
    """Return midnight on ``day`` as ``timestamp_ntz``, regardless of the session time zone."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def to_day(timestamp: str | Column) -> Column:
    return named(timestamp).cast("date")


def truncate_to_month(timestamp: str | Column) -> Column:
    return trunc(to_day(timestamp), "month")
