"""Whole-row deduplication. Null equals null, NaN equals NaN, and strings are compared exactly.

Duplicates are removed by aggregation, so they are combined map-side before the shuffle and even a
row with a billion duplicates does not overload a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import ArrayType, MapType, StructType

from evenkeel.functions.columns import columns_of_type, named, quoted

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def fingerprint(df: DataFrame) -> list[Column]:
    """Return a 128-bit hash of the whole row as two bigint columns.

    The probability of any collision among 10**12 distinct rows is below 10**-14. Spark's hash
    skips nulls, so each value is preceded by a null flag.
    """
    nested_columns = columns_of_type(df, ArrayType, MapType, StructType)
    value_exprs = [
        f"to_json({quoted(n)})" if n in nested_columns else quoted(n)
        for n in df.columns
    ]
    hash_args = ", ".join(f"isnull({expr}), {expr}" for expr in value_exprs)
    return [
        F.expr(f"xxhash64({seed}, {hash_args})").alias(name)
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    ]


def deduplicate_with_counts(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Return ``columns``, the fingerprint and ``n_copies`` for each distinct row."""
    projected_df = df.select(*map(named, columns), *fingerprint(df))
    return projected_df.groupBy(*map(named, projected_df.columns)).agg(
        count("*").alias("n_copies")
    )


def select_distinct_rows(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the equivalent of ``df.distinct().select(*columns)`` with a much smaller shuffle.

    Reports need only a few columns of the distinct rows. The other columns, including long free
    text, are shuffled only as the row's fingerprint.
    """
    return deduplicate_with_counts(df, *columns).drop(*FINGERPRINT_COLUMNS, "n_copies")


def count_distinct_rows_per_key(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Count the distinct rows for each non-null value of ``key``, as ``count_col``."""
    non_null_df = df.filter(named(key).isNotNull())
    return (
        select_distinct_rows(non_null_df, key)
        .groupBy(named(key))
        .agg(count("*").alias(count_col))
    )


def anti_join_by_fingerprint(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows of an already deduplicated ``df`` that are not in ``other``.

    Only the fingerprints of ``other`` are sent over the network.
    """
    columns = [named(name) for name in df.columns]
    other_fingerprints = other.select(*columns).select(*fingerprint(df))
    return (
        df.select("*", *fingerprint(df))
        .join(other_fingerprints, list(FINGERPRINT_COLUMNS), "anti")
        .select(*columns)
    )
