"""Skew-resistant joins for data with hot keys, such as the ID of a shared terminal."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    grouping_id,
    last,
    lit,
    pmod,
    sequence,
    to_json,
    when,
    xxhash64,
)

from evenkeel import filesystem
from evenkeel.config import (
    get_broadcast_threshold,
    get_hot_key_threshold,
    get_shuffle_partitions,
)
from evenkeel.functions.columns import all_of, named

NUM_SALTS_COLUMN = "_splits"
# Salt buckets may hash to the same partition, so keep each well below the size of a partition.
_SALTS_PER_PARTITION = 4


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame | None:
    """Return the hot keys with the number of salts for each, or None if no key is hot.

    A key is hot if its row count exceeds both the configured threshold and the average shuffle
    partition size. There are therefore fewer hot keys than partitions, regardless of table size,
    and the result can be broadcast. Null is treated like any other key.
    """
    spark = df.sparkSession
    num_partitions = num_partitions or get_shuffle_partitions(spark)
    columns = [named(key) for key in keys]
    key_counts_df = df.groupingSets([columns, []], *columns).agg(
        F.count("*").alias("_rows"), (grouping_id() > 0).alias("_is_total")
    )
    top_keys_df = key_counts_df.orderBy(desc("_rows")).limit(num_partitions + 1)
    top_keys_arrow = top_keys_df.toArrow()
    counts = [row["_rows"] for row in top_keys_arrow.select(["_rows"]).to_pylist()]
    threshold = max(
        get_hot_key_threshold(spark), max(counts, default=0) // num_partitions
    )
    if sum(count > threshold for count in counts) < 2:
        return None
    hot_keys = spark.createDataFrame(top_keys_arrow, top_keys_df.schema).filter(
        ~col("_is_total") & (col("_rows") > threshold)
    )
    num_salts = ceil(_SALTS_PER_PARTITION * col("_rows") / threshold)
    return broadcast(hot_keys.select(*columns, num_salts.alias(NUM_SALTS_COLUMN)))


def left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Left-join on ``keys``, preserving the left column order; null-safe if ``nulls_match``."""
    aliases = {key: f"_key_{position}" for position, key in enumerate(keys)}
    condition = all_of(
        (
            named(key).eqNullSafe(named(alias))
            if nulls_match
            else named(key) == named(alias)
        )
        for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` has input files and they fit within Spark's broadcast threshold."""
    spark, files = df.sparkSession, df.inputFiles()
    return bool(files) and filesystem.fits_size_limit(
        spark, files, get_broadcast_threshold(spark)
    )


def row_hash(df: DataFrame) -> Column:
    """Return a hash of the whole row that is deterministic across task retries."""
    values = [
        to_json(named(name)) if "map<" in dtype else named(name)
        for name, dtype in df.dtypes
    ]
    return xxhash64(*values)


def _salt_hot_keys(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt_col: str
) -> DataFrame:
    """Assign each row of a hot key to one of that key's salt buckets."""
    salt = when(
        col(NUM_SALTS_COLUMN).isNotNull(), pmod(row_hash(df), col(NUM_SALTS_COLUMN))
    ).otherwise(0)
    return (
        left_join(df, hot_keys, keys, nulls_match=True)
        .withColumn(salt_col, salt)
        .drop(NUM_SALTS_COLUMN)
    )


def _replicate_hot_keys(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt_col: str
) -> DataFrame:
    """Replicate each row of a hot key to all of that key's salt buckets."""
    salts = sequence(lit(0), coalesce(col(NUM_SALTS_COLUMN), lit(1)) - 1)
    return left_join(df, hot_keys, keys, nulls_match=True).withColumn(
        salt_col, explode(salts)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
    skewed: Literal["left", "right", "both"] = "both",
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Left-join two tables, salting hot keys on either side to spread them across tasks.

    If the right side's files are small enough to broadcast, salting is skipped. Otherwise the keys
    are counted first; the rows of a hot key are salted by row hash, and matching rows on the other
    side are replicated to every salt bucket. Identical rows get the same salt, so deduplicate first
    or add a column that distinguishes them. The result is the same as for a regular left join.

    Args:
        skewed: the sides that may have hot keys. Keys are counted only on these sides.
        left_keys: a table with about the same key distribution as ``left`` that is cheaper to scan.
    """
    if not nulls_match:
        right = right.filter(all_of(named(key).isNotNull() for key in keys))
    if is_broadcastable(right):
        return left_join(left, right, keys, nulls_match)

    left_hot_keys = (
        find_hot_keys(left if left_keys is None else left_keys, keys)
        if skewed != "right"
        else None
    )
    right_hot_keys = find_hot_keys(right, keys) if skewed != "left" else None
    salt_cols = []
    if left_hot_keys is not None:
        left = _salt_hot_keys(left, left_hot_keys, keys, "_left_part")
        right = _replicate_hot_keys(right, left_hot_keys, keys, "_left_part").drop(
            NUM_SALTS_COLUMN
        )
        salt_cols.append("_left_part")
    if right_hot_keys is None:
        return left_join(left, right, [*keys, *salt_cols], nulls_match).drop(*salt_cols)

    right = _salt_hot_keys(right, right_hot_keys, keys, "_right_part")
    left = _replicate_hot_keys(left, right_hot_keys, keys, "_right_part")
    salt_cols.append("_right_part")
    joined_df = left_join(
        left, right.withColumn("_found", lit(True)), [*keys, *salt_cols], nulls_match
    )
    # A replicated left row always matches in some salt bucket, so drop its unmatched replicas.
    result_df = joined_df.filter(col("_found") | col(NUM_SALTS_COLUMN).isNull())
    return result_df.drop(*salt_cols, "_found", NUM_SALTS_COLUMN)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which must have one row per key."""
    return salted_join(
        df, lookup_df, keys, nulls_match=nulls_match, skewed="left", left_keys=left_keys
    )


def salted_semi_join(
    df: DataFrame, keys_df: DataFrame, left_keys: DataFrame | None = None
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``, salting hot keys. ``keys_df`` must have no duplicates."""
    if is_broadcastable(keys_df):
        # Spark pushes semi joins down, even below an aggregation that produces ``df``.
        return df.join(keys_df, keys_df.columns, "semi").select(*map(named, df.columns))
    flagged_df = lookup_join(
        df,
        keys_df.withColumn("_listed", lit(True)),
        keys_df.columns,
        left_keys=left_keys,
    )
    return flagged_df.filter("_listed").drop("_listed")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows whose key is not in ``keys_df``, or return ``df`` as is if that needs a shuffle.

    Rows with a null in any key column are always kept. ``keys_df`` must not contain nulls.
    """
    if not is_broadcastable(keys_df):
        return df
    has_key = all_of(named(key).isNotNull() for key in keys_df.columns)
    return salted_semi_join(df, keys_df).union(df.filter(~has_key))


def asof_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Add ``value_col`` from the key's latest event at or before each row's ``time_col``, or null.

    Rows and events are unioned, sorted and forward-filled, which avoids join fan-out. The rows of a
    hot key are salted, and its events are replicated to every salt bucket.

    Args:
        events: must have at most one row per key and timestamp, and neither may be null.
    """
    partition_cols = [key]
    if (
        hot_keys := find_hot_keys(df if left_keys is None else left_keys, [key])
    ) is not None:
        df = _salt_hot_keys(df, hot_keys, [key], "_part")
        events = _replicate_hot_keys(events, hot_keys, [key], "_part").drop(
            NUM_SALTS_COLUMN
        )
        partition_cols.append("_part")
    window = Window.partitionBy(*partition_cols).orderBy(
        named(time_col), named(value_col).isNull()
    )
    filled_value = last(named(value_col), True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    combined_df = df.unionByName(events, allowMissingColumns=True).withColumn(
        "_carried", filled_value
    )
    result_df = combined_df.filter(named(value_col).isNull()).drop(value_col, "_part")
    return result_df.withColumnRenamed("_carried", value_col)
