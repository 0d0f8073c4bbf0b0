"""Joining two tables on whichever candidate key they share."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_intersect, col, lit

from evenkeel.config import JOIN_KEYS
from evenkeel.functions.cells import canonical_number
from evenkeel.functions.columns import (
    floating_columns,
    is_finite,
    named,
    numeric_columns,
)
from evenkeel.functions.names import unique_names
from evenkeel.operators.skew import salted_join

RIGHT_SUFFIX = "_right"


class DuplicateKeyError(ValueError):
    """Raised when the right table has duplicate join keys, which would fan out the join."""


def find_join_key(
    left: DataFrame, right: DataFrame, candidates: Sequence[str] = JOIN_KEYS
) -> str | None:
    return next(
        (key for key in candidates if key in left.columns and key in right.columns),
        None,
    )


def common_join_keys(left_names: Column, right_names: Column) -> Column:
    """The candidate keys that are in both of two arrays of column names, best first."""
    return array_intersect(
        array_intersect(lit(list(JOIN_KEYS)), left_names), right_names
    )


def _normalize_join_key(left: DataFrame, right: DataFrame, key: str) -> Column:
    """Return a key expression that is safe to compare even if only one side is numeric."""
    same_type = left.schema[key].dataType == right.schema[key].dataType
    if same_type or (key in numeric_columns(left) and key in numeric_columns(right)):
        return named(key)
    return canonical_number(named(key).cast("string"))


def get_matching_rows(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``right`` whose key occurs in ``left``."""
    key_expr = _normalize_join_key(left, right, key)
    return right.join(
        left.select(key_expr.alias("_on")), key_expr == col("_on"), "semi"
    )


def alias_right_columns(left: DataFrame, right: DataFrame) -> list[Column]:
    """Return the columns of ``right``, aliased to avoid name collisions with ``left``."""
    suffixed_names = [
        name + RIGHT_SUFFIX if name in left.columns else name for name in right.columns
    ]
    aliases = unique_names([*left.columns, *suffixed_names])[len(left.columns) :]
    return [named(old).alias(new) for old, new in zip(right.columns, aliases)]


def enrich(
    left: DataFrame,
    right: DataFrame,
    candidates: Sequence[str] = JOIN_KEYS,
    *,
    validate: bool = False,
    skewed: Literal["left", "right", "both"] = "both",
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Left-join on the first candidate key that both tables have; without one, return ``left``.

    Missing keys (null, NaN, infinite) never match and repeated keys multiply rows. Other right
    columns whose names the left table uses too end in ``_right``.

    Args:
        validate: raise ``RepeatedKeys`` instead of multiplying rows.
        skewed, left_keys: as for ``balanced_join``.
    """
    key = find_join_key(left, right, candidates)
    if key is None:
        return left
    key_expr = _normalize_join_key(left, right, key)
    if key in floating_columns(right):
        right = right.filter(is_finite(key))

    keyed_right = right.select(
        key_expr.alias("_on"), *alias_right_columns(left, right.drop(key))
    )
    if (
        validate
        and not keyed_right.select("_on")
        .dropna()
        .groupBy("_on")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        raise DuplicateKeyError(f"The right table repeats values of {key}.")

    keys_df = (left if left_keys is None else left_keys).select(key_expr.alias("_on"))
    keyed_left = left.withColumn("_on", key_expr)
    return salted_join(
        keyed_left, keyed_right, ["_on"], skewed=skewed, left_keys=keys_df
    ).drop("_on")
