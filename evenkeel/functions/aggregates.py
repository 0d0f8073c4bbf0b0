"""Partial aggregation of means, so that rows can be pre-aggregated before a join or expansion."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from evenkeel.functions.columns import finite_or_null, named


def partial_mean_aggs(column: str, weight: Column | int = 1) -> list[Column]:
    """Return aggregate expressions for the weighted sum and count of a column's finite values."""
    value = finite_or_null(column)
    return [
        F.sum(value.cast("double") * weight).alias(f"{column}_sum"),
        F.sum(when(value.isNotNull(), weight).otherwise(0)).alias(f"{column}_count"),
    ]


def merge_partial_means(column: str) -> list[Column]:
    """Return aggregate expressions that roll ``partial_mean_aggs`` up to a coarser grouping."""
    return [
        F.sum(named(f"{column}_{suffix}")).alias(f"{column}_{suffix}")
        for suffix in ("sum", "count")
    ]


def finalize_mean(column: str, weight: Column | int = 1) -> Column:
    """Aggregate ``partial_mean_aggs`` results into a mean, or null if there are no values."""
    total, count = (
        F.sum(named(f"{column}_{suffix}") * weight) for suffix in ("sum", "count")
    )
    return try_divide(total, count)


def share_of_group(count_col: str, *partition_cols: str) -> Column:
    """Return each row's fraction of its partition's ``count_col`` total, for aggregated tables."""
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*partition_cols))
