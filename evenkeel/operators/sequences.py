"""Running sums and lag values over groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lit,
    spark_partition_id,
    struct,
)

from evenkeel.operators.skew import NUM_SALTS_COLUMN, find_hot_keys, left_join
from evenkeel.workspace import materialize

_RANGE_PARTITION_COLUMN = "_section"


class SkewAwareWindow:
    """Window calculations over ordered groups that stay balanced in the presence of hot keys.

    Groups that are not hot use a regular window. Hot groups are split into consecutive, equally
    sized range partitions that are processed in parallel. A second window, over one summary row per
    partition, computes the values carried over from preceding partitions. Tied rows stay in the
    same partition.

    Args:
        df: scanned more than once, so it should be materialized.
        order: the sort columns, which are sorted ascending and must be non-null.
    """

    def __init__(
        self, df: DataFrame, partition_by: Sequence[str], order: Sequence[str]
    ):
        self._order = list(order)
        self._ordinary = df
        self._hot = None
        self._keys = list(partition_by)
        hot_keys = find_hot_keys(df, partition_by)
        if hot_keys is not None:
            flagged_df = left_join(df, hot_keys, partition_by, nulls_match=True)
            self._ordinary = flagged_df.filter(isnull(NUM_SALTS_COLUMN)).drop(
                NUM_SALTS_COLUMN
            )
            hot_df = flagged_df.filter(isnotnull(NUM_SALTS_COLUMN)).drop(
                NUM_SALTS_COLUMN
            )
            partitioned_df = hot_df.repartitionByRange(*partition_by, *order)
            # Range boundaries are sampled, so materialize to keep them stable across later reads.
            self._hot = materialize(
                partitioned_df.withColumn(_RANGE_PARTITION_COLUMN, spark_partition_id())
            )
            self._keys.append(_RANGE_PARTITION_COLUMN)
        self._section = Window.partitionBy(*self._keys)
        self._group = Window.partitionBy(*partition_by)

    def _inherit(self, summary: Column, **carry_columns: Column) -> DataFrame:
        """Add ``carry_columns``, derived from per-partition summaries; null outside hot groups."""
        regular_df = self._ordinary.withColumns(
            {name: lit(None) for name in carry_columns}
        )
        if self._hot is None:
            return regular_df
        summaries_df = self._hot.groupBy(*self._keys).agg(summary.alias("_summary"))
        # Safe to broadcast: the row count is at most shuffle partitions plus hot keys.
        carry_df = broadcast(summaries_df.withColumns(carry_columns).drop("_summary"))
        hot_df = left_join(self._hot, carry_df, self._keys, nulls_match=True)
        return hot_df.unionByName(regular_df, allowMissingColumns=True)

    def running_sum(self, value: Column, running_col: str, total_col: str) -> DataFrame:
        """Add the running sum of ``value``, including tied rows, and the group total."""
        df = self._inherit(
            F.sum(value),
            _before=F.sum("_summary").over(self._group.orderBy(_RANGE_PARTITION_COLUMN))
            - col("_summary"),
            _total=F.sum("_summary").over(self._group),
        )
        local_running_sum = F.sum(value).over(self._section.orderBy(*self._order))
        sums = {
            running_col: coalesce("_before", lit(0)) + local_running_sum,
            total_col: coalesce("_total", F.sum(value).over(self._section)),
        }
        return df.withColumns(sums).drop("_before", "_total", _RANGE_PARTITION_COLUMN)

    def previous(self, value_col: str, output_col: str) -> DataFrame:
        """Add the lag of the non-null column ``value_col``; null for a group's first row."""
        last_row = F.max(struct(*self._order, col(value_col).alias("_value")))
        df = self._inherit(
            last_row,
            _before=lag("_summary._value").over(
                self._group.orderBy(_RANGE_PARTITION_COLUMN)
            ),
        )
        local_lag = lag(value_col).over(self._section.orderBy(*self._order))
        return df.withColumn(output_col, coalesce(local_lag, "_before")).drop(
            "_before", _RANGE_PARTITION_COLUMN
        )
