"""Global running totals, computed without moving the table to a single partition."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, spark_partition_id
from pyspark.sql.types import LongType, StructField, StructType

from evenkeel.llm.tasks import settle
from evenkeel.workspace import create_small_dataframe


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], **totals: Column
) -> DataFrame:
    """Add an inclusive running total for each non-null integer expression in ``totals``.

    Rows are range-partitioned and summed within each partition. The result is materialized so that
    later reads see the same sampled range boundaries, and each partition is then offset by the
    totals of the preceding ones. Only one row per partition is collected to the driver. The order
    of tied rows is nondeterministic.

    Args:
        df: the input. It is scanned twice, so it should be materialized.
        order_by: the sort columns, ascending with nulls first.
    """
    total_cols = list(totals)

    def cumsum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = dict.fromkeys(total_cols, 0)
        for batch in filter(len, batches):
            for name in total_cols:
                running_sums = np.cumsum(batch[name].to_numpy()) + carry[name]
                carry[name] = running_sums[-1]
                batch = batch.append_column(f"_{name}_in_range", pa.array(running_sums))
            yield batch

    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    values = {name: value.cast("bigint") for name, value in totals.items()}
    partitioned = partitioned.withColumns({**values, "_range": spark_partition_id()})
    sum_fields = [StructField(f"_{name}_in_range", LongType()) for name in total_cols]
    materialized = settle(
        partitioned.mapInArrow(
            cumsum_partition, StructType([*partitioned.schema, *sum_fields])
        )
    )

    partition_sums = sorted(materialized.groupBy("_range").sum(*total_cols).collect())
    partition_ids, *sum_columns = zip(*partition_sums) if partition_sums else [()]
    offsets = create_small_dataframe(
        df.sparkSession,
        zip(partition_ids, *(accumulate(column, initial=0) for column in sum_columns)),
        ", ".join(["_range int", *(f"_{name}_before bigint" for name in total_cols)]),
    )
    with_totals = materialized.join(broadcast(offsets), "_range").withColumns(
        {name: col(f"_{name}_before") + col(f"_{name}_in_range") for name in total_cols}
    )
    return with_totals.select(*df.columns, *total_cols)
