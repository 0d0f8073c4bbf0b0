"""Pair each document with the next one by id, without an unpartitioned window."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    lead,
    lit,
    pmod,
    sequence,
)

from evenkeel.config import get_shuffle_partitions
from evenkeel.llm.training import bounded_sample

RANGES_PER_PARTITION = 32


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and ``next_text``, wrapping from last row to first.

    Rows are ordered by id (nulls first), then by text. Null text is treated as empty. Rows are
    range-partitioned on sampled ids, and the first row of each range is also copied to the end of
    the previous range, so a single shuffle co-locates every document with its successor.
    """
    int64_min = np.iinfo(np.int64).min
    keyed_df = docs.select(
        "doc_id",
        coalesce(col("doc_id").cast("bigint"), lit(int(int64_min))).alias("id"),
        coalesce("text", lit("")).alias("text"),
    )
    ids_df = keyed_df.select("id")
    num_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    sample_df = bounded_sample(ids_df, num_ranges, col("id")).union(
        ids_df.agg(F.min("id"))
    )
    bounds = np.unique([row.id for row in sample_df.dropna().collect()] or [int64_min])

    @arrow_udf("struct<own: bigint, opens: boolean>")
    def assign_range(ids: pa.Array) -> pa.Array:
        range_idx = np.searchsorted(bounds, ids, "right") - 1
        return pa.StructArray.from_arrays(
            [range_idx, bounds[range_idx] == ids.to_numpy()], ["own", "opens"]
        )

    copy_flags = sequence(lit(0), col("range.opens").cast("int"))
    exploded_df = keyed_df.withColumn("range", assign_range("id")).withColumn(
        "is_extra", explode(copy_flags)
    )
    routed_df = exploded_df.withColumn(
        "range", pmod(col("range.own") - col("is_extra"), len(bounds))
    )
    next_text = lead("text").over(
        Window.partitionBy("range").orderBy("is_extra", "id", "text")
    )
    paired_df = routed_df.withColumn("next_text", next_text).filter("is_extra = 0")
    return paired_df.select("doc_id", "text", "next_text")
