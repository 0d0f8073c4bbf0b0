"""Equal-width histograms between the minimum and maximum finite value of each series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from evenkeel.config import HISTOGRAM_BINS
from evenkeel.functions.columns import is_finite, named
from evenkeel.workspace import materialize


def compute_histograms(
    df: DataFrame,
    series_col: str,
    value_col: str,
    weight: str | None = None,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Return ``lo``, ``hi`` and ``histogram`` (the bin counts) for each series with finite values.

    Bins are left-closed and the last bin includes ``hi``; a constant series falls in the first bin.
    The input is scanned twice. The ranges are materialized between scans, so Spark knows their size
    and can broadcast them if they are small enough.
    """
    value = named(value_col).cast("double")
    lo = col("lo")
    hi = col("hi")
    finite_df = df.filter(is_finite(value_col))
    ranges_df = finite_df.groupBy(series_col).agg(
        F.min(value).alias("lo"), F.max(value).alias("hi")
    )
    bin_index = least(floor((value - lo) * bins / (hi - lo)), lit(bins - 1))
    sparse_counts_df = (
        finite_df.join(materialize(ranges_df), series_col)
        .groupBy(
            series_col,
            "lo",
            "hi",
            when(hi > lo, bin_index).otherwise(0).cast("int").alias("bin"),
        )
        .agg(F.sum(named(weight) if weight else lit(1)).alias("n_rows"))
        .groupBy(series_col, "lo", "hi")
        .agg(map_from_entries(collect_list(struct("bin", "n_rows"))).alias("counts"))
    )
    dense_counts = transform(
        sequence(lit(0), lit(bins - 1)),
        lambda i: coalesce(try_element_at("counts", i), lit(0)),
    )
    return sparse_counts_df.select(
        series_col, "lo", "hi", dense_counts.alias("histogram")
    )
