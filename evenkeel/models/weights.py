"""Raking (iterative proportional fitting): weight answered responses to match overall margins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide

from evenkeel.config import LEVEL_COLUMN
from evenkeel.functions.columns import finite_or_null
from evenkeel.operators.dedup import select_distinct_rows
from evenkeel.operators.skew import lookup_join
from evenkeel.sources.tables import read_responses
from evenkeel.workspace import materialize, release_materialized

MARGINS = ("gender", "department", "year")
NUM_RAKING_ITERATIONS = 20


def _adjust_to_margin(cells_df: DataFrame, margin_col: str) -> DataFrame:
    """Rescale weights so that each category's weighted answered count equals its total row count."""
    factor = try_divide(F.sum("n_all"), F.sum(col("weight") * col("n_answered")))
    factors_df = cells_df.groupBy(margin_col).agg(
        coalesce(factor, lit(1.0)).alias("factor")
    )
    joined_df = lookup_join(cells_df, factors_df, [margin_col], nulls_match=True)
    return joined_df.withColumn("weight", col("weight") * col("factor")).drop("factor")


def compute_raking_weights(
    responses: DataFrame,
    margins: Sequence[str] = MARGINS,
    sweeps: int = NUM_RAKING_ITERATIONS,
) -> DataFrame:
    """Return the per-response weight for each combination of margin values with answered responses.

    Each of the ``sweeps`` iterations adjusts the margins in turn, scaling each category's answered
    rows to its total row count. The responses are scanned once to build a contingency table, and
    each adjustment is one aggregation and one join on that table.
    """
    df = select_distinct_rows(
        responses, *margins, finite_or_null(LEVEL_COLUMN).alias(LEVEL_COLUMN)
    )
    cells_df = materialize(
        df.groupBy(*margins).agg(
            count("*").alias("n_all"),
            count(LEVEL_COLUMN).alias("n_answered"),
            avg(LEVEL_COLUMN).alias("avg_stress"),
            lit(1.0).alias("weight"),
        )
    )
    for margin_col in list(margins) * sweeps:
        previous_df = cells_df
        cells_df = materialize(_adjust_to_margin(cells_df, margin_col))
        release_materialized(previous_df)
    return cells_df.filter(col("n_answered") > 0).select(
        *margins, "n_answered", "weight", "avg_stress"
    )


def nonresponse_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights by gender, department and year that correct mean stress for nonresponse."""
    return compute_raking_weights(read_responses(spark, data_dir))
