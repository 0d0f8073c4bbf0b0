"""Random sampling for previews, since the first rows of a table are not representative."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit, xxhash64

from evenkeel.config import PREVIEW_ROWS
from evenkeel.operators.dedup import FINGERPRINT_COLUMNS, deduplicate_with_counts
from evenkeel.operators.reshape import top_n_per_group
from evenkeel.operators.skew import left_join
from evenkeel.sources.tables import read_responses


def stratified_sample(
    df: DataFrame,
    by: str,
    columns: Sequence[str],
    sample_size: int = PREVIEW_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows per group and add their sampling ``weight``.

    The rows with the smallest hashes are selected. The sample is uniform within each group and
    depends only on the data and the seed, not on row order or task retries.
    """
    deduped_df = deduplicate_with_counts(df, by, *columns)
    sampled_df = top_n_per_group(
        deduped_df,
        [by],
        [xxhash64(lit(seed), *FINGERPRINT_COLUMNS), *FINGERPRINT_COLUMNS],
        sample_size,
    )
    group_sizes_df = deduped_df.groupBy(by).agg(count("*").alias("n_rows"))
    weight = col("n_rows") / least("n_rows", lit(sample_size))
    return left_join(sampled_df, group_sizes_df, [by], nulls_match=True).select(
        by, "n_rows", weight.alias("weight"), *columns
    )


def preview_sample_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 200 responses per department, each weighted by the rows it represents."""
    columns = ["record_id", "student_id", "received_at", "stress_level"]
    return stratified_sample(read_responses(spark, data_dir), "department", columns)
