"""Partition responses by survey day, overwriting only the partitions that receive new rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from evenkeel.functions.cells import as_date
from evenkeel.functions.columns import finite_or_null, isin_null_safe, start_of_day
from evenkeel.operators.dedup import anti_join_by_fingerprint
from evenkeel.sources.stored import PartitionedTable, collect_distinct_values
from evenkeel.sources.tables import read_responses
from evenkeel.workspace import materialize, new_output_path

DAY_COLUMN = "survey_day"
LOAD_NO_COLUMN = "load_no"
FIRST_LOAD_DATE = date(2025, 3, 1)


def load_daily_partitions(
    batch_df: DataFrame, path: str, load_no: int
) -> PartitionedTable:
    """Insert the batch rows not already in the table, tagged with ``load_no``; return the table.

    Rows without a parseable survey date go to the null partition. Partitions with no new rows are
    not rewritten, so reloading a batch writes nothing.
    """
    dated_df = batch_df.withColumn(DAY_COLUMN, as_date("survey_date"))
    schema = dated_df.withColumn(LOAD_NO_COLUMN, lit(load_no)).schema
    table = PartitionedTable(batch_df.sparkSession, path, schema, DAY_COLUMN)
    if not table.exists():
        table.replace(dated_df.distinct().withColumn(LOAD_NO_COLUMN, lit(load_no)))
        return table

    existing_df = table.read(collect_distinct_values(dated_df, DAY_COLUMN))
    new_df = materialize(
        anti_join_by_fingerprint(dated_df.distinct(), existing_df)
    ).withColumn(LOAD_NO_COLUMN, lit(load_no))
    affected_days = collect_distinct_values(new_df, DAY_COLUMN)
    if affected_days:
        table.replace(
            existing_df.filter(isin_null_safe(DAY_COLUMN, affected_days)).unionByName(
                new_df
            )
        )
    return table


def summarize_daily_partitions(df: DataFrame, load_no: int) -> DataFrame:
    """Return each partition's row count, rows added by a load, resulting action and mean stress."""
    daily_df = df.groupBy(DAY_COLUMN).agg(
        count("*").alias("n_rows"),
        count_if(col(LOAD_NO_COLUMN) == load_no).alias("n_added"),
        avg(finite_or_null("stress_level")).alias("avg_stress"),
    )
    n_added = col("n_added")
    action = (
        when(n_added == 0, "kept")
        .when(n_added == col("n_rows"), "created")
        .otherwise("replaced")
    )
    return daily_df.select(
        DAY_COLUMN, "n_rows", "n_added", action.alias("action"), "avg_stress"
    )


def replace_late_days(
    spark: SparkSession, data_dir: str, first_load_date: date = FIRST_LOAD_DATE
) -> DataFrame:
    """Load responses received before ``first_load_date``, then the rest, and summarize each day."""
    responses = read_responses(spark, data_dir)
    is_initial_load = col("received_at") < start_of_day(first_load_date)
    path = f"{new_output_path(spark, 'days')}/responses"
    load_daily_partitions(responses.filter(is_initial_load), path, load_no=1)
    table = load_daily_partitions(
        responses.filter(~is_initial_load | col("received_at").isNull()),
        path,
        load_no=2,
    )
    return summarize_daily_partitions(table.read(), load_no=2)
