"""Tests for the ETL stages using real files. All survey responses are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from evenkeel.config import MASTER_TABLE, INGESTED_AT_COLUMN
from evenkeel.plans import drops
from evenkeel.quality.cells import convert_tables
from evenkeel.quality.rows import quarantine_invalid
from evenkeel.sources import tables
from evenkeel.workspace import create_small_dataframe
from tests import awkward
from tests.support import assert_same_rows, create_dataframe, collect_rows

PRIMARY_CSV = """Student ID,Gender,Age,Stress-Level,Sleep Duration,Study (Hours),Survey Date
1,F,19,1,8.0,2,2024-03-01
2,M,20,2,7.5,3,2024-03-01
2,M,20,2,7.50,3,2024-03-01 00:00:00
3,F,20,3,7.0,4,2024-03-02
4,M,21,4,6.0,5,2024-03-02
5,,22,5,5.5,6,2024-03-03
6,F,19,6,5.0,7,last week
7,M,23,,,1,2024-03-04
"""
SECONDARY_CSV = f"{awkward.BOM}Student ID,Department,Age\r\n1,Math,19\r\n2,Art,20\r\n3,Math,20\r\n9,Law,30\r\n"
INPUT_FILES = {
    "Stress_Dataset.csv": PRIMARY_CSV,
    "StressLevelDataset.csv": SECONDARY_CSV,
}


def test_run_drops_writes_bucketed_and_joined_records(spark, tmp_path):
    landing_df = create_dataframe(spark, tables.LANDING, awkward.make_landing_files())
    drops.run_drops(landing_df, str(tmp_path))
    drops.run_drops(landing_df.filter("drop_id = 2"), str(tmp_path))

    master_df = spark.read.parquet(str(tmp_path / "transform" / MASTER_TABLE))
    assert master_df.filter(col(INGESTED_AT_COLUMN).isNull()).isEmpty()
    assert_same_rows(
        master_df.select(
            "drop_id", "record.stress_level", "stress_bucket", "record_right.x"
        ),
        [
            (2, "4", "low", "a"),
            (2, "4", "low", "b"),
            (2, "5", "moderate", "a"),
            (2, "6", "high", None),
        ],
    )


def test_every_distinct_response_is_either_quarantined_or_accepted(
    spark, sample_dir, tmp_path
):
    responses_df = tables.read_responses(spark, sample_dir)
    quarantined_df, accepted_df = quarantine_invalid(responses_df, str(tmp_path))
    combined_df = quarantined_df.drop("failed_columns").union(accepted_df)
    assert combined_df.exceptAll(responses_df.distinct()).isEmpty()
    assert (
        combined_df.count() == responses_df.distinct().count() > accepted_df.count() > 0
    )


def test_convert_tables_writes_inferred_types(spark, tmp_path):
    df = create_small_dataframe(
        spark,
        [(1, "02", "2024-03-05", "x")],
        "id int, score string, due_date string, note string",
    )
    convert_tables({"answers": df}, str(tmp_path))
    assert collect_rows(spark.read.parquet(str(tmp_path / "answers"))) == [
        (1, 2.0, date(2024, 3, 5), "x")
    ]
