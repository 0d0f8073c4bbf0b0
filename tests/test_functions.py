"""Tests for cell value parsing and column name normalization."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from evenkeel.functions import cells
from evenkeel.functions.names import (
    LIGHT_NORMALIZER,
    STANDARD_NORMALIZER,
    unique_names,
    unique_names_array,
)
from evenkeel.workspace import create_small_dataframe
from tests.support import settings


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_small_dataframe(
        spark, enumerate(values), f"position int, value {data_type}"
    )
    return [
        row[0]
        for row in df.orderBy("position").select(expression(col("value"))).collect()
    ]


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parses_only_strictly_formatted_numbers(spark, ansi):
    invalid_values = [
        "+4",
        ".5",
        "3.",
        "1e3",
        "4d",
        " 3",
        "3\n",
        "NaN",
        "",
        "\N{FULLWIDTH DIGIT FIVE}",
        None,
    ]
    assert evaluate_expression(spark, cells.as_number, ["12", "-1.5", "007"]) == [
        12.0,
        -1.5,
        7.0,
    ]
    assert evaluate_expression(spark, cells.as_number, invalid_values) == [None] * len(
        invalid_values
    )


def test_parses_only_valid_dates_and_timestamps(spark, ansi):
    valid_values = ["2024-03-05 10:11:12", "2024-03-05T23:59:59", "2024-02-29"]
    invalid_values = [
        "10:30",
        "2024",
        "2025-02-29",
        "2024-03-05 24:00:00",
        "2024-03-05 ",
        "0000-01-01",
        "",
    ]
    timestamps = [
        datetime(2024, 3, 5, 10, 11, 12),
        datetime(2024, 3, 5, 23, 59, 59),
        datetime(2024, 2, 29),
    ]
    assert evaluate_expression(
        spark, cells.as_timestamp, valid_values + invalid_values
    ) == timestamps + [None] * len(invalid_values)
    assert evaluate_expression(spark, cells.as_date, valid_values[1:]) == [
        date(2024, 3, 5),
        date(2024, 2, 29),
    ]


def test_canonical_number_preserves_precision(spark):
    cases = {
        "007.50": "7.5",
        "-0.00": "0",
        "-0.010": "-0.01",
        "100": "100",
        "10.0": "10",
        "12345678901234567891": "12345678901234567891",
        "1.": "1.",
        "0x0": "0x0",
    }
    assert evaluate_expression(spark, cells.canonical_number, cases) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "rule, names",
    [
        (
            STANDARD_NORMALIZER,
            ["sleep_hrs_day", "a___b", "v1_2", "tired?", "r\xe9ponse", ""],
        ),
        (
            LIGHT_NORMALIZER,
            ["sleep_(hrs/day)", "a_-_b", "v1.2", "tired?", "r\xe9ponse", ""],
        ),
    ],
)
def test_name_normalization_matches_in_python_and_spark(spark, rule, names):
    headers = [
        "Sleep (hrs/day)",
        "A - B",
        "V1.2",
        "\tTired?\xa0",
        "R\xc9PONSE\N{IDEOGRAPHIC SPACE}",
        " ",
    ]
    assert [rule.of_text(header) for header in headers] == names
    assert evaluate_expression(spark, rule.of_column, headers) == names


def test_duplicate_names_get_first_unused_suffix(spark):
    headers = [["a", "a", "a_2", "a"], ["a_2", "a", "a"], ["", ""], []]
    expected = [["a", "a_2", "a_2_2", "a_3"], ["a_2", "a", "a_3"], ["", "_2"], []]
    assert list(map(unique_names, headers)) == expected
    assert (
        evaluate_expression(spark, unique_names_array, headers, "array<string>")
        == expected
    )
