"""Test the helpers that run inside Spark tasks against simple reference implementations."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id, when

from evenkeel.llm.records import VARINT, RecordLayout
from evenkeel.llm.running import with_running_totals
from evenkeel.llm.tasks import Parts
from evenkeel.llm.training import stratified_sample
from evenkeel.llm.words import Words
from tests.llm.corpus import split_words
from tests.support import get_executed_plan, collect_rows


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab \t\n\x0b\x00\x1cé😀", max_size=40), max_size=6))
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = Words.spaced([text.encode() for text in texts])
    tokens = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert tokens == [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(tokens)) == len(set(zip(hashes, tokens)))


def test_folded_words_ignore_case_and_punctuation_and_track_offsets():
    texts = ["", "«ÉTÉ», dit—il 42x", "日本。語"]
    words = Words.folded([text.encode() for text in texts])
    tokens = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert tokens == ["été", "dit", "il", "42x", "日", "本", "語"]
    start, end = words.char_spans(np.array([1, 2]), np.array([1, 6]), np.array([2, 6]))
    assert [texts[1][start[0] : end[0]], texts[2][start[1] : end[1]]] == [
        "dit—il",
        "語",
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(0, 2**63 - 1) | st.integers(0, 300))
    )
)
def test_records_round_trip_in_order_within_each_partition(records):
    layout = RecordLayout(wide="int64", narrow=VARINT)
    parts, values = np.array(records, np.int64).reshape(-1, 2).T
    rows = pa.table(layout.pack(parts, wide=values, narrow=values))
    expected = [value for _, value in sorted(records, key=lambda record: record[0])]
    assert (
        layout.unpack(rows, "wide").tolist()
        == layout.unpack(rows, "narrow").tolist()
        == expected
    )
    assert np.repeat(rows["part"], layout.per_row(rows, "wide")).tolist() == sorted(
        parts
    )


def test_running_totals_carry_across_range_partitions(spark, strained):
    df = spark.range(1000).select(
        (col("id") * 37 % 1000).alias("rank"), col("id").alias("n")
    )
    actual = sorted(
        collect_rows(with_running_totals(df, ["rank"], total=col("n"), place=lit(1)))
    )
    assert [row[2] for row in actual] == list(accumulate(row[1] for row in actual))
    assert [row[3] for row in actual] == list(range(1, 1001))


def test_stratified_sample_is_bounded_keeps_rare_classes_and_ignores_partitioning(
    spark,
):
    df = spark.range(5000).withColumn("kind", when(col("id") >= 20, "common"))
    first, second = (
        collect_rows(stratified_sample(df.repartition(n), ["kind"], 100, col("id")))
        for n in (1, 5)
    )
    assert first == second and 90 <= len(first) <= 200
    assert sum(kind is None for _, kind in first) == 20


def test_task_count_scales_with_load_and_partitions_are_assigned_evenly(spark):
    assert [Parts.for_load(spark, load, 10) for load in (0, 160, 10**5)] == [
        (64, 8),
        (64, 16),
        (10_000, 10_000),
    ]
    grouped = Parts(64, 16).group(
        spark.range(640).select((col("id") % 64).alias("part"))
    )
    tasks = grouped.count().select(spark_partition_id())
    assert sorted(collect_rows(tasks)) == [
        (task,) for task in range(16) for _ in range(4)
    ]
    assert get_executed_plan(tasks).count("Exchange") == 1
