from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count_distinct, desc

from evenkeel.llm import queries
from evenkeel.llm.sharding import (
    assign_shards,
    balance_shards,
    load_slot_map,
    with_storage_position,
    with_shard_position,
    save_slot_map,
    update_slot_map,
    write_sorted_shards,
    write_shards,
)
from tests.llm.corpus import documents, make_edge_case_rows, prose, write_corpus
from tests.support import assert_same_rows, collect_rows

ROWS = [(n, prose(n % 900, 10 + n % 900 % 70)) for n in range(1500)]


def shard_skew_ratio(sharded_df) -> float:
    sizes = Counter()
    for row in sharded_df.collect():
        sizes[row.shard] += len((row.text or "").encode()) + 1
    return max(sizes.values()) / min(sizes.values())


def test_layout_has_balanced_bytes_contiguous_positions_and_colocated_duplicates(
    spark, tmp_path
):
    rows = [*ROWS, (-1, None), (-2, ""), (-3, "é")]
    layout = queries.shard_layout(spark, write_corpus(tmp_path, rows)).collect()
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    sizes = Counter()
    positions = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in layout:
        assert (row.size, row.text_crc32) == (
            len(texts[row.doc_id]) + 1,
            crc32(texts[row.doc_id]),
        )
        sizes[row.shard] += row.size
        positions[row.shard].append(row.slot)
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert len(layout) == len(rows) and sorted(sizes) == list(range(8))
    assert max(sizes.values()) < 1.01 * min(sizes.values())
    assert all(sorted(slots) == list(range(len(slots))) for slots in positions.values())
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_oversized_group_is_split_across_shards(spark):
    docs = documents(spark, ROWS + [(n, prose(0, 60)) for n in range(2000, 2800)])
    slot_map = balance_shards(docs, 8, group="text")
    assert len(slot_map.scattered) == 1
    assert shard_skew_ratio(assign_shards(docs, slot_map, "text")) < 1.02


def test_groups_sharing_a_slot_with_oversized_group_are_not_split(spark):
    docs = documents(spark, ROWS + [(n, prose(0, 60)) for n in range(2000, 2800)])
    slot_map = balance_shards(docs, 8, group="text", slots=32)
    groups = assign_shards(docs, slot_map, "text").groupBy("text")
    shard_counts = groups.agg(count_distinct("shard").alias("n"))
    split_flags = shard_counts.select(col("n") > 1, slot_map.is_scattered(col("text")))
    assert Counter(collect_rows(split_flags)) == {(True, True): 1, (False, False): 900}


def test_slot_map_version_increments_only_when_rebalancing_is_needed(spark, tmp_path):
    docs = documents(spark, ROWS)
    subset = documents(spark, ROWS[:1000])
    first, unchanged, updated = (
        update_slot_map(df, 8, str(tmp_path), "doc_id") for df in (docs, docs, subset)
    )
    assert (
        unchanged == first
        and updated == load_slot_map(spark, str(tmp_path))
        and updated.version == 2
    )
    assert 0 < len(updated.moved_since(first)) < 100


def test_written_shards_preserve_storage_order(spark, strained, tmp_path):
    conflicting_df = documents(spark, ROWS).selectExpr(
        "*", "'x' AS shard", "'x' AS position"
    )
    numbered_df = with_storage_position(conflicting_df.orderBy(desc("doc_id")))
    write_sorted_shards(
        assign_shards(numbered_df, balance_shards(numbered_df, 2)), str(tmp_path)
    )
    for shard in range(2):
        files = sorted((tmp_path / f"shard={shard}").glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        expected = sorted(len(ROWS) - 1 - row["doc_id"] for row in rows)
        assert rows and [row["position"] for row in rows] == expected


@pytest.mark.parametrize("shards", [9, 7, 8])
def test_rebalancing_keeps_data_movement_near_minimum(spark, shards):
    docs = documents(spark, ROWS)
    first = balance_shards(docs, 8)
    second = balance_shards(docs, shards, first)
    before, after = (assign_shards(docs, slot_map) for slot_map in (first, second))
    num_moved = (
        before.select("doc_id", "shard")
        .exceptAll(after.select("doc_id", "shard"))
        .count()
    )
    assert second.version == 2 and shard_skew_ratio(after) < 1.02
    assert num_moved <= abs(shards - 8) * len(ROWS) / 7
    assert bool(second.moved_since(first)) == (shards != 8)


def test_versions_are_persisted_and_never_overwritten(spark, tmp_path):
    docs = documents(spark, [*ROWS[:200], *make_edge_case_rows()])
    output_dir = str(tmp_path)
    first = write_shards(docs, output_dir, 3)
    second = write_shards(docs, output_dir, 4)
    assert [
        load_slot_map(spark, f"{output_dir}/maps", version) for version in (1, None)
    ] == [first, second]
    stored_df = spark.read.parquet(f"{output_dir}/version=2")
    assert_same_rows(stored_df, collect_rows(assign_shards(docs, second)))
    with pytest.raises(FileExistsError):
        save_slot_map(spark, f"{output_dir}/maps", balance_shards(docs, 5, first))


def test_edge_case_rows_get_positions_and_keep_their_columns(spark):
    docs = documents(spark, make_edge_case_rows())
    sharded_df = with_shard_position(assign_shards(docs, balance_shards(docs, 2)))
    assert_same_rows(
        sharded_df.drop("virtual_slot", "shard", "position"), collect_rows(docs)
    )
    positions = collect_rows(sharded_df.select("shard", "position"))
    sizes = Counter(shard for shard, _ in positions)
    assert sorted(positions) == [
        (shard, n) for shard in sorted(sizes) for n in range(sizes[shard])
    ]


def test_empty_input_distributes_slots_evenly(spark):
    assert set(Counter(balance_shards(documents(spark, []), 8).shard_of).values()) == {
        512
    }
