"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and vantage-point trees.

The top of the tree is built from a bounded sample, and its leaves define the shards. Each
fingerprint is assigned to one home shard and replicated to other shards that its search radius
overlaps. Each shard builds a subtree over its local fingerprints and queries it with both local and
replicated fingerprints, so no matching pair is missed.
"""

import math
from collections.abc import Iterator
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct
from xxhash import xxh64_intdigest

from evenkeel.config import get_shuffle_partitions
from evenkeel.llm.records import RecordLayout
from evenkeel.llm.tasks import document_key, make_text_udf, settle, temp_column_name
from evenkeel.llm.training import bounded_sample
from evenkeel.llm.vantage import VantageTree, find_pairs_within_radius
from evenkeel.operators.components import connected_components
from evenkeel.operators.forest import UnionFind
from evenkeel.operators.skew import lookup_join
from evenkeel.workspace import release_materialized

HASH_SEED = 42
SHARD_SIZE = 250_000
MIN_SHARDS = 16
SAMPLE_PER_SHARD = 32
MAX_SAMPLE = 4_000_000
_LEAF_SIZE = 128

_ROUTED_LAYOUT = RecordLayout(fingerprints="uint64")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def simhash(text: str | Column = "text", shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of the full text as a bigint.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles, counting
    duplicates. Shingles are word n-grams with ASCII letters lowercased. A text shorter than
    ``shingle_words`` forms a single shingle, and a text with no words has fingerprint zero.
    """
    return make_text_udf(
        lambda texts: [_simhash(doc, shingle_words) for doc in texts], "bigint"
    )(text)


def _build_shard_tree(fingerprints: DataFrame, shard_size: int) -> VantageTree:
    num_shards = max(MIN_SHARDS, math.ceil(fingerprints.count() / shard_size))
    sample_size = min(num_shards * SAMPLE_PER_SHARD, MAX_SAMPLE)
    sample = bounded_sample(fingerprints, sample_size, col("fingerprint")).toArrow()
    points = sample["fingerprint"].to_numpy().view(np.uint64)
    return VantageTree.build(points, max(1, 3 * len(points) // (2 * num_shards)))[0]


def _route_to_shards(
    fingerprints: DataFrame, tree: VantageTree, max_distance: int
) -> DataFrame:
    """Pack fingerprints by shard, setting ``visiting`` on replicas from other shards."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.sort(batch["fingerprint"].to_numpy().view(np.uint64))
            home_shards = np.empty(len(points), np.int64)
            for shard, local_points in tree.route(points, 0):
                home_shards[np.searchsorted(points, local_points)] = shard
            for shard, nearby in tree.route(points, max_distance):
                home_shard = home_shards[np.searchsorted(points, nearby)]
                # Each pair of shards needs only one comparison, so replicate to the higher shard id.
                for is_replica, routed in enumerate(
                    [nearby[home_shard == shard], nearby[home_shard < shard]]
                ):
                    rows = _ROUTED_LAYOUT.pack(
                        np.full(len(routed), shard), fingerprints=routed
                    )
                    yield rows.append_column(
                        "visiting", pa.repeat(bool(is_replica), len(rows))
                    )

    return fingerprints.mapInArrow(route, f"{_ROUTED_LAYOUT.schema}, visiting boolean")


def _to_edge_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})


def _blocks(rows: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Unpack rows into sorted blocks of about ``SHARD_SIZE`` fingerprints."""
    buffer, count = [], 0
    for row in rows:
        buffer.append(_ROUTED_LAYOUT.unpack(row, "fingerprints"))
        count += len(buffer[-1])
        if count >= SHARD_SIZE:
            yield np.sort(np.concatenate(buffer))
            buffer, count = [], 0
    if buffer:
        yield np.sort(np.concatenate(buffer))


def _search_shard(
    rows: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges for a shard's matching pairs. Local rows must precede replicas.

    Pairs are merged with union-find as they are found, so a large cluster of near duplicates emits
    one edge per fingerprint instead of one per pair. Replicas are streamed in blocks.
    """
    local_points = None
    for is_replica, group in groupby(rows, lambda row: row["visiting"][0].as_py()):
        if not is_replica:
            local_points = np.sort(np.concatenate(list(_blocks(group))))
            tree, leaves = VantageTree.build(local_points, _LEAF_SIZE)
        if local_points is None:
            return
        for queries in _blocks(group) if is_replica else [local_points]:
            vertices = np.union1d(local_points, queries)
            union_find = UnionFind(len(vertices))
            for pair in find_pairs_within_radius(tree, leaves, queries, max_distance):
                union_find.link(
                    *(np.searchsorted(vertices, endpoints) for endpoints in pair)
                )
            roots = vertices[union_find.roots(np.arange(len(vertices)))]
            yield _to_edge_batch(vertices[roots != vertices], roots[roots != vertices])


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 3, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all pairs within ``max_distance``.

    Args:
        fingerprints: a materialized DataFrame of distinct ``fingerprint`` values.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
        for _, shard_rows in groupby(rows, lambda row: row["part"][0].as_py()):
            yield from _search_shard(shard_rows, max_distance)

    points = fingerprints.select("fingerprint")
    routed = _route_to_shards(
        points, _build_shard_tree(points, shard_size), max_distance
    )
    # The search is CPU-heavy relative to its input size, so its partitions must not be coalesced.
    by_shard = routed.repartition(
        max(MIN_SHARDS, get_shuffle_partitions(points.sparkSession)), "part"
    )
    return by_shard.sortWithinPartitions("part", "visiting").mapInArrow(
        search, "a long, b long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Fingerprints match if they differ in at most ``max_distance`` bits, and groups are the connected
    components of those matches. Texts with no words all have fingerprint zero and so share a group.
    Duplicate input rows each produce an output row. Null ids sort last, so ``component_id`` is null
    only if every id in the group is null. ``key`` identifies the document, and ``is_first`` flags
    the representative key of each group. Empty input produces empty output.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    doc_fingerprints = settle(docs.select(document_key().alias("key"), fingerprint))
    sort_key = struct(isnull("key.doc_id").alias("unnamed"), col("key"))
    distinct = settle(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
    )

    components = connected_components(
        find_spanning_edges(distinct, max_distance, shard_size)
    )
    labeled = settle(
        distinct.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
    )
    representatives = (
        labeled.dropna(subset="component")
        .groupBy("component")
        .agg(F.min("own").alias("first"))
    )
    first_key = coalesce("first", "own")["key"].alias("first")
    resolved = settle(
        lookup_join(labeled, settle(representatives), ["component"]).select(
            "fingerprint", first_key
        )
    )
    release_materialized(distinct, components, labeled)
    return lookup_join(doc_fingerprints, resolved, ["fingerprint"]).select(
        "key.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "key",
        (col("key") == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep each group's lowest-id row, unchanged. Exact duplicates collapse to a single row."""
    key_col = temp_column_name(docs)
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    first_keys = groups.filter("is_first").select(col("key").alias(key_col)).distinct()
    return (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(first_keys, key_col)
        .drop(key_col)
    )
