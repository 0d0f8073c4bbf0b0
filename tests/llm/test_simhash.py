import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from evenkeel.llm import queries
from evenkeel.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
    find_spanning_edges,
)
from evenkeel.llm.vantage import VantageTree, find_pairs_within_radius, hamming_distance
from evenkeel.workspace import materialize, create_small_dataframe
from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    prose,
    read_corpus,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.sum(hashes >> np.uint64(bit) & 1) > len(hashes)
    )


def connected_components(num_nodes, edges):
    labels = np.arange(num_nodes)
    while True:
        new_labels = labels.copy()
        np.minimum.at(new_labels, edges[0], labels[edges[1]])
        np.minimum.at(new_labels, edges[1], labels[edges[0]])
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]


def reference_clusters(points):
    points = np.array(points, np.uint64)
    return connected_components(
        len(points), np.nonzero(hamming_distance(points[:, None], points) <= 3)
    )


def make_clustered_points():
    """Generate isolated points, chains of nearby points, and one dense cluster."""
    rng = np.random.default_rng(0)

    def make_flip_masks(count, num_bits):
        bit_masks = np.uint64(1) << rng.integers(64, size=(count, num_bits)).astype(
            np.uint64
        )
        return np.bitwise_xor.reduce(bit_masks, axis=1)

    isolated = rng.integers(2**64, size=1500, dtype=np.uint64)
    chains = [
        start ^ np.bitwise_xor.accumulate(make_flip_masks(20, n % 3 + 2))
        for n, start in enumerate(isolated[:60])
    ]
    return np.unique(
        np.concatenate([isolated, *chains, isolated[-1] ^ make_flip_masks(1000, 3)])
    )


def test_vp_tree_finds_exactly_the_pairs_within_radius_and_prunes():
    points = make_clustered_points()
    tree, leaves = VantageTree.build(points, 16)
    pairs = {
        pair
        for a, b in find_pairs_within_radius(tree, leaves, points, 3)
        for pair in zip(a, b)
    }
    assert pairs == set(
        zip(
            *(
                points[indices]
                for indices in np.nonzero(
                    hamming_distance(points[:, None], points) <= 3
                )
            )
        )
    )
    assert (
        sum(
            len(leaves[leaf]) * len(candidates)
            for leaf, candidates in tree.route(points, 3)
        )
        < len(points) ** 2 / 3
    )


@pytest.mark.parametrize("shard_size", [50, 100_000])
def test_spanning_edges_preserve_connected_components_across_shards(spark, shard_size):
    points = make_clustered_points()
    df = create_small_dataframe(
        spark, zip(points.view(np.int64).tolist()), "fingerprint bigint"
    )
    edges = find_spanning_edges(materialize(df.repartition(3)), 3, shard_size).toArrow()
    endpoints = [
        np.searchsorted(points, edges[column].to_numpy().view(np.uint64))
        for column in "ab"
    ]
    assert np.array_equal(
        connected_components(len(points), endpoints), reference_clusters(points)
    )


def test_sample_corpus_near_duplicates_match_reference(spark, sample_dir):
    rows = sorted(
        (row["doc_id"], reference_fingerprint(row["text"]))
        for row in read_corpus(sample_dir)
    )
    groups = reference_clusters([fingerprint for _, fingerprint in rows])
    expected = [
        (doc_id, f"{bits:016x}", rows[group][0])
        for (doc_id, bits), group in zip(rows, groups)
    ]
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_single_shingle_simhash_equals_spark_xxhash64(spark):
    docs = documents(spark, [(1, " A\té  C ")])
    assert len(set(docs.select(simhash(), xxhash64(lit("a é c"))).first())) == 1


def test_near_duplicate_groups_handles_edge_case_rows(spark, strained):
    rows = [*make_edge_case_rows(), (None, prose(-3, 40).upper(), "en", "odd")]
    groups = near_duplicate_groups(documents(spark, rows)).collect()
    texts = {doc_id: text for doc_id, text, *_ in rows if doc_id not in (None, 9050)}
    assert len(groups) == len(rows)
    for row in groups:
        if row.doc_id in texts:
            assert row.fingerprint % 2**64 == reference_fingerprint(texts[row.doc_id])
            assert row.component_id == (
                row.doc_id if split_words(texts[row.doc_id]) else 9000
            )
    assert {row.component_id for row in groups if row.doc_id is None} == {
        None,
        -5,
        9000,
    }


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = prose(1, 3000)
    originals = [(1, long_text), (2, "a b"), (2, "c d"), (3, None), (None, "only here")]
    duplicates = [
        (1, long_text),
        (7, f"{long_text} end"),
        (None, long_text),
        (8, "A  B"),
        (9, ""),
        (None, "only here"),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, originals + duplicates))
    assert_same_rows(deduplicated_df, collect_rows(documents(spark, originals)))
