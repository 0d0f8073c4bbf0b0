"""Connected components of a graph represented as an edge list."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from evenkeel.config import get_shuffle_partitions
from evenkeel.operators.forest import block_roots
from evenkeel.operators.skew import lookup_join
from evenkeel.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

# Upper bound on the average number of edges per task, regardless of graph size.
EDGES_PER_BLOCK = 500_000
_BLOCK_GROWTH = 4


def _relabel_nodes(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace the node IDs in ``column`` with their labels, leaving unlabeled nodes unchanged."""
    labeled_df = lookup_join(df, labels.toDF(column, "_label"), [column])
    return labeled_df.withColumn(column, coalesce("_label", column)).drop("_label")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_representatives(edges: DataFrame, blocks: int, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node it can reach within any single block of edges."""
    ranked_edges = edges.withColumns(
        {
            "rank_a": xxhash64(lit(seed), "a"),
            "rank_b": xxhash64(lit(seed), "b"),
            "block": pmod(F.hash("a", "b", lit(seed)), lit(blocks)),
        }
    )
    roots = ranked_edges.groupBy("block").applyInArrow(
        block_roots, "node long, root long, rank long"
    )
    return roots.groupBy("node").agg(min_by("root", "rank").alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` linked to another by the bigint edges ``(a, b)``.

    A component's ID is the ID of one of its nodes. Each iteration contracts every node into its
    representative, which shrinks the graph by a constant factor regardless of topology, so even a
    very long chain needs only a logarithmic number of iterations (Boegeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Iteration stops when no edges remain. Each
    ranking seed is used for two consecutive iterations, which together eliminate a hub of any
    degree.

    Representatives are found within blocks of edges, which are hash-partitioned to spread a hub's
    edges across all blocks. The first iteration has at least one block per shuffle partition. As
    the graph shrinks, the block size grows up to ``EDGES_PER_BLOCK``, so later iterations have
    fewer blocks and contract much more than direct neighbours.
    """
    edges, (num_edges,) = materialize_with_metrics(_normalize_edges(edges), count("*"))
    block_size = min(
        EDGES_PER_BLOCK,
        math.ceil(num_edges / get_shuffle_partitions(edges.sparkSession)),
    )
    label_history: list[DataFrame] = []
    while num_edges:
        num_blocks = math.ceil(num_edges / block_size)
        labels = materialize(
            _find_representatives(edges, num_blocks, seed=len(label_history) // 2)
        )
        label_history.append(labels)
        previous_edges, num_edges = edges, 0
        # A single block contracts the whole graph, so no edges remain.
        if num_blocks > 1:
            contracted_edges = _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, labels, "a"), labels, "b")
            )
            edges, (num_edges,) = materialize_with_metrics(contracted_edges, count("*"))
        release_materialized(previous_edges)
        block_size = min(EDGES_PER_BLOCK, _BLOCK_GROWTH * block_size)

    components = (
        label_history.pop() if label_history else edges.toDF("node", "component")
    )
    for labels in reversed(label_history):
        old_components = components
        components = materialize(_relabel_nodes(labels, components, "component"))
        release_materialized(old_components, labels)
    return components
