"""Vantage-point trees over 64-bit fingerprints under Hamming distance (Yianilos, 1993)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_NUM_VANTAGE_CANDIDATES = 8
_VANTAGE_SAMPLE_SIZE = 256


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _choose_vantage_point(points: np.ndarray) -> np.uint64:
    """Choose the sampled candidate with the highest distance variance, which prunes best."""
    candidates = points[:: -(-len(points) // _NUM_VANTAGE_CANDIDATES)]
    sample = points[:: -(-len(points) // _VANTAGE_SAMPLE_SIZE)]
    return candidates[
        hamming_distance(candidates[:, None], sample).var(axis=1).argmax()
    ]


@dataclass(frozen=True)
class VantageTree:
    """A binary tree whose nodes split points into those inside and outside a vantage point's radius.

    Attributes:
        nodes: tuples of (vantage point, radius, inner child, outer child). A negative child encodes
            leaf index ``~child``.
        root: the root node index, or a leaf encoded in the same way as a child.
    """

    nodes: list[tuple[int, int, int, int]]
    root: int

    @classmethod
    def build(
        cls, points: np.ndarray, leaf_size: int
    ) -> tuple["VantageTree", list[np.ndarray]]:
        """Split distinct points near the median distance. Return the tree and each leaf's points."""
        nodes, leaves = [], []

        def build_subtree(node_points: np.ndarray) -> int:
            if len(node_points) <= leaf_size:
                leaves.append(node_points)
                return ~(len(leaves) - 1)
            vantage_point = _choose_vantage_point(node_points)
            distances = hamming_distance(node_points, vantage_point)
            cumulative_counts = np.bincount(distances).cumsum()[:-1]
            radius = int(np.abs(cumulative_counts - len(node_points) / 2).argmin())
            is_inner = distances <= radius
            children = build_subtree(node_points[is_inner]), build_subtree(
                node_points[~is_inner]
            )
            nodes.append((int(vantage_point), radius, *children))
            return len(nodes) - 1

        return cls(nodes, build_subtree(points)), leaves

    def route(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the queries that may be within ``max_distance`` of its region.

        By the triangle inequality, if a query is at distance d from a vantage point, its matches
        are between d - max_distance and d + max_distance from it, so branches outside that range
        are pruned. When ``max_distance`` is zero, each query is routed only to its own leaf.
        """
        stack = [(self.root, queries)]
        while stack:
            node, node_queries = stack.pop()
            if not len(node_queries):
                continue
            if node < 0:
                yield ~node, node_queries
                continue
            vantage_point, radius, inner, outer = self.nodes[node]
            distances = hamming_distance(node_queries, np.uint64(vantage_point))
            stack.append(
                (inner, node_queries.compress(distances <= radius + max_distance))
            )
            stack.append(
                (outer, node_queries.compress(distances > radius - max_distance))
            )


def find_pairs_within_radius(
    tree: VantageTree, leaves: list[np.ndarray], queries: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all (tree point, query) pairs within ``max_distance``, one block at a time."""
    for leaf, leaf_queries in tree.route(queries, max_distance):
        points = leaves[leaf]
        for start in range(0, len(leaf_queries), 1024):
            block = leaf_queries[start : start + 1024]
            point_idx, query_idx = np.divmod(
                np.flatnonzero(
                    hamming_distance(points[:, None], block) <= max_distance
                ),
                len(block),
            )
            yield points[point_idx], block[query_idx]
