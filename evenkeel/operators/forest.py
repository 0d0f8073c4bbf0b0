"""Vectorized union-find over the edges of a single task."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class UnionFind:
    """Disjoint sets over the integers 0 to ``size - 1``, each rooted at its smallest member."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, members: np.ndarray) -> np.ndarray:
        roots = self.parent[members]
        while np.any((parents := self.parent[roots]) != roots):
            self.parent[roots] = self.parent[parents]
            roots = parents
        self.parent[members] = roots
        return roots

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            a, b = a[a != b], b[a != b]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))


def block_roots(block: pa.Table) -> pa.Table:
    """Map each node to its ``root``, the node of lowest ``rank`` reachable within the block."""
    endpoints = np.concatenate([block["a"].to_numpy(), block["b"].to_numpy()])
    hashes = np.concatenate([block["rank_a"].to_numpy(), block["rank_b"].to_numpy()])
    # The hash of a single bigint is collision-free, so ranks uniquely identify nodes.
    ranks, first_indices, dense_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    union_find = UnionFind(len(ranks))
    union_find.link(*dense_ids.reshape(2, -1))
    nodes = endpoints[first_indices]
    roots = union_find.roots(np.arange(len(ranks)))
    return pa.table({"node": nodes, "root": nodes[roots], "rank": ranks[roots]})
