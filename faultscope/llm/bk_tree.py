"""A BK-tree over 64-bit fingerprints under Hamming distance, stored in flat arrays."""

from typing import NamedTuple

import numpy as np

from faultscope.llm.batches import concat_ranges

# Larger than any distance, so the edge search ranges of different parents never overlap.
_EDGE_STRIDE = 256


class BKTree(NamedTuple):
    """A BK-tree with nodes stored in breadth-first order.

    ``edges[i]`` leads to node ``i + 1`` and is ``parent * _EDGE_STRIDE + distance to the parent``.
    Edges are sorted, so a node's children within a distance range form a contiguous slice.
    """

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> "BKTree":
        """Build a tree from one or more fingerprints, level by level."""
        pending = np.unique(fingerprints)
        nodes = pending[:1]
        edges = np.zeros(0, np.int64)
        pending = pending[1:]
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_keys = parents * _EDGE_STRIDE + hamming(pending, nodes[parents])
            new_edges, first_idx, child_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + child_idx, first_idx)
            nodes = np.append(nodes, pending[first_idx])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, first_idx)
        return cls(nodes, edges)

    def within(self, probes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (probe, node) pairs that differ in at most ``radius`` bits.

        By the triangle inequality, a probe at distance d from a node can only match in subtrees
        with edge distances from d - radius to d + radius, so all others are pruned.
        """
        node_idx = np.zeros(len(probes), np.int64)
        matches = [np.zeros((2, 0), np.int64)]
        while len(probes):
            distance = hamming(probes, self.nodes[node_idx])
            is_match = distance <= radius
            matches.append(np.stack((probes[is_match], self.nodes[node_idx[is_match]])))
            edge_keys = node_idx * _EDGE_STRIDE + distance
            starts = self.edges.searchsorted(edge_keys - radius)
            stops = self.edges.searchsorted(edge_keys + radius, "right")
            probes = np.repeat(probes, stops - starts)
            node_idx = concat_ranges(starts, stops) + 1
        return tuple(np.concatenate(matches, axis=1))


def hamming(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between signed 64-bit integers."""
    return np.bitwise_count((first ^ second).view(np.uint64))
