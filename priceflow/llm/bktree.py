"""Burkhard-Keller trees over 64-bit fingerprints, built and searched one level at a time.

A tree is stored as two arrays in breadth-first order: `nodes`, and `edges` with the incoming edge of each non-root
node. An edge is encoded as the parent index times `_FAN_OUT` plus the Hamming distance between parent and child.
Edges are sorted, so a node's children within a distance range are contiguous.
"""

from collections.abc import Iterator

import numpy as np

from priceflow.llm.arrays import concat_ranges

_FAN_OUT = 256


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_tree(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a BK-tree from distinct fingerprints and return its nodes and edges."""
    nodes = fingerprints[:1]
    edges = np.empty(0, np.int64)
    pending = fingerprints[1:]
    parents = np.zeros(len(pending), np.int64)
    while len(pending):
        candidate_edges = parents * _FAN_OUT + _hamming_distances(
            pending, nodes[parents]
        )
        new_edges, first_idx, inverse_idx = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        parents = np.delete(len(nodes) + inverse_idx, first_idx)
        nodes = np.append(nodes, pending[first_idx])
        edges = np.append(edges, new_edges)
        pending = np.delete(pending, first_idx)
    return nodes, edges


def search_tree(
    nodes: np.ndarray, edges: np.ndarray, queries: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and node indices of pairs within Hamming distance `radius`, one level at a time.

    By the triangle inequality, only edges whose distance is within `radius` of the query-to-node distance can lead
    to a match, so the rest are pruned.
    """
    query_idx = np.arange(len(queries))
    node_idx = np.zeros(len(queries), np.int64)
    while len(query_idx):
        distances = _hamming_distances(queries[query_idx], nodes[node_idx])
        is_match = distances <= radius
        yield query_idx[is_match], node_idx[is_match]
        target_edges = node_idx * _FAN_OUT + distances
        edge_starts = edges.searchsorted(target_edges - radius)
        child_counts = edges.searchsorted(target_edges + radius, "right") - edge_starts
        query_idx = query_idx.repeat(child_counts)
        node_idx = concat_ranges(edge_starts + 1, child_counts)
