"""Brute-force reference implementations for verifying the library's optimized algorithms."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node id in its connected component."""
    roots = {node: node for node in nodes}
    for edge in edges:
        new_root, old_root = sorted(roots[endpoint] for endpoint in edge)
        roots = {
            node: new_root if root == old_root else root for node, root in roots.items()
        }
    return roots


def assert_nearest_neighbours(
    rows: Sequence[tuple], points: Mapping[int, np.ndarray], k: int
) -> None:
    """Assert that sorted (id, rank, neighbour, similarity) rows have correct cosines and at least 95% recall."""
    neighbours_by_id = defaultdict(list)
    for point_id, *neighbour in rows:
        neighbours_by_id[point_id].append(neighbour)
    assert neighbours_by_id.keys() <= points.keys()
    hits = 0
    for point_id, point in points.items():
        cosines = {
            other_id: float(point @ other)
            for other_id, other in points.items()
            if other_id != point_id
        }
        top_k = sorted(cosines.values(), reverse=True)[:k]
        ranks, neighbours, similarities = (
            zip(*neighbours_by_id[point_id]) if top_k else ((), (), ())
        )
        assert ranks == tuple(range(1, len(top_k) + 1)) and len(set(neighbours)) == len(
            top_k
        )
        assert list(similarities) == sorted(similarities, reverse=True)
        assert np.allclose(
            similarities,
            [cosines[neighbour] for neighbour in neighbours],
            rtol=0,
            atol=1e-9,
        )
        hits += sum(similarity >= top_k[-1] - 1e-9 for similarity in similarities)
    assert hits >= 0.95 * len(rows)
