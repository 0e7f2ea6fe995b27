"""Test the batched search within one tile against a per-query reference implementation."""

import numpy as np
import pyarrow as pa
import pytest

from priceflow.llm.hash_trees import HashLayout, ShardSearch

COUNT, RECALL = 5, 0.92


def make_clustered_vectors(noise: float) -> np.ndarray:
    rng = np.random.default_rng(3)
    return rng.normal(size=(6, 16)).repeat(100, axis=0) + noise * rng.normal(
        size=(600, 16)
    )


def search_neighbours(
    matrix: np.ndarray, layout: HashLayout, bar: float = -np.inf
) -> list[tuple]:
    """Return the neighbours of every fifth row. Ids are row indices, and candidates are passed in reverse order."""
    table = pa.table(
        {
            "id": np.arange(len(matrix)),
            "vector": matrix.tolist(),
            "bar": np.full(len(matrix), bar),
        }
    )
    search = ShardSearch(table[::5], table[::-1], COUNT, exclude_self=True)
    search.ascend(layout, 0, RECALL)
    return [tuple(row.values()) for row in search.results().to_pylist()]


def reference_search(
    matrix: np.ndarray, layout: HashLayout, query_id: int
) -> list[tuple]:
    signatures = layout.own_strings(matrix, 0).astype(np.int64)
    norms = np.linalg.norm(matrix, axis=1)
    common_prefix_bits = 32 - np.array(
        [
            int(bits).bit_length()
            for bits in (signatures ^ signatures[:, [query_id]]).min(axis=0)
        ]
    )
    scores = (matrix * matrix[query_id]).sum(axis=1)
    depth = common_prefix_bits.max()
    while True:
        candidates = np.flatnonzero(common_prefix_bits >= depth)
        top_k = sorted(
            candidates[candidates != query_id],
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )[:COUNT]
        bar = scores[top_k[-1]] if len(top_k) == COUNT else -np.inf
        (safe_depth,) = layout.safe_depths(
            np.array([bar]), norms[[query_id]], (norms.min(), norms.max()), RECALL
        )
        if depth <= 0 or safe_depth - layout.shard_bits >= depth:
            return [
                (query_id, vec_id, pytest.approx(scores[vec_id]), len(candidates))
                for vec_id in top_k
            ]
        depth = max(safe_depth - layout.shard_bits, depth - 3)


@pytest.mark.parametrize("noise", [0, 0.2, 30], ids=["copies", "clustered", "random"])
@pytest.mark.parametrize(
    "layout",
    [HashLayout(16, 0, 1, 16, 0), HashLayout(16, 3, 8, 2, 0)],
    ids=["whole", "sharded"],
)
def test_batched_search_matches_per_query_search(noise, layout):
    matrix = make_clustered_vectors(noise)
    expected = [
        row
        for query_id in range(0, len(matrix), 5)
        for row in reference_search(matrix, layout, query_id)
    ]
    assert search_neighbours(matrix, layout) == expected


def test_returns_no_rows_when_all_scores_are_below_threshold():
    assert (
        search_neighbours(
            make_clustered_vectors(0.2), HashLayout(16, 0, 1, 16, 0), bar=1e6
        )
        == []
    )


def test_candidate_pairs_are_scored_once_across_trees(monkeypatch):
    original_einsum, batch_sizes = np.einsum, []

    def einsum_spy(subscripts, left, right):
        batch_sizes.append(len(left))
        return original_einsum(subscripts, left, right)

    monkeypatch.setattr(np, "einsum", einsum_spy)
    candidate_counts = {
        query_id: count
        for query_id, *_, count in search_neighbours(
            make_clustered_vectors(0), HashLayout(16, 0, 1, 16, 0)
        )
    }
    assert 0 < sum(batch_sizes) <= sum(candidate_counts.values())
