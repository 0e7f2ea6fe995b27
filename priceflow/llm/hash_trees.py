"""Task-local LSH forest operations: hashing vectors and searching the trees' sorted arrays within a shard."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from priceflow.llm.arrays import concat_ranges, run_starts

_TREE_HASH_BITS = 32
_BITS_PER_STEP = 3
_MAX_MATRIX_ELEMENTS = 1 << 20
# Gathered vectors are multiplied only once, so keep batches small enough to stay in the CPU cache until then.
_MAX_GATHER_ELEMENTS = 1 << 15
# With at least this many pairs under one prefix, a matrix product is faster than scoring them individually.
_DENSE_PAIR_THRESHOLD = 128


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors)
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors), -1)
    )


def _batch_slices(
    n_rows: int, n_columns: int, max_elements: int = _MAX_MATRIX_ELEMENTS
) -> list[slice]:
    """Return row slices that limit each batch of a matrix to about `max_elements` elements."""
    batch_size = max_elements // n_columns + 1
    return [slice(start, start + batch_size) for start in range(0, n_rows, batch_size)]


@dataclass(frozen=True)
class HashLayout:
    """Hash code layout: a prefix of `shard_bits` shared by all `trees` in a grove, followed by per-tree bits."""

    dimensions: int
    shard_bits: int
    groves: int
    trees: int
    seed: int

    def _strings(self, vectors: np.ndarray, stream: int, n_hashes: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, stream])
        planes = rng.standard_normal(
            (self.dimensions, n_hashes * _TREE_HASH_BITS), np.float32
        )
        scaled = (vectors / abs(vectors).max(axis=1, keepdims=True)).astype(np.float32)
        signs = [
            np.packbits(scaled[batch] @ planes > 0, axis=1)
            for batch in _batch_slices(len(vectors), n_hashes * _TREE_HASH_BITS)
        ]
        return np.concatenate(signs).view(">u4").astype(np.uint32)

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's home shard in each grove."""
        prefixes = (
            self._strings(vectors, 0, self.groves).astype(np.int64)
            >> _TREE_HASH_BITS - self.shard_bits
        )
        return np.arange(self.groves) << self.shard_bits | prefixes

    def own_strings(self, vectors: np.ndarray, shard: int) -> np.ndarray:
        """Return the vectors' hash codes, without the shard prefix, for each tree in the shard's grove."""
        return self._strings(
            vectors, 1 + (shard >> self.shard_bits), self.trees
        ).T.copy()

    def safe_depths(
        self,
        thresholds: np.ndarray,
        norms: np.ndarray,
        norm_range: tuple[float, float],
        recall: float,
    ) -> np.ndarray:
        """Return the maximum prefix length that meets the target `recall` for each query.

        At that length, a vector reaching the query's score threshold shares its prefix in some tree with probability
        at least `recall`. `norm_range` holds the minimum and maximum vector norm, which bound the angle to the query.
        """
        cosines = np.nan_to_num(
            thresholds
            / (norms * np.where(thresholds > 0, norm_range[1], norm_range[0])),
            nan=-1,
        ).clip(-1, 1)
        bit_match_prob = 1 - np.arccos(cosines)[:, None] / np.pi
        depths = np.arange(1, self.shard_bits + _TREE_HASH_BITS + 1)
        shared_bits = np.minimum(depths, self.shard_bits)
        grove_match_prob = bit_match_prob**shared_bits * (
            1 - (1 - bit_match_prob ** (depths - shared_bits)) ** self.trees
        )
        return ((1 - grove_match_prob) ** self.groves < 1 - recall).sum(axis=1)


class _Tree:
    """One LSH tree: the sorted hash codes of the indexed vectors (`strings`) and the query hash codes (`own`)."""

    def __init__(self, vector_hashes: np.ndarray, query_hashes: np.ndarray):
        self.rows = vector_hashes.argsort()
        self.own = query_hashes
        self.strings = vector_hashes[self.rows]

    def longest_matches(self) -> np.ndarray:
        positions = self.strings.searchsorted(self.own)
        diff_bits = (
            self.strings.take([positions - 1, positions], mode="clip") ^ self.own
        )
        return _TREE_HASH_BITS - np.frexp(diff_bits.min(axis=0))[1].astype(np.int64)

    def prefixes(
        self, query_idx: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive bounds of the hash codes that share each query's prefix of the given length."""
        query_hashes = self.own[query_idx]
        suffix_mask = ((1 << _TREE_HASH_BITS - depths) - 1).astype(self.own.dtype)
        return query_hashes & ~suffix_mask, query_hashes | suffix_mask

    def matches(
        self, lower: np.ndarray, upper: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and count of the indexed hash codes in each prefix range."""
        offsets = self.strings.searchsorted(lower)
        return offsets, self.strings.searchsorted(upper, "right") - offsets


class ShardSearch:
    """Top-k search of a shard's vectors for a batch of queries. The `bar` column holds each query's minimum score."""

    def __init__(
        self, queries: pa.Table, vectors: pa.Table, k: int, exclude_self: bool
    ):
        self._query_ids = queries["id"].to_numpy()
        self._queries = as_matrix(queries["vector"])
        self._ids = vectors["id"].to_numpy()
        self._vectors = as_matrix(vectors["vector"])
        self._norms, vector_norms = (
            np.linalg.norm(matrix, axis=1) for matrix in (self._queries, self._vectors)
        )
        self._extremes = vector_norms.min(), vector_norms.max()
        self._count = k
        self._bars = queries["bar"].to_numpy().copy()
        self._rounding = 1e-12 * self._extremes[1] * self._norms
        self._id_ranks = self._ids.argsort().argsort()
        self._is_scored = np.zeros(len(queries) * len(vectors), bool)
        self._candidates = np.zeros(len(queries), np.int64)
        self._exclude_self = exclude_self
        self._unsettled = 0
        self._pairs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]

    def _settle(self) -> None:
        """Prune the buffered pairs to each query's top k and raise its threshold to the k-th best score."""
        query_idx, vector_idx, scores = map(np.concatenate, zip(*self._pairs))
        # Sort by query, descending score and id. One composite key is several times faster than `lexsort` on three.
        _, score_ranks = np.unique(-scores, return_inverse=True)
        shape = len(self._bars), len(scores), len(self._ids)
        order = np.ravel_multi_index(
            (query_idx, score_ranks, self._id_ranks[vector_idx]), shape
        ).argsort()
        ranks = concat_ranges(1, np.bincount(query_idx))
        top_k = order[ranks <= self._count]
        kth = order[ranks == self._count]
        self._bars[query_idx[kth]] = scores[kth]
        self._pairs, self._unsettled = [
            (query_idx[top_k], vector_idx[top_k], scores[top_k])
        ], 0

    def _score(self, query_idx: np.ndarray, vector_idx: np.ndarray) -> None:
        """Score the given query-vector pairs, skipping any already scored. The pairs must be distinct."""
        pair_idx = query_idx * len(self._ids) + vector_idx
        unscored = np.flatnonzero(~self._is_scored[pair_idx])
        self._is_scored[pair_idx] = True
        for batch in _batch_slices(
            len(unscored), self._vectors.shape[1], _MAX_GATHER_ELEMENTS
        ):
            query_rows = query_idx[unscored[batch]]
            vector_rows = vector_idx[unscored[batch]]
            # Unlike a matrix product, einsum sums every pair in the same order, so identical vectors tie exactly.
            scores = np.einsum(
                "ij,ij->i",
                self._queries.take(query_rows, axis=0),
                self._vectors.take(vector_rows, axis=0),
            )
            selected = np.flatnonzero(scores >= self._bars[query_rows])
            if self._exclude_self:
                selected = selected[
                    self._query_ids[query_rows[selected]]
                    != self._ids[vector_rows[selected]]
                ]
            self._pairs.append(
                (query_rows[selected], vector_rows[selected], scores[selected])
            )
            self._unsettled += len(selected)
            if self._unsettled > self._count * len(self._bars):
                self._settle()

    def _sifted(
        self, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Prefilter all query-vector pairs with a matrix product and yield those that could be in the top k."""
        vectors = self._vectors.take(vector_idx, axis=0)
        for batch in _batch_slices(len(query_idx), len(vector_idx)):
            query_rows = query_idx[batch]
            scores = self._queries.take(query_rows, axis=0) @ vectors.T
            tolerance = self._rounding[query_rows][:, None]
            is_candidate = scores >= self._bars[query_rows][:, None] - tolerance
            if np.count_nonzero(is_candidate) > 2 * self._count * len(query_rows):
                is_candidate &= (
                    scores
                    >= np.partition(scores, ~self._count, axis=1)[:, ~self._count, None]
                    - tolerance
                )
            query_pos, vector_pos = np.divmod(
                is_candidate.ravel().nonzero()[0], len(vector_idx)
            )
            yield query_rows[query_pos], vector_idx[vector_pos]

    def _meet(self, tree: _Tree, query_idx: np.ndarray, depths: np.ndarray) -> None:
        lower, upper = tree.prefixes(query_idx, depths)
        # Each prefix range has a unique midpoint. Sorting by it groups the queries and scans the vectors in one pass.
        midpoints = lower / 2 + upper / 2
        order = midpoints.argsort()
        query_idx = query_idx[order]
        starts = run_starts(midpoints[order])
        query_counts = np.diff(starts, append=len(query_idx))
        offsets, sizes = tree.matches(lower[order[starts]], upper[order[starts]])
        is_dense = query_counts * sizes >= _DENSE_PAIR_THRESHOLD
        sparse_sizes = np.where(is_dense, 0, sizes).repeat(query_counts)
        pairs = [
            (
                query_idx.repeat(sparse_sizes),
                tree.rows[concat_ranges(offsets.repeat(query_counts), sparse_sizes)],
            )
        ]
        for start, length, offset, size in np.column_stack(
            (starts, query_counts, offsets, sizes)
        )[is_dense].tolist():
            pairs += self._sifted(
                query_idx[start : start + length], tree.rows[offset : offset + size]
            )
        self._score(*map(np.concatenate, zip(*pairs)))

    def _count_candidates(
        self, trees: list[_Tree], query_idx: np.ndarray, depths: np.ndarray
    ) -> None:
        """Count each query's distinct candidates using its final prefixes, which cover all earlier matches."""
        matches = np.array(
            [tree.matches(*tree.prefixes(query_idx, depths)) for tree in trees]
        )
        for i, query in enumerate(query_idx):
            is_candidate, spans = np.zeros(len(self._ids), bool), zip(
                trees, *matches[:, :, i].T.tolist()
            )
            is_candidate[
                np.concatenate(
                    [tree.rows[offset : offset + size] for tree, offset, size in spans]
                )
            ] = True
            self._candidates[query] = np.count_nonzero(is_candidate)

    def ascend(self, layout: HashLayout, shard: int, recall: float) -> None:
        """Search all trees in lockstep, shortening each query's longest matching prefix until `recall` is met."""
        trees = list(
            map(
                _Tree,
                layout.own_strings(self._vectors, shard),
                layout.own_strings(self._queries, shard),
            )
        )
        depths = np.max([tree.longest_matches() for tree in trees], axis=0)
        is_active = depths > 0
        while is_active.any():
            # Batch queries whose depths are less than one step apart into a single pass over the trees.
            query_idx = np.flatnonzero(
                is_active & (depths > depths[is_active].max() - _BITS_PER_STEP)
            )
            current_depths = depths[query_idx]
            for tree in trees:
                self._meet(tree, query_idx, current_depths)
            self._settle()
            safe_depths = layout.safe_depths(
                self._bars[query_idx], self._norms[query_idx], self._extremes, recall
            )
            depths[query_idx] = np.clip(
                safe_depths - layout.shard_bits,
                current_depths - _BITS_PER_STEP,
                current_depths,
            )
            is_active[query_idx] = (depths[query_idx] > 0) & (
                depths[query_idx] < current_depths
            )
        self._count_candidates(trees, np.flatnonzero(depths > 0), depths[depths > 0])
        self.meet_everything(np.flatnonzero(depths <= 0))

    def meet_everything(self, query_idx: np.ndarray) -> None:
        """Scan the full shard for the given queries. At the shard's root, every vector matches in every tree."""
        for pairs in self._sifted(query_idx, np.arange(len(self._ids))):
            self._score(*pairs)
        self._candidates[query_idx] = len(self._ids)

    def results(self) -> pa.Table:
        self._settle()
        ((query_idx, vector_idx, scores),) = self._pairs
        columns = {
            "query_id": self._query_ids[query_idx],
            "vec_id": self._ids[vector_idx],
            "score": scores,
        }
        return pa.table(columns | {"scored": self._candidates[query_idx]})
