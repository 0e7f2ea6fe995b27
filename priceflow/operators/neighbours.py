"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index.

K-means clusters the vectors into about 4 sqrt(n) cells. Each query first probes its nearest cells to get a similarity
threshold. It then uses the size, mean and variances of every other cell to estimate how many members exceed that
threshold, and probes more cells until the expected number of missed neighbours is negligible. The probe count thus
adapts to each query: low where its neighbours are well separated, and high in data without cluster structure.

Vectors are sparse and L2-normalised: each row has an `id`, with the non-zero coordinates in `axes` and `weights`.
"""

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priceflow.operators.batches import split_batches
from priceflow.operators.tiles import cogroup_in_tiles
from priceflow.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

TILE_ROWS = 2_000

_KMEANS_STEPS = 3
_FIRST_CANDIDATES_PER_NEIGHBOUR = 8
_MATRIX_ITEMS = 1 << 20
_Z_SCORES = np.linspace(-8, 8, 641)
_NORMAL_TAIL = np.array(
    [math.erfc(z_score / math.sqrt(2)) / 2 for z_score in _Z_SCORES]
)

_VECTOR_COLUMNS = ["id", "axes", "weights"]
_VECTOR_SCHEMA = "id bigint, axes array<int>, weights array<double>"
_NEIGHBOUR_SCHEMA = "id bigint, neighbour_id bigint, similarity double"


class _CellStats(NamedTuple):
    """Member count and per-axis mean and variance of each cell."""

    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def nearest(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return a (query, cell) boolean mask of the cells to probe in the first pass."""
        order = np.argsort(-(queries @ self.means.T), axis=1, kind="stable")
        preceding_candidates = self.sizes[order].cumsum(axis=1) - self.sizes[order]
        return _restore_order(
            preceding_candidates < _FIRST_CANDIDATES_PER_NEIGHBOUR * (k + 1), order
        )

    def promising(
        self, queries: np.ndarray, k: int, thresholds: np.ndarray, recall: float
    ) -> np.ndarray:
        """Return a mask of second-pass cells expected to hold `recall` of the members scoring above `thresholds`."""
        z_scores = (thresholds[:, None] - queries @ self.means.T) / np.sqrt(
            queries**2 @ self.variances.T + 1e-18
        )
        tail_probs = np.interp(z_scores, _Z_SCORES, _NORMAL_TAIL) * ~self.nearest(
            queries, k
        )
        order = tail_probs.argsort(axis=1)
        expected_misses = np.take_along_axis(
            tail_probs * self.sizes, order, axis=1
        ).cumsum(axis=1)
        return _restore_order(
            expected_misses > (1 - recall) * np.maximum(expected_misses[:, -1:], k),
            order,
        )


def _restore_order(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    restored = np.empty_like(values)
    np.put_along_axis(restored, order, values, axis=1)
    return restored


def _to_dense_matrix(
    vectors: pa.Table | pa.RecordBatch, axes: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((len(vectors), len(axes)))
    row_ix = np.repeat(np.arange(len(vectors)), pc.list_value_length(vectors["axes"]))
    matrix[row_ix, np.searchsorted(axes, pc.list_flatten(vectors["axes"]))] = (
        pc.list_flatten(vectors["weights"])
    )
    return matrix


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbour_id")
    return pairs.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= k
    )


def _assign_cells(
    members: DataFrame, axes: np.ndarray, centroids: np.ndarray
) -> DataFrame:
    """Add a `cell` column with the index of each member's nearest centroid by cosine similarity."""
    unit_centroids = centroids / np.linalg.norm(centroids, axis=1, keepdims=True).clip(
        min=1e-12
    )
    centroids_bc = members.sparkSession.sparkContext.broadcast(unit_centroids)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(
            batches, _MATRIX_ITEMS // len(centroids_bc.value) + 1
        ):
            yield batch.append_column(
                "cell",
                pa.array(
                    np.argmax(
                        _to_dense_matrix(batch, axes) @ centroids_bc.value.T, axis=1
                    )
                ),
            )

    return members.mapInArrow(assign_batches, f"{_VECTOR_SCHEMA}, cell bigint")


def _compute_cell_stats(assigned_df: DataFrame, axes: np.ndarray) -> _CellStats:
    totals = (
        assigned_df.selectExpr(
            "cell", "posexplode(arrays_zip(axes, weights)) AS (nth, entry)"
        )
        .groupBy("cell", F.col("entry.axes").alias("axis"))
        .agg(
            *map(
                F.expr,
                (
                    "count_if(nth = 0) n",
                    "sum(entry.weights) total",
                    "sum(pow(entry.weights, 2)) squares",
                ),
            )
        )
        .toArrow()
    )
    cell_ids = totals["cell"].to_numpy()
    sizes = np.bincount(cell_ids, totals["n"]).astype(np.int64)
    means, mean_squares = moments = np.zeros((2, len(sizes), len(axes)))
    moments[:, cell_ids, axes.searchsorted(totals["axis"])] = (
        np.array([totals["total"], totals["squares"]]) / sizes[cell_ids]
    )
    return _CellStats(sizes, means, (mean_squares - means**2).clip(min=0))


class _IvfIndex:
    """IVF index of vectors by cell. Small cells are grouped into bins so a query is shuffled per bin, not per cell."""

    def __init__(
        self, members: DataFrame, axes: np.ndarray, num_cells: int, tile_rows: int
    ):
        centroids = _to_dense_matrix(
            members.orderBy(F.xxhash64("id")).limit(num_cells).toArrow(), axes
        )
        for _ in range(_KMEANS_STEPS):
            stats = _compute_cell_stats(_assign_cells(members, axes, centroids), axes)
            centroids = stats.means[stats.sizes > 0]
        self.axes = axes
        self.tile_rows = tile_rows
        self.filed = materialize(_assign_cells(members, axes, centroids))
        stats = _compute_cell_stats(self.filed, axes)
        self.cells = members.sparkSession.sparkContext.broadcast(tuple(stats))
        self.cells_per_bin = max(int(tile_rows / stats.sizes.mean()), 1)
        self.compared = 0

    def _visits(self, queries: DataFrame, k: int, recall: float) -> DataFrame:
        """Return one row per query and `bin`, listing the `cells` to probe in that bin."""
        axes = self.axes
        stats_bc = self.cells
        cells_per_bin = self.cells_per_bin

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            stats = _CellStats(*stats_bc.value)
            for batch in split_batches(batches, _MATRIX_ITEMS // len(stats.sizes) + 1):
                if "to_beat" in batch.column_names:
                    probe_mask = stats.promising(
                        _to_dense_matrix(batch, axes),
                        k,
                        batch["to_beat"].to_numpy(),
                        recall,
                    )
                else:
                    probe_mask = stats.nearest(_to_dense_matrix(batch, axes), k)
                query_ix, cell_ids = probe_mask.nonzero()
                offsets = np.flatnonzero(
                    np.diff(
                        query_ix * len(stats.sizes) + cell_ids // cells_per_bin,
                        prepend=-1,
                    )
                )
                probes = {
                    "bin": cell_ids[offsets] // cells_per_bin,
                    "cells": pa.ListArray.from_arrays(
                        np.append(offsets, len(cell_ids)), cell_ids
                    ),
                    "candidates": np.add.reduceat(stats.sizes[cell_ids], offsets),
                }
                yield pa.record_batch(
                    {
                        name: batch[name].take(query_ix[offsets])
                        for name in _VECTOR_COLUMNS
                    }
                    | probes
                )

        routed_df = queries.mapInArrow(
            route_queries,
            f"{_VECTOR_SCHEMA}, bin bigint, cells array<bigint>, candidates bigint",
        )
        probes, metrics = materialize_with_metrics(
            routed_df, {"pairs": "coalesce(sum(candidates), 0)"}
        )
        self.compared += metrics["pairs"]
        return probes

    def search(self, queries: DataFrame, k: int, recall: float) -> DataFrame:
        """Return the top pairs from each query's first-pass cells, or second-pass cells given a `to_beat` column."""
        axes = self.axes
        probes = self._visits(queries, k, recall)
        binned_df = self.filed.withColumn(
            "bin", F.expr(f"cell div {self.cells_per_bin}")
        )
        tiles = cogroup_in_tiles(
            probes, binned_df, "bin", self.tile_rows, self.tile_rows
        )
        return tiles.applyInArrow(
            lambda tile_queries, members: _find_top_k_pairs(
                tile_queries, members, axes, k
            ),
            _NEIGHBOUR_SCHEMA,
        )


def _find_top_k_pairs(
    queries: pa.Table, members: pa.Table, axes: np.ndarray, k: int
) -> pa.Table:
    """Return each query's `k` most similar members within its probed cells, excluding self-matches."""
    query_ids = queries["id"].to_numpy()
    member_ids = members["id"].to_numpy()
    member_cells = members["cell"].to_numpy()
    query_ix = pc.list_parent_indices(queries["cells"]).to_numpy()
    probed_cells = pc.list_flatten(queries["cells"]).to_numpy()
    query_matrix = _to_dense_matrix(queries, axes)
    member_matrix = _to_dense_matrix(members, axes)
    similarity = np.full((len(query_ids), len(member_ids) + k), -np.inf)
    for cell in np.intersect1d(probed_cells, member_cells):
        rows = query_ix[probed_cells == cell]
        columns = np.flatnonzero(member_cells == cell)
        dot_products = query_matrix[rows] @ member_matrix[columns].T
        similarity[np.ix_(rows, columns)] = np.where(
            query_ids[rows, None] == member_ids[columns], -np.inf, dot_products
        )
    top_k = np.argpartition(-similarity, k - 1, axis=1)[:, :k]
    rows, top_k_ix = np.isfinite(
        np.take_along_axis(similarity, top_k, axis=1)
    ).nonzero()
    columns = top_k[rows, top_k_ix]
    return pa.table(
        {
            "id": query_ids[rows],
            "neighbour_id": member_ids[columns],
            "similarity": similarity[rows, columns],
        }
    )


def find_nearest_neighbours(
    vectors: DataFrame, k: int, recall: float = 0.93, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return `k` approximate neighbours per `id`: `neighbour_id`, exact `similarity` and 1-based rank `place`.

    About `recall` of the rows are among the true `k` nearest. The number of pairs compared is logged. Only cell
    statistics are broadcast: 16 bytes per cell and axis, or 200 MB for a billion vectors in 100 dimensions.
    """
    vectors = materialize(vectors.select(_VECTOR_COLUMNS))
    axes_df = vectors.select(F.posexplode("axes").alias("nth", "axis"))
    num_vectors, axes = axes_df.agg(
        F.count_if(F.col("nth") == 0), F.sort_array(F.collect_set("axis"))
    ).first()
    if not num_vectors:
        return _select_top_k(
            vectors.sparkSession.createDataFrame([], _NEIGHBOUR_SCHEMA), k
        )

    # Duplicate vectors have the same similarity to every query, so indexing k + 1 copies is enough.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("axes", "weights").orderBy("id")
    )
    members = materialize(
        vectors.withColumn("copy_no", duplicate_rank)
        .filter(F.col("copy_no") <= k + 1)
        .drop("copy_no")
    )
    index = _IvfIndex(
        members, np.array(axes), math.ceil(4 * math.sqrt(num_vectors)), tile_rows
    )
    first_pass_df = materialize(_select_top_k(index.search(vectors, k, recall), k))
    thresholds = first_pass_df.filter(F.col("place") == k).selectExpr(
        "id", "similarity AS to_beat"
    )
    second_pass_df = index.search(vectors.join(thresholds, "id"), k, recall)
    log.info(
        "nearest neighbours: %d of %d pairs compared", index.compared, num_vectors**2
    )
    candidates = (
        first_pass_df.drop("place")
        .union(second_pass_df)
        .groupBy("id", "neighbour_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    return _select_top_k(candidates, k)
