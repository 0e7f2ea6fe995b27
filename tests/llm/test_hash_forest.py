import math

import numpy as np
import pytest

from priceflow.llm.hash_forest import build_forest, nearest_neighbours
from priceflow.llm.queries import embedding_neighbours
from tests.llm.corpus import read_rows, with_clashing_columns
from tests.support import collect_sorted_rows, get_sample_dir

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def compute_recall(results: list[tuple], matrix: np.ndarray, k: int) -> float:
    """Assert that scores match the exact dot products and return recall@k. Ids are row indices into `matrix`."""
    dot_products = matrix @ matrix.T
    np.fill_diagonal(dot_products, -np.inf)
    assert [score for *_, score in results] == pytest.approx(
        [dot_products[query_id, vec_id] for query_id, _, vec_id, _ in results]
    )
    true_neighbours = np.argsort(-dot_products, axis=1)[:, :k]
    return np.mean(
        [vec_id in true_neighbours[query_id] for query_id, _, vec_id, _ in results]
    )


def test_recall_on_sample_embeddings(spark):
    data_dir = get_sample_dir("sf0.1")
    rows = sorted(read_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"])
    results = collect_sorted_rows(embedding_neighbours(spark, data_dir))
    assert [row[:2] for row in results] == [
        (query_id, rank)
        for query_id in range(0, len(rows), 20)
        for rank in range(1, 21)
    ]
    assert (
        compute_recall(results, np.array([row["embedding"] for row in rows]), 20) >= 0.9
    )


def test_scores_few_candidates_for_clustered_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(60, 32)).repeat(50, axis=0) + 0.3 * rng.normal(
        size=(3000, 32)
    )
    matrix *= rng.uniform(0.9, 1.1, (3000, 1)) / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    vectors_df = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 30 = 0")
    results = collect_sorted_rows(
        nearest_neighbours(
            build_forest(vectors_df), queries_df, 5, tile_queries=40, tile_vectors=2000
        )
    )
    assert len(results) == 500
    assert compute_recall([row[:4] for row in results], matrix, 5) >= 0.9
    assert np.mean([num_scored for *_, num_scored in results]) < 100


@pytest.mark.parametrize(
    ("noise", "wanted"),
    [(0.3, 0.92), (30, 0.92), (30, 1)],
    ids=["clustered", "random", "exact"],
)
def test_probes_additional_shards_to_reach_target_recall(spark, noise, wanted):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(100, 24)).repeat(20, axis=0) + noise * rng.normal(
        size=(2000, 24)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors_df = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    forest = build_forest(vectors_df, shard_rows=20, max_groves=8)
    results = collect_sorted_rows(
        nearest_neighbours(
            forest, vectors_df.filter("vec_id % 20 = 0"), 5, recall=wanted
        ),
        *RESULT_COLUMNS
    )
    assert [band.layout.shard_bits for band in forest.bands] == [7] and len(
        results
    ) == 500
    assert compute_recall(results, matrix, 5) >= wanted


def test_large_norm_outliers_do_not_cause_full_scan(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(60, 32)).repeat(50, axis=0) + 0.3 * rng.normal(
        size=(3000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[[7, 1507]] *= 1000
    matrix[1::10] /= 1000
    vectors_df = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    results = collect_sorted_rows(
        nearest_neighbours(
            build_forest(vectors_df), vectors_df.filter("vec_id % 30 = 0"), 5
        )
    )
    assert len(results) == 500
    assert compute_recall([row[:4] for row in results], matrix, 5) >= 0.9
    assert np.mean([num_scored for *_, num_scored in results]) < 100


def test_small_norm_vectors_rank_first_when_all_dot_products_are_negative(spark):
    vectors_df = spark.createDataFrame(
        [(0, [1.0]), (1, [-100.0]), (2, [-3.0]), (3, [-1e-200])], VECTOR_SCHEMA
    )
    result_df = nearest_neighbours(
        build_forest(vectors_df), vectors_df.filter("vec_id = 0"), 2
    )
    assert result_df.select(*RESULT_COLUMNS).sort("rank").collect() == [
        (0, 1, 3, -1e-200),
        (0, 2, 2, -3.0),
    ]


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (2, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [1.0, 1.0])]
    vectors_df = with_clashing_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    result_df = nearest_neighbours(
        build_forest(vectors_df), vectors_df.filter("vec_id NOT IN (2, 3, 4)"), 20
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 2, -1.0),
    ]


def test_floats_are_indexed_as_floats_and_scored_as_doubles(spark):
    # The products of these components overflow float32.
    valid_rows = list(
        enumerate((1e30 * np.random.default_rng(4).normal(size=(60, 2))).tolist())
    )
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_rows,
        *valid_rows[:3],
        (5, [1e38, 0.1]),
        *enumerate(invalid_vectors, start=60),
        (None, [1.0, 1.0]),
    ]
    floats_df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    doubles_df = floats_df.selectExpr("vec_id", "cast(embedding AS array<double>)")
    forest = build_forest(floats_df)
    assert {dict(band.rows.dtypes)["vector"] for band in forest.bands} == {
        "array<float>"
    }
    expected = collect_sorted_rows(
        nearest_neighbours(build_forest(doubles_df), doubles_df, 3)
    )
    assert len(expected) == 180
    assert collect_sorted_rows(nearest_neighbours(forest, floats_df, 3)) == expected
    assert collect_sorted_rows(nearest_neighbours(forest, doubles_df, 3)) == expected


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors_df = spark.range(500).selectExpr(
        "id AS vec_id", "array(0.1d, 0.7d, -0.3d) AS embedding"
    )
    result_df = nearest_neighbours(
        build_forest(vectors_df, trees=3),
        vectors_df.filter("vec_id = 1"),
        3,
        tile_vectors=2,
    )
    assert collect_sorted_rows(result_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]
