"""Test generic operators against brute-force results on skewed data, where one key holds a third of the rows."""

import itertools
import random
import statistics
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from priceflow.operators import columns, merge
from priceflow.operators.chunks import split_into_chunks
from priceflow.operators.components import connected_components
from priceflow.operators.edit_distance import find_fuzzy_matches
from priceflow.operators.joins import join_lookup
from priceflow.operators.median import compute_range_and_median
from priceflow.operators.neighbours import find_nearest_neighbours
from priceflow.operators.ordering import with_adjacent_rows
from priceflow.operators.tiles import cogroup_in_tiles
from priceflow.operators.together import run_concurrently
from tests import brute_force
from tests.support import collect_sorted_rows


def generate_skewed_keys(count: int) -> list[int]:
    rng = random.Random(count)
    return [0 if rng.random() < 1 / 3 else rng.randint(1, 40) for _ in range(count)]


def test_inserts_first_row_for_each_new_key(spark):
    rows = [(1, 2, "b"), (1, 1, None), (1, 1, None), (2, 3, "c"), (None, 4, "d")]
    incoming_df = spark.createDataFrame(rows, ["key", "place", "value"])
    existing_df = spark.createDataFrame([(2,), (2,), (None,)], "key long")
    assert collect_sorted_rows(
        merge.get_rows_to_insert(incoming_df, existing_df, ["key"], ["place"])
    ) == [(1, 1, None), (None, 4, "d")]


def test_upsert_overwrites_existing_values_with_nulls(spark):
    existing_df = spark.createDataFrame(
        [(1, 1.0, "a"), (2, None, "b"), (3, 3.0, "c")], ["key", "value", "other"]
    )
    incoming_df = spark.createDataFrame(
        [(1, None), (2, None), (4, 4.0)], ["key", "value"]
    )
    assert collect_sorted_rows(
        merge.apply_upsert(existing_df, incoming_df, ["key"], ["value"])
    ) == [
        (1, None, "a", "updated"),
        (2, None, "b", "unchanged"),
        (3, 3.0, "c", "kept"),
        (4, 4.0, None, "inserted"),
    ]


def test_new_ids_are_distinct_ordered_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "id AS place", "id % 1000 AS key", "if(id < 5, id, NULL) AS id"
    )
    single_partition, multi_partition = (
        collect_sorted_rows(
            merge.with_new_ids(df.repartition(n), "id", 100, ["key"], ["place"])
        )
        for n in (1, 7)
    )
    ids = [new_id for _, _, new_id in single_partition]
    assert single_partition == multi_partition
    assert ids[:5] == [0, 1, 2, 3, 4] and min(ids[5:]) > 100 and len(set(ids)) == 3000
    assert all(earlier < later for earlier, later in zip(ids, ids[1000:]))


def test_lookup_join_does_not_match_partially_null_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, "a")], ["x", "y"])
    lookup_df = spark.createDataFrame(
        [(1, "a", 10), (1, None, 20)], ["x", "y", "found"]
    )
    assert collect_sorted_rows(join_lookup(df, lookup_df, ["x", "y"])) == [
        (1, "a", 10),
        (1, None, None),
        (2, "a", None),
    ]


@pytest.mark.parametrize("coalesced", ["true", "false"])
def test_adjacent_rows_are_correct_when_groups_span_partitions(spark, coalesced):
    rows = list(zip(generate_skewed_keys(900), range(900)))
    expected = []
    for group, group_rows in itertools.groupby(sorted(rows), lambda row: row[0]):
        sort_keys = [None, *(sort_key for _, sort_key in group_rows), None]
        expected += [
            (group, sort_keys[n], n, sort_keys[n - 1], sort_keys[n + 1])
            for n in range(1, len(sort_keys) - 1)
        ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesced)
    result_df = with_adjacent_rows(
        session.createDataFrame(rows, ["g", "place"]), ["g"], ["place"], ["place"]
    )
    assert (
        collect_sorted_rows(
            result_df, "g", "place", "position", "previous.place", "next.place"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("accuracy", "distinct_values"), [(20, 3), (20, 100_000), (10_000, 50)]
)
def test_medians_are_exact_in_groups_of_any_size(spark, accuracy, distinct_values):
    rng = random.Random(2)
    rows = [
        (group, float(rng.randrange(distinct_values)))
        for group in generate_skewed_keys(1500)
    ] + [(99, -1.0)]
    values = defaultdict(list)
    for group, value in rows:
        values[group].append(value)
    result_df = compute_range_and_median(
        spark.createDataFrame(rows, ["g", "value"]), ["g"], "value", accuracy
    )
    assert collect_sorted_rows(result_df) == sorted(
        (g, len(v), min(v), statistics.median(v), max(v)) for g, v in values.items()
    )


def test_connected_components_handle_chains_hubs_self_loops_and_duplicate_edges(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
        (7, 8),
        (7, 8),
    ]
    root_by_node = brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(spark.createDataFrame(edges, ["a", "b"]))
    assert collect_sorted_rows(result_df) == sorted(
        (node, root) for node, root in root_by_node.items() if node != root
    )


@pytest.mark.parametrize("max_bucket_entries", [3, 64])
def test_finds_all_fuzzy_matches_regardless_of_bucket_size(spark, max_bucket_entries):
    rng = random.Random(4)

    def generate_texts() -> list[tuple[int, str]]:
        words = ("".join(rng.choices("abß😀", k=rng.randint(0, 6))) for _ in range(150))
        return sorted(
            {(rng.randint(1, 2), rng.choice(["", "steel "]) + word) for word in words}
        )

    probes = generate_texts()
    entries = generate_texts()
    expected = [
        (scope, probe, entry, distance)
        for (scope, probe), (entry_scope, entry) in itertools.product(probes, entries)
        if scope == entry_scope
        and (distance := brute_force.edit_distance(probe, entry)) <= 2
    ]
    result_df = find_fuzzy_matches(
        spark.createDataFrame(probes),
        spark.createDataFrame(entries),
        2,
        max_bucket_entries,
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_tiled_cogroup_covers_each_pair_once_in_bounded_tiles(spark):
    def count_pairs(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.table({"pairs": [len(left) * len(right)]})

    keys = generate_skewed_keys(900)
    df = spark.createDataFrame(list(enumerate(keys)), ["id", "key"])
    pair_counts = [
        count
        for (count,) in collect_sorted_rows(
            cogroup_in_tiles(df, df, "key", 50, 30).applyInArrow(
                count_pairs, "pairs bigint"
            )
        )
    ]
    assert (
        sum(pair_counts) == sum(map(keys.count, keys))
        and max(pair_counts) < 2 * 50 * 30
    )


def check_nearest_neighbours(spark, points: np.ndarray, **options) -> None:
    points = points / np.linalg.norm(points, axis=1, keepdims=True)
    vectors = [
        (ix, list(range(len(point))), point.tolist()) for ix, point in enumerate(points)
    ]
    schema = "id long, axes array<int>, weights array<double>"
    result_df = find_nearest_neighbours(
        spark.createDataFrame(vectors, schema), 5, **options
    )
    brute_force.assert_nearest_neighbours(
        collect_sorted_rows(result_df, "id", "place", "neighbour_id", "similarity"),
        dict(enumerate(points)),
        5,
    )


@pytest.mark.parametrize("count", [1, 3, 1500])
def test_nearest_neighbours_with_duplicate_vectors(spark, count):
    points = np.random.default_rng(5).normal(size=(count, 12))
    points[: count // 3] = points[0]
    check_nearest_neighbours(spark, points, tile_rows=100)


def test_fraction_of_pairs_compared_decreases_as_clustered_data_grows(spark, caplog):
    rng = np.random.default_rng(6)
    with caplog.at_level("INFO", "priceflow.operators.neighbours"):
        for num_clusters in (8, 32):
            centres = rng.normal(size=(num_clusters, 40)).repeat(40, axis=0)
            check_nearest_neighbours(
                spark, centres + 0.7 * rng.normal(size=centres.shape)
            )
    small_input_fraction, large_input_fraction = (
        compared / total
        for compared, total in (record.args for record in caplog.records)
    )
    assert large_input_fraction < small_input_fraction / 2 < 0.15


def test_renames_columns_by_first_matching_substring_rule(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["COMMODITY name", "Price date", "Change"])
    rules = [("commodity", "product"), ("price", "price_value"), ("date", "price_date")]
    assert columns.rename_columns(df, rules).columns == [
        "product",
        "price_value",
        "Change",
    ]


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


@pytest.mark.parametrize(
    ("size", "chunk_rows", "chunks"),
    [(0, 10, 0), (300, 300, 1), (300, 100, 3), (300, 10, 16)],
)
def test_chunk_count_is_bounded_and_each_row_appears_once(
    spark, size, chunk_rows, chunks
):
    df = spark.range(size, numPartitions=2).selectExpr(
        "id", "if(id % 3 = 0, NULL, id) AS key"
    )
    actual_chunks = [
        collect_sorted_rows(chunk) for chunk in split_into_chunks(df, "key", chunk_rows)
    ]
    assert len(actual_chunks) == chunks
    assert sorted(itertools.chain(*actual_chunks)) == collect_sorted_rows(df)
