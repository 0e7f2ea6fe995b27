import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from priceflow.llm.bktree import build_tree, search_tree
from priceflow.llm.queries import near_duplicate_groups
from priceflow.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicates,
    assign_candidate_buckets,
)
from tests.llm.corpus import documents, generate_text, read_rows, with_clashing_columns
from tests.support import collect_sorted_rows, get_sample_dir


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def make_clustered_fingerprints() -> list[int]:
    """Generate one dense fingerprint cluster plus random walks that flip 1-4 bits per step."""
    rng = random.Random(0)
    fingerprints = {random.Random(1).getrandbits(64) ^ bits for bits in range(128)}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(25):
            fingerprints.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    return np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize("radius", [0, 3, 30])
def test_bk_tree_search_matches_brute_force(radius):
    values = np.array(make_clustered_fingerprints())
    nodes, edges = build_tree(values)
    levels = search_tree(nodes, edges, values, radius)
    actual = [
        pair
        for query_indices, node_indices in levels
        for pair in zip(values[query_indices], nodes[node_indices])
    ]
    expected = [
        (left, right)
        for left in values.tolist()
        for right in values.tolist()
        if hamming_distance(left, right) <= radius
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    ("tree_size", "max_broadcast_bytes"), [(512, 1 << 24), (8, 1 << 24), (8, 0)]
)
def test_sharding_and_bucket_splitting_preserve_connected_components(
    spark, tree_size, max_broadcast_bytes
):
    values = make_clustered_fingerprints()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    edges = collect_sorted_rows(
        build_fingerprint_edges(fingerprints_df, 3, tree_size, max_broadcast_bytes)
    )
    similar_pairs = [
        (left, right)
        for left in values
        for right in values
        if hamming_distance(left, right) <= 3
    ]
    assert connected_components(values, edges) == connected_components(
        values, similar_pairs
    )


def test_splits_large_near_duplicate_cluster_into_small_buckets(spark):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 23)]
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(1, 5)))
        for _ in range(2500)
    }
    values = np.array(sorted(cluster), np.uint64)
    similar_pairs = values.view(np.int64)[
        np.argwhere(np.bitwise_count(values[:, None] ^ values) <= 3)
    ].tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values.view(np.int64).tolist()], "fingerprint bigint"
    )

    entries, entry_count = assign_candidate_buckets(
        fingerprints_df, radius=3, tree_size=2
    )
    rows = collect_sorted_rows(entries, "fingerprint", "bucket", "size")
    buckets = defaultdict(set)
    for fingerprint, bucket, _ in rows:
        buckets[fingerprint].add(bucket)
    assert entry_count == len(rows) and max(size for *_, size in rows) <= 40
    assert all(
        buckets[left] & buckets[right] for left, right in similar_pairs if left != right
    )


def test_near_deduplication_handles_edge_case_rows(spark):
    long_text = generate_text(1, 450_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One"),
        (5, "one\x0bTWO"),
        (6, "ONE two"),
        (7, "Ä\xa0b c d"),
    ]
    rows += [(8, long_text), (9, long_text + " more"), (10, "a b c d"), (10, "a b c d")]
    docs = with_clashing_columns(documents(spark, [*rows, (None, "one")]))
    actual = collect_sorted_rows(
        find_near_duplicates(docs), "doc_id", "fingerprint", "component_id"
    )
    assert [fingerprint % 2**64 for _, fingerprint, _ in actual] == [
        reference_simhash(text) for _, text in rows
    ]
    assert [component for *_, component in actual] == [
        1,
        1,
        1,
        4,
        5,
        5,
        7,
        8,
        8,
        10,
        10,
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (1,),
        (4,),
        (5,),
        (7,),
        (8,),
        (10,),
        (None,),
    ]


def test_sample_corpus_matches_brute_force(spark):
    data_dir = get_sample_dir("sf0.01")
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_rows(data_dir, "documents")
    }
    edges = [
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if hamming_distance(fingerprints[left], fingerprints[right]) <= 3
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component)
        for doc_id, component in connected_components(fingerprints, edges).items()
    ]
    assert collect_sorted_rows(near_duplicate_groups(spark, data_dir)) == sorted(
        expected
    )
