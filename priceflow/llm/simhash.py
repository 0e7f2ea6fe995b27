"""Near-duplicate detection using SimHash fingerprints and BK-trees.

With a single tree, every probe would scan a constant fraction of the corpus. Distinct fingerprints are therefore first
sharded by bit blocks: two fingerprints within Hamming distance `radius` match on at least two of `radius + 2`
blocks (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007). Oversized buckets, such as those
from large near-duplicate clusters, are split again by the same rule on the bits that vary within the bucket. Each shard
is indexed as a few trees of bounded size, which are joined to the shard's probes.
"""

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.llm.bktree import build_tree, search_tree
from priceflow.llm.texts import DOC_KEY, filter_documents_by_keys, to_keyed_texts
from priceflow.operators.components import connected_components
from priceflow.operators.joins import join_lookup
from priceflow.sources.scratch import materialize, materialize_with_metrics

_HASH_SEED = 42
_BLOCK_BYTES = 1 << 20
_WHITESPACE_PATTERN = re.compile(rb"[\x20\x09-\x0D]")
_NODE_BYTES = 16


def _iter_shingle_blocks(body: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield all word shingles of a text, processing about one megabyte at a time."""
    words, start, word_count = [], 0, 0
    while start < len(body):
        whitespace = _WHITESPACE_PATTERN.search(body, start + _BLOCK_BYTES)
        stop = whitespace.end() if whitespace else len(body)
        new_words = body[start:stop].lower().split()
        words = words[max(len(words) - shingle_words + 1, 0) :] + new_words
        start = stop
        word_count = word_count + len(new_words)
        yield map(b" ".join, zip(*(words[shift:] for shift in range(shingle_words))))
    if 0 < word_count < shingle_words:
        yield [b" ".join(words)]


def _compute_fingerprint(body: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for block in _iter_shingle_blocks(body, shingle_words):
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, block, repeat(_HASH_SEED))), np.uint8
        )
        bit_counts += np.unpackbits(digests).reshape(-1, 64).sum(axis=0, dtype=np.int32)
        shingle_count += len(digests) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), signed=True
    )


def simhash(body: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half of the word shingles. Words are split on ASCII
    whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words` words forms a single shingle, and
    a text with no words has fingerprint 0.
    """

    def compute_fingerprints(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(body.as_py() or b"", shingle_words)
                for body in bodies
            ],
            pa.int64(),
        )

    return F.arrow_udf(compute_fingerprints, "bigint")(body)


def _build_block_masks(bits: int, radius: int) -> list[int]:
    """Build masks over `bits` such that any two fingerprints within `radius` match under at least one mask."""
    bit_masks = [1 << position for position in range(64) if bits >> position & 1]
    blocks = [sum(bit_masks[block :: radius + 2]) for block in range(radius + 2)]
    return (
        np.array(
            [first | second for first, second in combinations(blocks, 2)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def assign_candidate_buckets(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> tuple[DataFrame, int]:
    """Assign fingerprints to buckets so that any two within `radius` share a bucket.

    Returns a DataFrame of `fingerprint`, `bucket` and bucket `size`, and its row count. Singleton buckets are omitted.
    Splitting a bucket replicates its members once per mask, so a bucket is split once the average probe would visit
    more trees than there are masks.
    """

    def build_masks(varying_bits: pa.Array) -> pa.Array:
        return pa.array(
            [_build_block_masks(bits, radius) for bits in varying_bits.to_pylist()],
            pa.list_(pa.int64()),
        )

    masks = _build_block_masks(-1, radius)
    is_oversized = (
        f"(size > {2 * len(masks) * tree_size} AND bit_count(varying) >= {radius + 2})"
    )
    metric_exprs = {
        "entries": f"coalesce(sum(if({is_oversized}, 0, size)), 0)",
        "crowded": f"count_if({is_oversized})",
    }
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    members = fingerprints.select(
        "fingerprint", F.lit(0).alias("bucket"), F.lit(masks).alias("masks")
    )
    assignments, entry_count = [], 0
    while True:
        masked = members.select(
            "fingerprint", "bucket", F.explode("masks").alias("mask")
        )
        entries = masked.selectExpr(
            "fingerprint", "xxhash64(bucket, mask, fingerprint & mask) AS bucket"
        )
        bucket_stats = (
            entries.groupBy("bucket")
            .agg(F.count("*").alias("size"), varying_bits)
            .filter("size > 1")
        )
        sizes, metrics = materialize_with_metrics(bucket_stats, metric_exprs)
        assignments.append(
            entries.join(sizes.filter(f"NOT {is_oversized}").drop("varying"), "bucket")
        )
        entry_count += metrics["entries"]
        if not metrics["crowded"]:
            return reduce(DataFrame.union, assignments), entry_count
        bucket_masks = F.arrow_udf(build_masks, "array<bigint>")("varying").alias(
            "masks"
        )
        members = materialize(
            entries.join(
                sizes.filter(is_oversized).select("bucket", bucket_masks), "bucket"
            )
        )


def _build_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [build_tree(members.values.to_numpy()) for members in batch["members"]]
        nodes, edges = (
            pa.array([tree[index] for tree in trees], pa.list_(pa.int64()))
            for index in (0, 1)
        )
        yield pa.record_batch(
            {
                "shard": batch["shard"],
                "part": batch["part"],
                "nodes": nodes,
                "edges": edges,
            }
        )


def _build_forest(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> tuple[DataFrame, int]:
    """Build BK-trees keyed by `shard` and `part`, and return them with their total size in bytes.

    Small buckets share a shard. A bucket larger than `tree_size` gets a dedicated shard, split into parts.
    """
    entries, entry_count = assign_candidate_buckets(fingerprints, radius, tree_size)
    num_shared_shards = entry_count // tree_size + 1
    sharded = entries.selectExpr(
        "fingerprint",
        f"if(size > {tree_size}, bucket | shiftleft(1L, 63), pmod(bucket, {num_shared_shards})) AS shard",
        f"pmod(xxhash64(fingerprint), ceil(size / {tree_size})) AS part",
    )
    parts = sharded.groupBy("shard", "part").agg(
        F.collect_set("fingerprint").alias("members")
    )
    trees = parts.mapInArrow(
        _build_trees,
        "shard bigint, part bigint, nodes array<bigint>, edges array<bigint>",
    )
    return materialize(trees), entry_count * _NODE_BYTES


def _find_spanning_edges(
    nodes: np.ndarray, edges: np.ndarray, probes: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Return a spanning forest of the matches between the probes and the tree, computed with union-find."""
    members, member_indices = np.unique(
        np.concatenate((probes, nodes)), return_inverse=True
    )
    roots = np.arange(len(members))
    for probe_indices, node_indices in search_tree(nodes, edges, probes, radius):
        left = member_indices[probe_indices]
        right = member_indices[len(probes) + node_indices]
        while (is_disjoint := roots[left] != roots[right]).any():
            left = roots[left[is_disjoint]]
            right = roots[right[is_disjoint]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
    has_parent = roots != np.arange(len(members))
    return pa.record_batch(
        {"left": members[has_parent], "right": members[roots[has_parent]]}
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    radius: int = 3,
    tree_size: int = 512,
    max_broadcast_bytes: int = 1 << 24,
) -> DataFrame:
    """Build edges between distinct `fingerprint`s with the same connected components as all pairs within `radius` bits.

    The trees are broadcast if their measured size fits `max_broadcast_bytes`; otherwise a shuffle join is used.
    """
    if not 0 <= radius <= 62:
        raise ValueError("The radius must lie between 0 and 62.")

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                yield _find_spanning_edges(
                    *(values.values.to_numpy() for values in row), radius
                )

    trees, tree_bytes = _build_forest(fingerprints, radius, tree_size)
    probes = trees.selectExpr(
        "shard", "part AS probe_part", "nodes AS probes"
    ).repartition("shard", "probe_part")
    probe_tree_pairs = probes.join(
        F.broadcast(trees) if tree_bytes <= max_broadcast_bytes else trees, "shard"
    )
    search_inputs = probe_tree_pairs.filter("part <= probe_part").select(
        "nodes", "edges", "probes"
    )
    return search_inputs.mapInArrow(search_batches, "left bigint, right bigint")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **search_options,
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance `radius`.

    For each row, returns `doc_id`, `variant`, `fingerprint`, `component_id` (the smallest id in its component) and
    `kept` (whether it is the component's representative). Fingerprints are deduplicated before the search, and no
    matches are missed. `search_options` are passed to `build_fingerprint_edges` and do not affect the result.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are all returned. Rows
    with a null id are excluded, other columns are ignored, and empty input produces an empty result.
    """
    fingerprint = simhash("body", shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(
        to_keyed_texts(docs, id_column, text_column).select(*DOC_KEY, fingerprint)
    )
    distinct = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*DOC_KEY)).alias("first")
        )
    )
    edges = build_fingerprint_edges(
        distinct.select("fingerprint"), radius, **search_options
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(components, "fingerprint", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "fingerprint"))
    representatives = grouped.groupBy("component").agg(F.min("first").alias("leader"))
    representative_lookup = join_lookup(
        grouped, representatives, ["component"], "inner"
    ).select("fingerprint", "leader")
    is_representative = F.struct(*DOC_KEY) == F.col("leader")
    return join_lookup(
        doc_fingerprints, representative_lookup, ["fingerprint"], "inner"
    ).select(
        *DOC_KEY,
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Keep the full row with the smallest id in each `find_near_duplicates` group, plus all rows with a null id."""
    groups = find_near_duplicates(
        docs, id_column=id_column, text_column=text_column, **options
    )
    return filter_documents_by_keys(docs, groups.filter("kept"), id_column, text_column)
