import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from priceflow.llm.induced_sort import sorted_suffixes
from priceflow.llm.queries import repeated_passages
from priceflow.llm.spill import BucketQueue, SpillWorkspace
from priceflow.llm.substring_dedup import (
    remove_duplicate_substrings,
    find_shard_duplicate_spans,
)
from tests.llm.corpus import documents, generate_text, read_rows, with_clashing_columns
from tests.support import collect_sorted_rows, get_sample_dir


def brute_force_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    """Deduplicate by counting all byte windows. Return (doc_id, removed span count, remaining bytes) per row."""

    def hash_windows(body: bytes) -> list[bytes]:
        return [
            hashlib.md5(body[start : start + window_size]).digest()
            for start in range(len(body) - window_size + 1)
        ]

    bodies = [
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ]
    counts = Counter(digest for _, body in bodies for digest in hash_windows(body))
    results = []
    for doc_id, body in bodies:
        duplicate_mask = np.zeros(len(body), bool)
        for start, digest in enumerate(hash_windows(body)):
            if counts[digest] > 1:
                duplicate_mask[start : start + window_size] = True
        span_count = int((np.diff(duplicate_mask.astype(int), prepend=0) == 1).sum())
        results.append(
            (
                doc_id,
                span_count,
                np.frombuffer(body, np.uint8)[~duplicate_mask].tobytes(),
            )
        )
    return sorted(results)


def outcome(docs, window_size: int, **options) -> list[tuple]:
    return collect_sorted_rows(
        remove_duplicate_substrings(docs, window_size, **options),
        "doc_id",
        "size(removed)",
        "kept",
    )


@pytest.fixture(scope="module")
def spill_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("spill"))


def test_bucket_queue_drains_in_bucket_then_fifo_order(spill_folder):
    queue = BucketQueue(np.array([1, 0, 3, 2]), SpillWorkspace(spill_folder, block=2))
    drained = []
    queue.push(np.array([0, 2, 3]), np.array([10, 20, 30]))
    for items in queue.drain():
        if not drained:
            queue.push(np.array([2, 2, 3]), np.array([21, 22, 31]))
        drained += items.tolist()
    assert drained == [10, 20, 21, 22, 30, 31]


@settings(max_examples=500, deadline=None)
@given(
    runs=st.lists(
        st.tuples(
            st.lists(st.integers(1, 4), max_size=5), st.sampled_from([1, 1, 2, 9])
        ),
        max_size=8,
    ),
    times=st.integers(1, 5),
    flags=st.just([True]) | st.lists(st.booleans(), min_size=1, max_size=20),
    limit=st.sampled_from([1, 3, 400]),
    block=st.integers(1, 40),
    spilled=st.booleans(),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    spill_folder, runs, times, flags, limit, block, spilled
):
    text = [symbol for pattern, repeats in runs for symbol in pattern * repeats] * times
    suffix_mask = np.resize(flags, len(text))
    workspace = SpillWorkspace(spill_folder if spilled else None, block)
    batches = sorted_suffixes(
        np.array([*text, 0], np.uint8), 4, limit, workspace, suffix_mask
    )
    suffix_array = sorted(np.flatnonzero(suffix_mask), key=lambda start: text[start:])
    lcp_array = [
        len(os.path.commonprefix([text[prev:], text[curr:]]))
        for prev, curr in zip([len(text), *suffix_array], suffix_array)
    ]
    expected = [(start, min(lcp, limit)) for start, lcp in zip(suffix_array, lcp_array)]
    assert [
        pair for positions, lcps in batches for pair in zip(positions, lcps)
    ] == expected


def test_shard_search_peak_memory_is_below_text_size(spill_folder):
    def iter_shard_batches():
        for doc_id in range(600):
            body = (
                np.random.default_rng(doc_id % 599)
                .integers(97, 123, 1000, np.uint8)
                .tobytes()
            )
            yield pa.record_batch(
                {"doc_id": [doc_id], "variant": [0], "origin": [7], "body": [body]}
            )

    next(iter_shard_batches())
    tracemalloc.start()
    spans = [
        span
        for batch in find_shard_duplicate_spans(
            iter_shard_batches(), 400, SpillWorkspace(spill_folder, 1000)
        )
        for span in batch.to_pylist()
    ]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [(span["doc_id"], span["start"], span["stop"]) for span in spans] == [
        (0, 7, 1007),
        (599, 7, 1007),
    ]
    assert peak < 600 * 1000
    assert not os.listdir(spill_folder)


def test_handles_edge_case_rows_and_window_size_boundaries(spark):
    passage = generate_text(1, 200)
    long_text = generate_text(2, 60_000)
    rows = [
        (1, f"<{passage[:400]}>"),
        (2, f"[{passage[:400]}]{passage[500:899]}]"),
        (3, f"({passage[500:899]})"),
        (4, "a" * 401),
        (5, "b" * 400),
        (6, "é" * 300),
        (7, None),
        (8, ""),
        (None, "b" * 400),
        *[(9, generate_text(3, 150))] * 2,
        (9, generate_text(4, 150)),
        (10, long_text + long_text[1000:1500]),
        # Documents 11 and 12 concatenate to document 13, but matches never cross document boundaries.
        (11, generate_text(5, 200)[:300]),
        (12, generate_text(5, 200)[300:600]),
        (13, generate_text(5, 200)[:600]),
    ]
    actual = outcome(with_clashing_columns(documents(spark, rows)).coalesce(1), 400)
    assert actual == brute_force_dedup(rows, 400)
    assert [remaining for doc_id, _, remaining in actual if doc_id in (1, 4, 5, 7)] == [
        b"<>",
        b"",
        b"b" * 400,
        b"",
    ]


@pytest.mark.parametrize("window", [1, 7, 60])
def test_matches_brute_force_with_skewed_anchors_and_small_shards(spark, window):
    rng = random.Random(window)
    boilerplate = generate_text(0, 30)

    def generate_noise() -> str:
        return "".join(rng.choices("abcd", k=rng.randrange(90)))

    rows = [
        (
            doc_id,
            generate_noise() + boilerplate[: rng.randrange(40, 120)] + generate_noise(),
        )
        for doc_id in range(150)
    ]
    actual = outcome(
        documents(spark, rows), window, crowd=3, shard_bytes=2000, block_items=500
    )
    assert actual == brute_force_dedup(rows, window)


def test_sample_corpus_matches_brute_force(spark):
    data_dir = get_sample_dir("sf0.001")
    texts = {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(remaining),
            span_count,
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, span_count, remaining in brute_force_dedup(list(texts.items()), 400)
    ]
    assert collect_sorted_rows(repeated_passages(spark, data_dir)) == expected
