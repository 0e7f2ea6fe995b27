"""Split texts into segments so that identical windows can be partitioned into the same shard.

A *window* is a fixed-length substring at any offset in a text. Its *anchor* (minimizer) is the minimum hash of its
`spread` overlapping n-grams, so identical windows have the same anchor regardless of position. Adjacent windows
usually share an anchor, and a *segment* is a run of such windows. Each window belongs to exactly one segment.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from priceflow.llm.arrays import concat_ranges, run_starts
from priceflow.llm.texts import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    split_batches_by_bytes,
    flatten_bytes,
)

_BATCH_BYTES = 1 << 22
_BLOCK_WINDOWS = 1 << 15
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


class _Segmenter:
    def __init__(self, window: int, spread: int):
        self.window = window
        self.spread = spread
        self.gram = window - spread + 1
        self.powers = np.full(
            _BLOCK_WINDOWS + window, _ROLLING_HASH_BASE, np.uint64
        ).cumprod()
        self.inverses = (
            np.full(
                _BLOCK_WINDOWS + window, pow(_ROLLING_HASH_BASE, -1, 1 << 64), np.uint64
            ).cumprod()
            * _ROLLING_HASH_BASE
        )

    def _anchor_runs(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and anchor of each run of equal anchors. `data` must hold at least one window."""
        block_runs = []
        for start in range(0, len(data) - self.window + 1, _BLOCK_WINDOWS):
            block = data[start : start + _BLOCK_WINDOWS + self.window - 1]
            prefix_sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(block * self.powers[: len(block)], out=prefix_sums[1:])
            min_hashes = (
                prefix_sums[self.gram :] - prefix_sums[: -self.gram]
            ) * self.inverses[: len(prefix_sums) - self.gram]
            for level in range(self.spread.bit_length() - 1):
                min_hashes = np.minimum(
                    min_hashes[: -(1 << level)], min_hashes[1 << level :]
                )
            changes = run_starts(min_hashes)
            block_runs.append((changes + start, min_hashes[changes]))
        starts, anchors = map(np.concatenate, zip(*block_runs))
        changes = run_starts(anchors)
        return starts[changes], anchors[changes].view(np.int64)

    def _may_repeat_itself(self, segment: bytes) -> bool:
        """Check whether the n-gram shared by all windows occurs twice, a necessary condition for duplicate windows."""
        start = len(segment) - self.window
        shared_ngram = segment[start : start + self.gram]
        return segment.find(shared_ngram) != segment.rfind(shared_ngram)

    def cut(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flatten_bytes(batch["body"])
        anchor_starts, anchors = self._anchor_runs(data)
        ends = offsets[1:] - self.window + 1
        boundaries = np.union1d(anchor_starts, np.concatenate((offsets[:-1], ends)))
        rows = offsets.searchsorted(boundaries[:-1], "right") - 1
        # Skip runs of windows that cross into the next text. Long runs in periodic text yield multiple segments.
        segment_counts = np.where(
            boundaries[:-1] < ends[rows], -(-np.diff(boundaries) // self.spread), 0
        )
        starts = boundaries[:-1].repeat(segment_counts) + self.spread * concat_ranges(
            0, segment_counts
        )
        window_counts = np.minimum(
            boundaries[1:].repeat(segment_counts) - starts, self.spread
        )
        rows, raw = rows.repeat(segment_counts), data.tobytes()
        stops = starts + window_counts + self.window - 1
        segments = [
            raw[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        return pa.record_batch(
            {name: batch[name].take(rows) for name in (*DOC_KEY, "origin")}
            | {
                "start": (starts - offsets[rows]).astype(np.int32),
                "length": (stops - starts).astype(np.int32),
                "anchor": anchors[anchor_starts.searchsorted(starts, "right") - 1],
                "digest": pa.array(
                    list(map(xxhash.xxh3_128_digest, segments)), pa.binary()
                ),
                "periodic": pa.array(
                    list(map(self._may_repeat_itself, segments)), pa.bool_()
                ),
            }
        )


def split_into_segments(texts: DataFrame, window: int, spread: int) -> DataFrame:
    """Return one row per segment of each `body`, a document fragment starting at byte offset `origin`.

    Each row has the document key and origin, the segment's `start` within the body, `length`, `anchor`, 128-bit
    `digest`, and a `periodic` flag that is set if it may contain duplicate windows. `spread` must be a power of two
    no greater than `window`.
    """

    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            _Segmenter(window, spread).cut,
            split_batches_by_bytes(batches, _BATCH_BYTES),
        )

    schema = f"{DOC_KEY_SCHEMA}, origin int, start int, length int, anchor bigint, digest binary, periodic boolean"
    return (
        texts.filter(f"length(body) >= {window}")
        .select(*DOC_KEY, "origin", "body")
        .mapInArrow(segment_batches, schema)
    )
