"""Helpers for processing Arrow record batches within a task."""

from collections.abc import Iterable, Iterator

import pyarrow as pa


def split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_rows`, for operations that use far more memory than their input."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)
