"""Disk-backed arrays and a priority queue for external sorting of a shard within a single task."""

import io
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from priceflow.llm.arrays import concat_ranges, run_starts


@dataclass(frozen=True)
class SpillWorkspace:
    """A spill directory and the maximum number of items each array may keep in memory.

    Spill files are anonymous, so they are deleted when their array is released or the task ends. Spilling is disabled
    if `folder` is not set.
    """

    folder: str | None
    block: int = 1 << 16

    def zeros(self, length: int, dtype: np.typing.DTypeLike = np.int64) -> np.ndarray:
        if length <= self.block or not self.folder:
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def blocks(self, length: int) -> list[slice]:
        return [
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        ]


class AppendOnlyArray:
    """A sequential, write-once array whose length is not known in advance."""

    def __init__(
        self, workspace: SpillWorkspace, dtype: np.typing.DTypeLike = np.int64
    ):
        self._dtype = dtype
        self._file = (
            tempfile.TemporaryFile(dir=workspace.folder)
            if workspace.folder
            else io.BytesIO()
        )

    def write(self, items: np.typing.ArrayLike) -> None:
        self._file.write(np.ascontiguousarray(items, self._dtype))

    def finish(self) -> np.ndarray:
        """Close the file and return its contents as an array. At least one item must have been written."""
        with self._file as file:
            if isinstance(file, io.BytesIO):
                return np.frombuffer(file.getvalue(), self._dtype)
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r"))


def _reserve_slots(heads: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Return the next free slot for each entry in `buckets` and advance `heads`. `buckets` must be sorted ascending."""
    run_offsets = run_starts(buckets)
    counts = np.concatenate((run_offsets[1:], [len(buckets)])) - run_offsets
    distinct_buckets = buckets[run_offsets]
    starts = heads[distinct_buckets]
    heads[distinct_buckets] = starts + counts
    return concat_ranges(starts, counts)


class BucketQueue:
    """A disk-backed priority queue of 64-bit items, ordered by ascending bucket and FIFO within each bucket.

    Bucket sizes are known in advance, so an item's output position is determined when it is pushed. Positions
    are grouped into pages. Only the current page and one write buffer are in memory; other items are appended to
    their page's region of a spill file, which is read back once.
    """

    def __init__(self, sizes: np.ndarray, workspace: SpillWorkspace):
        self._space, self._size = workspace, 0
        self._heads = workspace.zeros(len(sizes))
        for block in workspace.blocks(len(sizes)):
            ends = sizes[block].cumsum() + self._size
            self._heads[block], self._size = ends - sizes[block], int(ends[-1])
        self._filed_items = workspace.zeros(self._size)
        self._filed_turns = workspace.zeros(
            self._size, np.min_scalar_type(workspace.block - 1)
        )
        self._page_heads = np.arange(0, self._size, workspace.block)
        self._buffer: list[tuple[np.ndarray, np.ndarray]] = []
        self._buffered = 0
        self._open(slice(0, 0))

    def _open(self, page: slice) -> None:
        self._page = page
        self._items = np.empty(page.stop - page.start, np.int64)
        self._flags = bytearray(len(self._items) + 1)
        self._present = np.frombuffer(self._flags, bool)

    def _place(self, positions: np.ndarray, items: np.ndarray) -> None:
        self._items[positions] = items
        self._present[positions] = True

    def _flush(self) -> None:
        if not self._buffer:
            return
        positions, items = map(np.concatenate, zip(*self._buffer))
        self._buffer, self._buffered = [], 0
        pages = positions // self._space.block
        order = pages.astype(np.min_scalar_type(len(self._page_heads))).argsort(
            kind="stable"
        )
        slots = _reserve_slots(self._page_heads, pages[order])
        self._filed_items[slots] = items[order]
        self._filed_turns[slots] = (positions - pages * self._space.block)[order]

    def push(self, buckets: np.ndarray, items: np.ndarray) -> None:
        """Enqueue items, which must be sorted by ascending bucket and must not precede any item already dequeued."""
        if not len(items):
            return
        positions = _reserve_slots(self._heads, buckets)
        num_in_page = positions.searchsorted(self._page.stop)
        self._place(positions[:num_in_page] - self._page.start, items[:num_in_page])
        if num_in_page < len(items):
            self._buffer.append(
                (positions[num_in_page:].copy(), items[num_in_page:].copy())
            )
            self._buffered += len(items) - num_in_page
            if self._buffered >= self._space.block:
                self._flush()

    def drain(self) -> Iterator[np.ndarray]:
        """Yield all items in order, in batches that no later push can precede. Push further items between batches."""
        for page_index, page in enumerate(self._space.blocks(self._size)):
            self._flush()
            self._open(page)
            spilled = slice(page.start, self._page_heads[page_index])
            self._place(
                self._filed_turns[spilled].astype(np.intp), self._filed_items[spilled]
            )
            start = 0
            while start < len(self._items):
                stop = self._flags.find(0, start)
                if stop == start:
                    raise RuntimeError("A bucket got fewer items than were announced.")
                yield self._items[start:stop]
                start = stop
