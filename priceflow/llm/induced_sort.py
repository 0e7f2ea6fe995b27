"""Build the suffix array and longest common prefix (LCP) array of one shard by external-memory induced sorting.

Follows Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009), with the
priority queues and LCP induction of Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in
External Memory" (2013).

A suffix is *S-type* (`_Level.rising`) if it is smaller than the next suffix, and *L-type* otherwise. An S-type suffix
that follows an L-type suffix is *leftmost S-type*, or *LMS* (`_Level.valleys`). Sorted LMS suffixes induce the order
of the L-type suffixes in an ascending scan, which in turn induce the order of the S-type suffixes in a descending
scan. LMS suffixes are sorted by naming the LMS substrings and recursively sorting the reduced text. Each suffix is
induced from the next LMS position to its right, so when only a subset of suffixes is requested, only the
corresponding LMS suffixes are sorted and used as seeds.

A suffix's *bucket* is determined by its first symbol, its type, and the run length of that symbol. The suffixes of a
run therefore all fall in different buckets, and are induced together by the suffix that follows the run.

Each suffix is stored as a (position, LCP with the previous tuple) tuple packed into 64 bits. Tuples pass through
disk-backed queues and arrays; the text and per-symbol tables are memory-mapped. A task's working memory is bounded by
a few blocks per recursion level plus its longest run, regardless of shard size.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from priceflow.llm.arrays import concat_ranges, run_starts
from priceflow.llm.spill import BucketQueue, AppendOnlyArray, SpillWorkspace

_PREFIX_BITS = 16
_PREFIX_MASK = (1 << _PREFIX_BITS) - 1
MAX_PREFIX = _PREFIX_MASK - 1

TupleBlocks = Iterable[np.ndarray]


def _range_minima(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum of `values[left : right + 1]` for each pair of bounds, using a sparse table."""
    levels = np.frexp(right - left + 1)[1].astype(np.int64) - 1
    table = np.zeros((levels.max() + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(len(table) - 1):
        span = 1 << level
        np.minimum(
            table[level, :-span], table[level, span:], out=table[level + 1, :-span]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + left),
        table.take(row_offsets + right + 1 - (1 << levels)),
    )


class _LcpInducer:
    """Computes the LCP of each induced suffix with the previous suffix pushed to its bucket.

    The LCP is their run length plus the minimum LCP scanned between the two inducing suffixes. A value from an earlier
    batch can only be that minimum if it is smaller than all later values, so those are kept in a monotonic stack whose
    size is bounded by `limit`.
    """

    def __init__(self, num_buckets: int, limit: int, workspace: SpillWorkspace):
        self._limit, self._clock = limit, 1
        self._last_push = workspace.zeros(num_buckets)
        self._times = np.empty(0, np.int64)
        self._values = np.empty(0, np.uint16)

    def induce(
        self,
        batch_lcp: np.ndarray,
        buckets: np.ndarray,
        inducers: np.ndarray,
        runs: np.ndarray,
    ) -> np.ndarray:
        """Return the LCPs of the suffixes pushed to `buckets`. `inducers` holds indices into `batch_lcp`."""
        values = np.concatenate((self._values, batch_lcp.astype(np.uint16)))
        lcp = np.empty(0, np.uint16)
        if len(buckets):
            bucket_starts = run_starts(buckets)
            active_buckets = buckets[bucket_starts]
            prev_push = self._last_push[active_buckets]
            right = inducers + len(self._values)
            left = np.concatenate(([0], right[:-1] + 1))
            left[bucket_starts] = self._times.searchsorted(prev_push, "right")
            lcp = np.minimum(_range_minima(values, left, right) + runs, self._limit)
            lcp[bucket_starts[prev_push == 0]] = 0
            self._last_push[active_buckets] = (
                self._clock + inducers[np.concatenate((bucket_starts[1:], [0])) - 1]
            )
        suffix_min = np.minimum.accumulate(values[::-1])[::-1]
        keep_mask = np.concatenate((suffix_min[:-1] < suffix_min[1:], [True]))
        times = np.concatenate(
            (self._times, np.arange(self._clock, self._clock + len(batch_lcp)))
        )
        self._times, self._values = times[keep_mask], values[keep_mask]
        self._clock += len(batch_lcp)
        return lcp


class _Level:
    """One recursion level. Its text holds symbols from 1 to `alphabet_size`, followed by a 0 sentinel."""

    def __init__(self, text: np.ndarray, alphabet_size: int, workspace: SpillWorkspace):
        self.text = text
        self.space = workspace
        self.length = len(text) - 1
        self.rising, self.repeats = self._directions()
        self.run_before = workspace.zeros(len(text), self.repeats.dtype)
        max_runs = workspace.zeros(alphabet_size + 1)
        lms_positions = AppendOnlyArray(workspace)
        for block in workspace.blocks(self.length):
            starts = (
                np.flatnonzero(np.diff(text[block], prepend=text[block.start - 1]) != 0)
                + block.start
            )
            lengths = self.repeats[starts].astype(np.int64)
            self.run_before[starts + lengths] = lengths
            np.maximum.at(max_runs, text[starts], lengths)
            lms_positions.write(self._valleys_among(starts))
        # Append the empty suffix, since it induces the suffixes after the last LMS position.
        lms_positions.write([self.length])
        self.valleys = lms_positions.finish()

        # For each symbol, L-type suffixes sort first by ascending run length, then S-type by descending run length.
        ends = np.cumsum(max_runs, out=max_runs)
        self.bucket_count = 2 * int(ends[-1])
        self.buckets = workspace.zeros(len(text), np.min_scalar_type(self.bucket_count))
        for block in workspace.blocks(self.length):
            is_s_type = self.rising[block]
            runs = self.repeats[block].astype(np.int64)
            self.buckets[block] = 2 * ends.take(text[block] - ~is_s_type) + np.where(
                is_s_type, -runs, runs - 1
            )
        self.buckets[-1] = self.bucket_count

    def _directions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's S-type flag and leading run length. The empty suffix counts as S-type."""
        is_s_type, runs = (
            self.space.zeros(len(self.text), dtype)
            for dtype in (bool, np.min_scalar_type(self.length))
        )
        is_s_type[-1] = True
        for block in reversed(self.space.blocks(self.length)):
            symbols = self.text[block]
            next_symbols = self.text[block.start + 1 : block.stop + 1]
            indices = np.arange(len(symbols))
            run_ends = np.minimum.accumulate(
                np.where(symbols != next_symbols, indices, len(symbols))[::-1]
            )[::-1]
            is_s_type[block] = np.append(symbols < next_symbols, is_s_type[block.stop])[
                run_ends
            ]
            runs[block] = (
                run_ends
                - indices
                + np.where(run_ends < len(symbols), 1, runs[block.stop])
            )
        return is_s_type, runs

    def _inducing_valleys(self, block: slice) -> np.ndarray:
        """Return the index of the next LMS position to the right of each position in `block`."""
        first, last = self.valleys.searchsorted([block.start, block.stop - 1], "right")
        widths = np.diff(
            np.minimum(self.valleys[first : last + 1], block.stop), prepend=block.start
        )
        return np.arange(first, last + 1).repeat(widths)

    def _queue_sizes(self, seed_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count the tuples per bucket that the seed LMS suffixes produce in the ascending and descending scans."""
        asc_sizes, desc_sizes = (self.space.zeros(self.bucket_count) for _ in range(2))
        for block in self.space.blocks(self.length):
            is_induced = seed_mask[self._inducing_valleys(block)]
            np.add.at(
                asc_sizes,
                self.buckets[block].compress(is_induced & ~self.rising[block]),
                1,
            )
            np.add.at(desc_sizes, self.buckets[block].compress(is_induced), 1)
        for block in self.space.blocks(len(self.valleys) - 1):
            np.add.at(
                asc_sizes,
                self.buckets[self.valleys[block].compress(seed_mask[block])],
                1,
            )
        return asc_sizes, desc_sizes[::-1]

    def _valleys_among(self, positions: np.ndarray) -> np.ndarray:
        return positions.compress(self.rising[positions] > self.rising[positions - 1])

    def _common_prefix(
        self, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Compute the LCP of each pair of distinct suffixes by direct comparison, capped at `max_lengths`."""
        lcp, matched = np.zeros(len(left), np.int64), 0
        pending = (max_lengths > 0).nonzero()[0]
        while len(pending):
            shifted_text = self.text[matched:]
            pending = pending.compress(
                shifted_text[left[pending]] == shifted_text[right[pending]]
            )
            matched += 1
            lcp[pending] = matched
            pending = pending.compress(max_lengths[pending] > matched)
        return lcp

    def _with_runs(
        self, batches: TupleBlocks, is_s_type: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield tuples with their induced suffix counts, splitting batches that would induce more than two blocks."""
        for tuples in batches:
            positions = tuples >> _PREFIX_BITS
            lengths = np.multiply(
                self.run_before[positions],
                self.rising[positions - 1] == is_s_type,
                dtype=np.int64,
            )
            if lengths.sum() <= 2 * self.space.block:
                yield tuples, lengths
            else:
                split_points = run_starts(lengths.cumsum() // self.space.block)[1:]
                yield from zip(
                    np.split(tuples, split_points), np.split(lengths, split_points)
                )

    def _across_buckets(
        self, tuples: np.ndarray, prev_pos: int, limit: int
    ) -> np.ndarray:
        """Return the tuples' LCPs, recomputed at bucket boundaries, where suffixes share at most their leading run."""
        positions = np.concatenate(([prev_pos], tuples >> _PREFIX_BITS))
        lcp = tuples & _PREFIX_MASK
        bounds = run_starts(self.buckets[positions])[1:]
        left = positions[bounds - 1]
        right = positions[bounds]
        lcp[bounds - 1] = np.minimum(self.repeats[left], self.repeats[right]) * (
            self.text[left] == self.text[right]
        )
        return np.minimum(lcp, limit)

    def _scan(
        self, seeds: TupleBlocks, sizes: np.ndarray, descending: bool, limit: int
    ) -> Iterator[np.ndarray]:
        """Yield the seeds and all suffixes they induce, in scan order. If `limit` is 0, LCPs are left at 0."""
        queue = BucketQueue(sizes, self.space)
        lcp_inducer = _LcpInducer(len(sizes), limit, self.space)

        def sort_by_bucket(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            indices = np.arange(len(buckets))
            index_bits = len(buckets).bit_length()
            buckets = buckets.astype(np.int64)
            keys = (
                len(sizes) - 1 - buckets if descending else buckets
            ) << index_bits | indices
            keys.sort()
            return keys >> index_bits, keys & ((1 << index_bits) - 1)

        for tuples in seeds:
            buckets, order = sort_by_bucket(self.buckets[tuples >> _PREFIX_BITS])
            queue.push(buckets, tuples[order])

        empty_suffix = [] if descending else [np.array([self.length << _PREFIX_BITS])]
        prev_pos = self.length
        for tuples, lengths in self._with_runs(
            chain(empty_suffix, queue.drain()), descending
        ):
            positions = tuples >> _PREFIX_BITS
            preceding = concat_ranges(positions - lengths, lengths)
            buckets, order = sort_by_bucket(self.buckets[preceding])
            preceding = preceding[order]
            induced = preceding << _PREFIX_BITS
            if limit:
                lcp = self._across_buckets(tuples, prev_pos, limit)
                prev_pos = positions[-1]
                inducers = np.arange(len(tuples)).repeat(lengths)[order]
                induced |= lcp_inducer.induce(
                    lcp, buckets, inducers, positions[inducers] - preceding
                )
                tuples = positions << _PREFIX_BITS | lcp
            queue.push(buckets, induced)
            yield tuples

    def _reversed(self, batches: TupleBlocks) -> Iterator[np.ndarray]:
        """Spill tuples and yield them in reverse order, shifting each LCP to the other tuple of its adjacent pair."""
        writer = AppendOnlyArray(self.space)
        for tuples in chain(batches, [np.zeros(1)]):
            writer.write(tuples)
        spilled = writer.finish()
        for block in reversed(self.space.blocks(len(spilled) - 1)):
            yield (
                spilled[block] & ~_PREFIX_MASK
                | spilled[block.start + 1 : block.stop + 1] & _PREFIX_MASK
            )[::-1]

    def _induce(
        self, lms_tuples: TupleBlocks, seed_mask: np.ndarray, limit: int
    ) -> Iterator[np.ndarray]:
        """Return the suffixes induced from the seed LMS suffixes, ascending as far as the seed order determines."""

        def filter_l_type(tuples: np.ndarray) -> np.ndarray:
            return tuples.compress(~self.rising[tuples >> _PREFIX_BITS])

        asc_sizes, desc_sizes = self._queue_sizes(seed_mask)
        seeds = map(
            filter_l_type,
            self._reversed(self._scan(lms_tuples, asc_sizes, False, limit)),
        )
        return self._reversed(self._scan(seeds, desc_sizes, True, limit))

    def _name_valleys(self) -> tuple[np.ndarray, int]:
        """Name each LMS substring by its rank, and return the reduced text and its alphabet size."""
        blocks = self.space.blocks(len(self.valleys) - 1)
        dtype = np.min_scalar_type(len(self.valleys))
        lms_lookup = self.space.zeros(self.length // 2 + 1, dtype)
        names = self.space.zeros(len(self.valleys), dtype)
        for block in blocks:
            lms_lookup[self.valleys[block] >> 1] = np.arange(block.start, block.stop)
        unsorted_lms = (self.valleys[block] << _PREFIX_BITS for block in blocks)
        alphabet_size = 0
        prev_pos = self.length
        prev_width = 0
        for tuples in self._induce(
            unsorted_lms, np.broadcast_to(True, len(self.valleys)), 0
        ):
            positions = self._valleys_among(tuples >> _PREFIX_BITS)
            if len(positions):
                lms_indices = lms_lookup[positions >> 1].astype(np.int64)
                widths = self.valleys[lms_indices + 1] - positions + 1
                same_width = widths == np.append(prev_width, widths[:-1])
                lcp = self._common_prefix(
                    np.append(prev_pos, positions[:-1]), positions, widths * same_width
                )
                names[lms_indices] = ranks = alphabet_size + np.cumsum(lcp < widths)
                alphabet_size = int(ranks[-1])
                prev_pos = positions[-1]
                prev_width = widths[-1]
        return names, alphabet_size

    def _sorted_valleys(
        self, seed_mask: np.ndarray, limit: int
    ) -> Iterator[np.ndarray]:
        """Yield the seed LMS suffixes in sorted order, converting reduced-text LCPs to this level's symbols."""
        prev_pos = self.length
        for lms_indices, reduced_lcp in sorted_suffixes(
            *self._name_valleys(), limit, self.space, seed_mask
        ):
            positions = self.valleys[lms_indices]
            predecessors = np.append(prev_pos, positions[:-1])
            prev_pos = positions[-1]
            min_lcp = np.minimum(
                self.valleys[lms_indices + reduced_lcp] - positions, limit
            )
            lcp = min_lcp + self._common_prefix(
                predecessors + min_lcp, positions + min_lcp, limit - min_lcp
            )
            yield positions << _PREFIX_BITS | lcp

    def sort(self, mask: np.ndarray, limit: int) -> Iterator[np.ndarray]:
        """Sort the suffixes selected by `mask`, along with any others induced from the same LMS suffixes."""
        seed_mask = self.space.zeros(len(self.valleys), bool)
        for block in self.space.blocks(self.length):
            seed_mask[self._inducing_valleys(block).compress(mask[block])] = True
        seed_mask[-1] = True
        return self._induce(self._sorted_valleys(seed_mask, limit), seed_mask, limit)


def _sort_by_first_symbol(
    text: np.ndarray, alphabet_size: int, workspace: SpillWorkspace
) -> TupleBlocks | None:
    """Sort suffixes by first symbol if every symbol occurs once (the recursion's base case); otherwise return None."""
    if alphabet_size != len(text) - 1:
        return None
    positions = workspace.zeros(len(text))
    for block in workspace.blocks(alphabet_size):
        positions[text[block]] = np.arange(block.start, block.stop) + 1
    if np.count_nonzero(positions) < alphabet_size:
        return None
    return (
        positions[1:][block] - 1 << _PREFIX_BITS
        for block in workspace.blocks(alphabet_size)
    )


def sorted_suffixes(
    text: np.ndarray,
    alphabet_size: int,
    limit: int,
    workspace: SpillWorkspace,
    mask: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array in blocks of (positions, LCPs with the previous suffix), with LCPs capped at `limit`.

    `text` holds symbols from 1 to `alphabet_size`, followed by a 0 sentinel that does not start a suffix. If `mask`
    is given, it holds one flag per position and only the flagged suffixes are yielded.
    """
    if not 0 < limit <= MAX_PREFIX:
        raise ValueError(f"The limit must lie between 1 and {MAX_PREFIX}.")
    mask = np.broadcast_to(True, len(text)) if mask is None else mask
    carry_lcp = 0
    for tuples in _sort_by_first_symbol(text, alphabet_size, workspace) or _Level(
        text, alphabet_size, workspace
    ).sort(mask, limit):
        positions = tuples >> _PREFIX_BITS
        lcp = np.concatenate(([carry_lcp], tuples & _PREFIX_MASK, [limit]))
        selected = np.flatnonzero(mask[positions])
        min_lcp = np.minimum.reduceat(lcp, np.append(0, selected + 2))
        carry_lcp = min_lcp[-1]
        if len(selected):
            yield positions[selected], min_lcp[:-1]
