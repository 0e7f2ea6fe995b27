"""Pack tokenized documents into fixed-length sequences with few splits and little padding.

Each document is split into full-length pieces and one remainder. The planner receives only the histogram of piece
lengths and solves it as a cutting-stock problem. Pieces are then ranked within each length, and each rank maps to a
slot in one of the patterns.
"""

import os
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priceflow.llm.arrays import concat_ranges
from priceflow.llm.cutting_stock import Pattern, plan_patterns
from priceflow.llm.texts import (
    as_bytes,
    split_batches_by_bytes,
    unflatten_bytes,
    get_shuffle_partitions,
)
from priceflow.llm.tokens import Encoder
from priceflow.sources.scratch import materialize

# The planner holds a matrix that is quadratic in the sequence length.
MAX_SEQUENCE_LENGTH = 8192
_BATCH_BYTES = 1 << 22
_ID_BYTES = 4
_SLICES_PER_PARTITION = 16
_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, ids binary"


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int,
    *,
    eos_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row, append `eos_id`, and split the result into pieces of at most `capacity` tokens.

    Returns `doc_id`, the piece's `start` and `length`, `doc_tokens`, the token `ids` as little-endian 32-bit integers,
    and their checksum `ids_crc32`. The tokenizer file is read on the driver and broadcast.

    A null or empty text produces only the EOS token. Every row is tokenized, including duplicates and rows with a null
    ID. Other columns are ignored.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            ids, offsets = tokenizer_bc.value["encoder"].encode(batch["body"])
            ids, token_counts = (
                np.insert(ids, offsets[1:], eos_id),
                np.diff(offsets) + 1,
            )
            piece_counts = -(-token_counts // capacity)
            rows = np.arange(len(batch)).repeat(piece_counts)
            starts = capacity * concat_ranges(0, piece_counts)
            lengths = np.minimum(token_counts[rows] - starts, capacity)
            bounds = np.append(0, lengths.cumsum())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts,
                    "length": lengths,
                    "ids_crc32": [
                        zlib.crc32(ids[start:stop])
                        for start, stop in zip(bounds, bounds[1:])
                    ],
                    "doc_tokens": token_counts[rows],
                    "ids": unflatten_bytes(ids, _ID_BYTES * bounds).cast(pa.binary()),
                }
            )

    texts = docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        as_bytes(text_column).alias("body"),
    )
    return texts.mapInArrow(tokenize, _PIECE_SCHEMA)


def _rank_within_length(
    pieces: DataFrame, histogram: Counter[int], capacity: int
) -> DataFrame:
    """Assign a zero-based `rank` to the pieces of each length, ordered by hash.

    Each length is split into hash-range slices in proportion to its frequency. There are at most a few slices per
    shuffle partition plus one per length, so the table of slice offsets is small enough to broadcast.
    """
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(pieces)
    slice_counts = (
        num_slices * histogram[length] // max(histogram.total(), 1) + 1
        for length in range(capacity + 1)
    )
    sliced = pieces.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("doc_id", "start", "ids_crc32"), 32)
    )
    slice_count_sql = f"array({', '.join(map(str, slice_counts))})[length]"
    sliced = sliced.withColumn(
        "slice", F.expr(f"shiftright(draw * {slice_count_sql}, 32)")
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    offsets = (
        sliced.groupBy("length", "slice")
        .count()
        .select("length", "slice", rank_offset.alias("before"))
    )
    slice_window = Window.partitionBy("length", "slice").orderBy(
        "draw", "doc_id", "start", "ids_crc32", "doc_tokens"
    )
    numbered = sliced.withColumn("number", F.row_number().over(slice_window))
    return numbered.join(F.broadcast(offsets), ["length", "slice"]).withColumn(
        "rank", F.expr("before + number - 1")
    )


def _allocate_slots(
    plan: Mapping[Pattern, int], leftovers: Counter[int], capacity: int
) -> pa.Table:
    """Map each length's rank ranges to a starting `position` in the concatenation of all sequences.

    Pieces are placed in contiguous groups of `each`, with a stride of one sequence between groups. The plan has only a
    few patterns per length, so the size of this table depends only on `capacity`.
    """
    slots, next_rank = [], Counter()

    def add_slots(length_counts: Counter[int], position: int, repeats: int) -> None:
        for length, count in sorted(length_counts.items(), reverse=True):
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * repeats,
                    count,
                    position,
                )
            )
            next_rank[length] += count * repeats
            position += count * length

    num_sequences = 0
    for pattern, repeats in sorted(plan.items(), reverse=True):
        add_slots(Counter(pattern), num_sequences * capacity, repeats)
        num_sequences += repeats
    add_slots(leftovers, num_sequences * capacity, 1)
    columns = ["length", "first_rank", "end_rank", "each", "position"]
    return pa.table(
        dict(zip(columns, np.array(slots, np.int64).reshape(-1, len(columns)).T))
    )


def _split_at_sequence_boundaries(pieces: DataFrame, capacity: int) -> DataFrame:
    """Convert `position` to `sequence_id` and `offset`, splitting any piece that crosses a sequence boundary in two."""
    parts = (
        pieces.withColumn(
            "head", F.expr(f"least(length, {capacity} - position % {capacity})")
        )
        .selectExpr(
            "*",
            "inline(array(struct(0L AS skip, head AS size), struct(head AS skip, length - head AS size)))",
        )
        .filter("size > 0")
    )
    ids_sql = f"substring(loose_ids, {_ID_BYTES} * skip + 1, {_ID_BYTES} * size)"
    return parts.selectExpr(
        "doc_id",
        "start + skip AS start",
        "size AS length",
        f"if(size = length, ids_crc32, crc32({ids_sql})) AS ids_crc32",
        "doc_tokens",
        f"(position + skip) div {capacity} AS sequence_id",
        f"(position + skip) % {capacity} AS offset",
        f"if(size = length, ids, {ids_sql}) AS ids",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, max_padding: float = 0.05
) -> DataFrame:
    """Assign each piece from `tokenize_pieces` a zero-based `sequence_id` and an `offset`, contiguous from 0.

    Some histograms have no efficient patterns, e.g. when most documents fill just over half a sequence. Patterns whose
    padding fraction exceeds `max_padding` are discarded; their pieces are concatenated instead, and each is split at
    most once more. With `max_padding=1`, remainders are never split.

    Ties between pieces are broken by content, so the result is independent of partitioning. Duplicate rows each get
    their own slot, and empty input produces empty output.
    """
    if not 0 < capacity <= MAX_SEQUENCE_LENGTH:
        raise ValueError(f"The capacity must lie between 1 and {MAX_SEQUENCE_LENGTH}.")
    pieces = materialize(pieces)
    histogram = Counter(dict(pieces.groupBy("length").count().collect()))
    plan, leftovers = {}, Counter()
    for pattern, repeats in plan_patterns(histogram, capacity).items():
        if capacity - sum(pattern) <= max_padding * capacity:
            plan[pattern] = repeats
        else:
            leftovers.update(
                {length: count * repeats for length, count in Counter(pattern).items()}
            )
    # Placement only needs the token IDs of pieces that may be split, so dropping `ids` avoids shuffling the rest.
    pieces = pieces.withColumn(
        "loose_ids",
        F.expr(f"if(length IN ({', '.join(map(str, [0, *leftovers]))}), ids, NULL)"),
    )
    slots = F.broadcast(
        pieces.sparkSession.createDataFrame(_allocate_slots(plan, leftovers, capacity))
    )
    assigned = (
        _rank_within_length(pieces, histogram, capacity)
        .join(slots, "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    position_sql = f"position + (rank - first_rank) div each * {capacity} + (rank - first_rank) % each * length"
    return _split_at_sequence_boundaries(
        assigned.withColumn("position", F.expr(position_sql)), capacity
    )


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate each sequence's `ids` and count its `tokens`. Pad to `capacity` unless the count is a power of 2."""
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded_ids = F.rpad(
        "ids", capacity * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.withColumn(
        "ids", F.when(F.bit_count("tokens") == 1, F.col("ids")).otherwise(padded_ids)
    )
