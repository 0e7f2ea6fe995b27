"""Remove long substrings that occur more than once in a corpus, using suffix arrays.

The corpus is partitioned by segment anchor, so identical substrings always land in the same shard. Each shard's
suffixes are sorted by external induced sorting, and adjacent suffixes with a long common prefix identify duplicates.

Three exact optimizations run before the sort. Segments whose anchor occurs nowhere else cannot contain duplicates and
are pruned. Identical segments are deduplicated and counted, and skip the sort if that resolves every segment of their
anchor. Skewed anchors with many distinct segments, such as at the edge of boilerplate, are split using longer anchors.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceflow.llm.arrays import run_starts
from priceflow.llm.induced_sort import MAX_PREFIX, sorted_suffixes
from priceflow.llm.segments import split_into_segments
from priceflow.llm.spill import AppendOnlyArray, SpillWorkspace
from priceflow.llm.texts import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    split_batches_by_bytes,
    flatten_bytes,
    to_keyed_texts,
    get_shuffle_partitions,
)
from priceflow.operators.joins import join_lookup
from priceflow.sources import files
from priceflow.sources.scratch import (
    materialize,
    materialize_with_metrics,
    get_scratch_dir,
    temporary,
)

_TEXT_KEY = [*DOC_KEY, "origin"]
_BATCH_BYTES = 1 << 18
# Within a shard, 0 is the end-of-text sentinel and byte values are shifted up by one.
_ALPHABET_SIZE = 256


def _spill_segments(
    shard: Iterable[pa.RecordBatch], window: int, workspace: SpillWorkspace
) -> dict[str, np.ndarray]:
    """Spill segments to disk: their `text`, a mask of window `starts`, and their keys, origins and offsets (`place`)."""
    dtypes = {"text": np.uint16, "starts": bool, "place": np.int64, "doc_id": np.int64}
    writers = {
        name: AppendOnlyArray(workspace, dtypes.get(name, np.int32))
        for name in {*dtypes, *_TEXT_KEY}
    }
    size = 0
    for batch in shard:
        data, offsets = flatten_bytes(batch["body"])
        writers["text"].write(data.astype(np.uint16) + 1)
        writers["starts"].write(
            offsets[1:].repeat(np.diff(offsets)) - np.arange(len(data)) >= window
        )
        writers["place"].write(size + offsets[:-1])
        for name in _TEXT_KEY:
            writers[name].write(batch[name])
        size += len(data)
    writers["text"].write([0])
    return {name: writer.finish() for name, writer in writers.items()}


def find_shard_duplicate_spans(
    shard: Iterable[pa.RecordBatch], window: int, workspace: SpillWorkspace
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of a shard's segments covered by windows that occur more than once in the shard."""
    arrays = _spill_segments(shard, window, workspace)
    is_duplicate = workspace.zeros(len(arrays["text"]), bool)
    prev_position = 0
    for positions, lcp in sorted_suffixes(
        arrays["text"], _ALPHABET_SIZE, window, workspace, arrays["starts"]
    ):
        is_match = lcp == window
        is_duplicate[positions[is_match]] = is_duplicate[
            np.append(prev_position, positions[:-1])[is_match]
        ] = True
        prev_position = positions[-1]

    for block in workspace.blocks(len(is_duplicate)):
        offsets = np.flatnonzero(is_duplicate[block]) + block.start
        rows = arrays["place"].searchsorted(offsets, "right") - 1
        run_indices = run_starts(offsets - np.arange(len(offsets)) + rows)
        rows = rows[run_indices]
        starts = offsets[run_indices] - arrays["place"][rows] + arrays["origin"][rows]
        stops = starts + np.diff(run_indices, append=len(offsets)) + window - 1
        spans = {"start": starts.astype(np.int32), "stop": stops.astype(np.int32)}
        yield pa.record_batch({name: arrays[name][rows] for name in DOC_KEY} | spans)


def _assign_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Assign shard ids to segments sorted by anchor, splitting at an anchor boundary after about `shard_bytes`."""
    shard_id, size = 0, 0
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        size += len(flatten_bytes(batch["body"])[0])
        last_anchor_start = run_starts(batch["anchor"].to_numpy())[-1]
        if size >= shard_bytes and last_anchor_start:
            yield shard_id, batch[:last_anchor_start]
            shard_id = shard_id + 1
            size = 0
            batch = batch[last_anchor_start:]
        yield shard_id, batch


def _find_duplicate_spans(
    segments: DataFrame, window: int, shard_bytes: int, workspace: SpillWorkspace
) -> DataFrame:
    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in groupby(_assign_shards(batches, shard_bytes), itemgetter(0)):
            yield from find_shard_duplicate_spans(
                map(itemgetter(1), shard), window, workspace
            )

    partitioned = segments.repartition(
        get_shuffle_partitions(segments), "anchor"
    ).sortWithinPartitions("anchor")
    return partitioned.select(*_TEXT_KEY, "anchor", "body").mapInArrow(
        search_partition, f"{DOC_KEY_SCHEMA}, start int, stop int"
    )


def _candidates(texts: DataFrame, window: int, spread: int) -> DataFrame:
    """Return segments that share an anchor with another segment or may contain duplicate windows themselves."""
    with temporary(split_into_segments(texts, window, spread)) as segments:
        anchor_counts = segments.groupBy("anchor").agg(
            F.sum(F.col("periodic").cast("int") + 1).alias("uses")
        )
        return materialize(
            segments.join(
                materialize(anchor_counts.filter("uses > 1").select("anchor")),
                "anchor",
                "left_semi",
            )
        )


def _deduplicate_segments(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of exact duplicate segments, and the distinct segments whose anchor still needs sorting."""
    first_occurrence = F.min(F.struct(*_TEXT_KEY, "start", "length")).alias("place")
    distinct_segments = materialize(
        candidates.groupBy("anchor", "digest").agg(
            F.count("*").alias("copies"), first_occurrence
        )
    )
    duplicates = candidates.join(
        distinct_segments.filter("copies > 1"), ["anchor", "digest"], "left_semi"
    )
    anchor_stats = distinct_segments.groupBy("anchor").agg(
        F.count("*").alias("kinds"), F.min("copies").alias("fewest")
    )
    unresolved = join_lookup(
        distinct_segments, anchor_stats.filter("fewest = 1"), ["anchor"], "inner"
    )
    spans = duplicates.selectExpr(
        *DOC_KEY, "origin + start AS start", "origin + start + length AS stop"
    )
    return spans, unresolved.select("place.*", "anchor", "kinds")


def _with_segment_bodies(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each segment's bytes from its source text. Each text is read once, regardless of its segment count."""
    segments_by_text = segments.groupBy(_TEXT_KEY).agg(
        F.collect_list(F.struct("start", "length", "anchor", "kinds")).alias("parts")
    )
    exploded = (
        texts.select(*_TEXT_KEY, "body")
        .join(segments_by_text, _TEXT_KEY)
        .select(*_TEXT_KEY, "body", F.inline("parts"))
    )
    return exploded.selectExpr(
        *DOC_KEY,
        "origin + start AS origin",
        "anchor",
        "kinds",
        "substring(body, start + 1, length) AS body",
    ).dropDuplicates(_TEXT_KEY)


def _get_mounted_scratch_dir(spark: SparkSession) -> str | None:
    uri = urlparse(files.qualify_path(spark, get_scratch_dir(spark)))
    return unquote(uri.path) if uri.scheme == "file" else None


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, 16 * _BATCH_BYTES):
        removed_spans, cleaned_bodies = [], []
        for body, spans in zip(batch["body"].to_pylist(), batch["spans"].to_pylist()):
            merged_spans: list[dict] = []
            for span in spans or ():
                if merged_spans and span["start"] <= merged_spans[-1]["stop"]:
                    merged_spans[-1]["stop"] = max(
                        merged_spans[-1]["stop"], span["stop"]
                    )
                else:
                    merged_spans.append(span)
            boundaries = [
                0,
                *(
                    merged[field]
                    for merged in merged_spans
                    for field in ("start", "stop")
                ),
                len(body),
            ]
            removed_spans.append(merged_spans)
            cleaned_bodies.append(
                b"".join(
                    body[start:stop]
                    for start, stop in zip(boundaries[::2], boundaries[1::2])
                )
            )
        results = {
            "removed": pa.array(removed_spans, batch["spans"].type),
            "kept": pa.array(cleaned_bodies, pa.binary()),
        }
        yield pa.record_batch(
            {name: batch[name] for name in (*DOC_KEY, "n_bytes")} | results
        )


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 1 << 20,
    crowd: int = 256,
    spill_folder: str | None = None,
    block_items: int = SpillWorkspace.block,
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that occurs more than once in the corpus.

    For each row, returns `doc_id`, `variant`, `n_bytes`, the merged `removed` spans (`start`, `stop`) and the `kept`
    bytes. `kept` is binary because a span may end inside a character. All occurrences are removed, including overlapping
    ones and those within one document. Matches are computed on the original input and never cross document boundaries.

    Anchors with more than `crowd` distinct segments are split. The sort keeps `block_items` items per array in memory
    and spills the rest to anonymous files in `spill_folder`, which must exist and defaults to the shared checkpoint
    directory. If that default is not on a mounted filesystem, shards are sorted in memory, using about
    30 * `shard_bytes` bytes. None of these settings affects the result.

    Null texts are treated as empty, and texts shorter than `min_bytes` are unchanged. Repeated rows count as duplicates
    of each other and are all returned. Rows with a null id are excluded, other columns are ignored, and empty input
    produces an empty result.
    """
    if not 0 < min_bytes <= MAX_PREFIX:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_PREFIX}.")
    workspace = SpillWorkspace(
        spill_folder or _get_mounted_scratch_dir(docs.sparkSession), block_items
    )
    documents = to_keyed_texts(docs, id_column, text_column)

    texts = documents.withColumn("origin", F.lit(0))
    spread = 1 << max(2 * min_bytes // 3, 1).bit_length() - 1
    spans, to_sort = [], []
    while True:
        duplicate_spans, unresolved = _deduplicate_segments(
            _candidates(texts, min_bytes, spread)
        )
        is_skewed = f"kinds > {crowd} AND {spread} > 1"
        segments, metrics = materialize_with_metrics(
            _with_segment_bodies(unresolved, texts),
            {"crowded": f"count_if({is_skewed})"},
        )
        spans.append(duplicate_spans)
        to_sort.append(segments.filter(f"NOT ({is_skewed})"))
        if not metrics["crowded"]:
            break
        texts = segments.filter(is_skewed)
        spread = max(spread // 16, 1)
    spans.append(
        materialize(
            _find_duplicate_spans(
                reduce(DataFrame.union, to_sort), min_bytes, shard_bytes, workspace
            )
        )
    )

    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans")
    docs_with_spans = documents.join(
        reduce(DataFrame.union, spans).groupBy(DOC_KEY).agg(sorted_spans),
        DOC_KEY,
        "left",
    )
    schema = f"{DOC_KEY_SCHEMA}, n_bytes bigint, removed array<struct<start: int, stop: int>>, kept binary"
    return docs_with_spans.withColumn(
        "n_bytes", F.length("body").cast("bigint")
    ).mapInArrow(_remove_spans, schema)
