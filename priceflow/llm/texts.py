"""Shared helpers for the corpus operators: document keys and iteration over Arrow batches of long texts."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Documents are keyed by id and a hash of the text. The hash only disambiguates rows that share an id.
DOC_KEY = ["doc_id", "variant"]
DOC_KEY_SCHEMA = "doc_id bigint, variant int"


def as_bytes(text: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")
    )


def key_columns(id_column: str, text_column: str) -> list[Column]:
    return [
        F.col(id_column).cast("bigint").alias("doc_id"),
        F.hash(as_bytes(text_column)).alias("variant"),
    ]


def to_keyed_texts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the `DOC_KEY` columns and UTF-8 `body` of each row with a non-null id."""
    docs_with_id = docs.filter(F.col(id_column).isNotNull())
    return docs_with_id.select(
        *key_columns(id_column, text_column), as_bytes(text_column).alias("body")
    )


def filter_documents_by_keys(
    docs: DataFrame,
    keys: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one full row of `docs` for each `DOC_KEY` in `keys`, plus all rows with a null id."""
    keyed_docs = docs.select(
        *key_columns(id_column, text_column), F.struct("*").alias("row")
    )
    matched_docs = (
        keyed_docs.dropna(subset=["doc_id"])
        .join(keys.select(DOC_KEY), DOC_KEY, "left_semi")
        .dropDuplicates(DOC_KEY)
    )
    return matched_docs.select("row.*").union(docs.filter(F.isnull(id_column)))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def iter_byte_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = 4096
) -> Iterator[slice]:
    """Yield consecutive slices limited to `max_bytes` and `max_rows`. An oversized text gets its own slice."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(ends):
        byte_limit_stop = int(
            ends.searchsorted((ends[start - 1] if start else 0) + max_bytes, "right")
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of `body`, for operations that need many times their input size in memory."""
    for batch in batches:
        for row_slice in iter_byte_slices(batch["body"], max_bytes):
            yield batch[row_slice]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes, and each text's start offset plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
