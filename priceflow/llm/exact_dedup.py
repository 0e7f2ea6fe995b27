"""Exact deduplication using composable polynomial fingerprints and chunk-by-chunk verification.

A text's fingerprint is the sum of `byte * base ** position`, modulo a prime. Chunks can therefore be hashed
independently and shifted by their byte offset, and Spark sums the terms. Texts with equal fingerprints are then
compared with their group's leader chunk by chunk, so a hash collision adds runtime but never drops a document.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.llm.texts import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    split_batches_by_bytes,
    flatten_bytes,
    filter_documents_by_keys,
    to_keyed_texts,
    get_shuffle_partitions,
)
from priceflow.operators.joins import join_lookup
from priceflow.sources.scratch import materialize

_BATCH_BYTES = 1 << 22
_LIMB_BITS = 31
# Up to this chunk size, the dot product of bytes and 31-bit limbs cannot overflow 64 bits.
MAX_CHUNK_BYTES = 1 << 24
_MEMBERS_PER_SALT = 64


@dataclass(frozen=True)
class Polynomial:
    """Polynomial hash parameters: a base and a prime modulus below 2 ** 62."""

    base: int = 0x1B87_3593_CC9E_2D51
    modulus: int = (1 << 61) - 1

    def powers(self, count: int) -> np.ndarray:
        """Return the first `count` modular powers of the base, as one row of low limbs and one of high limbs."""
        power_iter = accumulate(
            repeat(self.base),
            lambda power, base: power * base % self.modulus,
            initial=1,
        )
        return np.stack(
            np.divmod(np.fromiter(power_iter, np.int64, count), 1 << _LIMB_BITS)[::-1]
        )

    def term(self, chunk: np.ndarray, offset: int, powers: np.ndarray) -> int:
        """Return the contribution of the chunk starting at `offset` to its text's fingerprint."""
        low, high = (powers[:, : len(chunk)] @ chunk).tolist()
        return (
            (low + (high << _LIMB_BITS))
            * pow(self.base, offset, self.modulus)
            % self.modulus
        )


def _lower_ascii(bodies: pa.Array) -> pa.Array:
    return pc.ascii_lower(bodies.cast(pa.binary()).view(pa.string())).view(pa.binary())


def lower_ascii(body: Column | str) -> Column:
    """Lowercase the ASCII letters in a binary column, leaving all other bytes unchanged."""
    return F.arrow_udf(_lower_ascii, "binary")(body)


def _split_into_chunks(documents: DataFrame, chunk_bytes: int) -> DataFrame:
    offsets = (
        f"explode(sequence(0, greatest(length(body) - 1, 0), {chunk_bytes})) AS offset"
    )
    return documents.selectExpr(*DOC_KEY, "body", offsets).selectExpr(
        *DOC_KEY,
        "length(body) AS n_bytes",
        "offset",
        f"substring(body, offset + 1, {chunk_bytes}) AS body",
    )


def compute_fingerprints(
    documents: DataFrame, fold_case: bool, chunk_bytes: int, polynomial: Polynomial
) -> DataFrame:
    """Compute `n_bytes` and `fingerprint` for each document from `to_keyed_texts`. Neither depends on chunk size."""
    if not 0 < chunk_bytes <= MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must lie between 1 and {MAX_CHUNK_BYTES}.")

    def hash_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = polynomial.powers(chunk_bytes)
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            data, bounds = flatten_bytes(
                _lower_ascii(batch["body"]) if fold_case else batch["body"]
            )
            terms = map(
                polynomial.term,
                np.split(data, bounds[1:-1]),
                batch["offset"].to_pylist(),
                repeat(powers),
            )
            yield batch.drop_columns("body").append_column(
                "term", pa.array(terms, pa.int64())
            )

    is_long = F.length("body") > chunk_bytes
    long_doc_chunks = _split_into_chunks(
        documents.filter(is_long), chunk_bytes
    ).repartition("doc_id", "offset")
    chunks = _split_into_chunks(documents.filter(~is_long), chunk_bytes).union(
        long_doc_chunks
    )
    terms = chunks.mapInArrow(
        hash_chunks, f"{DOC_KEY_SCHEMA}, n_bytes int, offset int, term bigint"
    ).distinct()
    fingerprint = F.sum(F.col("term").cast("decimal(20, 0)")) % polynomial.modulus
    return terms.groupBy(*DOC_KEY, "n_bytes").agg(
        fingerprint.cast("bigint").alias("fingerprint")
    )


def _find_hash_collisions(
    candidates: DataFrame, chunks: DataFrame, fold_case: bool
) -> DataFrame:
    """Return the keys of documents that differ from their group's leader in any chunk.

    The join is salted to avoid skew in large groups, with the leader's chunks replicated for each salt (`lane`).
    """
    n_salts = F.least(
        F.ceil(F.col("members") / _MEMBERS_PER_SALT),
        F.lit(get_shuffle_partitions(candidates)),
    ).alias("lanes")
    body = lower_ascii("body") if fold_case else F.col("body")
    joined = chunks.join(
        candidates.filter("members > 1").select(*DOC_KEY, "leader", n_salts), DOC_KEY
    )
    candidate_chunks = materialize(
        joined.select(*DOC_KEY, "leader", "lanes", "offset", body.alias("body"))
    )
    is_leader = F.struct(*DOC_KEY) == F.col("leader")
    explode_salts = "explode(sequence(0, lanes - 1)) AS lane"
    expected = candidate_chunks.filter(is_leader).selectExpr(
        "leader", "offset", explode_salts, "body AS expected"
    )
    actual = candidate_chunks.filter(~is_leader).withColumn(
        "lane", F.pmod(F.xxhash64("doc_id"), "lanes")
    )
    return (
        actual.join(expected, ["leader", "offset", "lane"])
        .filter("body != expected")
        .select(DOC_KEY)
        .distinct()
    )


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    fold_case: bool = True,
    chunk_bytes: int = 1 << 16,
    polynomial: Polynomial = Polynomial(),
) -> DataFrame:
    """Group documents with identical text and mark the one with the largest id in each group as kept.

    Returns one row per document with `doc_id`, `variant`, `fingerprint`, its group's `keep_id` and `group_size`, and
    a `kept` flag. With `fold_case`, the comparison ignores ASCII case. Texts longer than `chunk_bytes` are split into
    chunks that are hashed and compared in parallel.

    Null text is treated as empty. Rows with the same id and text count as one document and produce one output row.
    Rows with a null id are excluded, other columns are ignored, and empty input returns no rows.
    """
    documents = to_keyed_texts(docs, id_column, text_column)
    group_keys = ["n_bytes", "fingerprint"]
    pending = materialize(
        compute_fingerprints(documents, fold_case, chunk_bytes, polynomial)
    )
    verified = []
    while True:
        leaders = pending.groupBy(group_keys).agg(
            F.max(F.struct(*DOC_KEY)).alias("leader"), F.count("*").alias("members")
        )
        candidates = materialize(join_lookup(pending, leaders, group_keys, "inner"))
        collisions = materialize(
            _find_hash_collisions(
                candidates, _split_into_chunks(documents, chunk_bytes), fold_case
            )
        )
        if collisions.isEmpty():
            break
        verified.append(candidates.join(collisions, DOC_KEY, "left_anti"))
        pending = candidates.join(collisions, DOC_KEY, "left_semi").select(
            *DOC_KEY, *group_keys
        )

    members = reduce(DataFrame.unionByName, verified, candidates)
    group_sizes = members.groupBy("leader").agg(F.count("*").alias("group_size"))
    is_leader = F.struct(*DOC_KEY) == F.col("leader")
    return join_lookup(members, group_sizes, ["leader"], "inner").select(
        *DOC_KEY,
        "fingerprint",
        F.col("leader.doc_id").alias("keep_id"),
        "group_size",
        is_leader.alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Return one full row per document kept by `find_exact_duplicates`, plus all rows with a null id."""
    groups = find_exact_duplicates(
        docs, id_column=id_column, text_column=text_column, **options
    )
    return filter_documents_by_keys(docs, groups.filter("kept"), id_column, text_column)
