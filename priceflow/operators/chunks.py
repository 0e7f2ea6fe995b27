"""Chunked processing for slow or expensive workloads, so that an interruption loses at most one chunk."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.sources.scratch import materialize

MAX_CHUNKS = 16


def split_into_chunks(
    df: DataFrame, key: str, chunk_rows: int, max_chunks: int = MAX_CHUNKS
) -> Iterator[DataFrame]:
    """Snapshot the input and hash-partition it by `key` into chunks of about `chunk_rows`, or `max_chunks` larger ones.

    Regardless of its size, each chunk costs the caller a few Spark jobs and a lookup of stored results, so the chunk
    count must stay bounded as the input grows. Each chunk reads only its own files.
    """
    partition_id = F.pmod(F.xxhash64(F.lit("chunk"), key), F.lit(max_chunks))
    partitioned = materialize(
        df.withColumn("chunk_part", partition_id), partition_by="chunk_part"
    )
    num_chunks = min(math.ceil(partitioned.count() / chunk_rows), max_chunks)
    for chunk_index in range(num_chunks):
        yield partitioned.filter(F.col("chunk_part") % num_chunks == chunk_index).drop(
            "chunk_part"
        )
