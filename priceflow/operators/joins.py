"""Join helpers for skewed keys.

The library uses no broadcast hints: Spark broadcasts a side when its measured size is under the session's
threshold, and shuffles it otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table aggregated by the join key.

    Adaptive query execution splits a skewed partition across tasks only if both sides of the join come directly
    from a shuffle. An aggregated lookup is already partitioned by its key, so a plain join would reuse that
    partitioning and leave the hot key in one task. Adding a hash of the key to the join keys forces the required
    shuffle of the lookup, and gives both sides a cheap leading sort key.
    """
    key_hash = F.xxhash64(*on).alias("_key_hash")
    joined = (
        df.select("*", key_hash)
        .join(lookup.select("*", key_hash), ["_key_hash", *on], how)
        .drop("_key_hash")
    )
    return joined.select(*df.columns, *joined.columns[len(df.columns) :])


def refers_to(foreign_key: str, parent_id: str, row_id: str) -> Column:
    """Build the outer join condition `foreign_key = parent_id`, avoiding skew from null foreign keys.

    Rows with a null foreign key are shuffled by their own id instead. The second join key prevents false matches.
    """
    ids_match = F.coalesce(foreign_key, row_id) == F.col(parent_id)
    return ids_match & (F.isnull(foreign_key) == F.isnull(parent_id))
