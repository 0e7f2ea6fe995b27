"""Deduplication, upserts and surrogate key generation for merging incoming rows into stored tables.

Deduplication uses an aggregation rather than a window: partial aggregation reduces each key within a task before
the shuffle, so a key with millions of duplicates does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STRIPES_PER_PARTITION = 8


def _deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], agg_func: str
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    deduped_df = df.groupBy(*key_cols).agg(
        F.expr(
            f"{agg_func}(struct({', '.join([*order_cols, *other_cols])})) AS _winner"
        )
    )
    return deduped_df.selectExpr(
        *(name if name in key_cols else f"_winner.{name}" for name in df.columns)
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_cols`."""
    return _deduplicate_by_key(df, key_cols, order_cols, "min")


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_cols`."""
    return _deduplicate_by_key(df, key_cols, order_cols, "max")


def get_rows_to_insert(
    source_df: DataFrame,
    target_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Return the first source row for each key that is not already in the target.

    The anti join reuses the deduplication shuffle. Following SQL null semantics, a key containing a null never
    matches a target row.
    """
    return first_per_key(source_df, key_cols, order_cols).join(
        target_df, list(key_cols), "left_anti"
    )


def apply_upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the result of upserting `source_df` into `target_df`, overwriting `value_cols` even with nulls.

    `source_df` must have one row per key. The `action` column is inserted, updated, unchanged, or kept (no
    matching source row). The target's other columns are null in inserted rows.
    """
    old_df = target_df.withColumn("_old", F.struct(*value_cols))
    new_df = source_df.select(*key_cols, F.struct(*value_cols).alias("_new"))
    action = (
        F.when(F.col("_old").isNull(), "inserted")
        .when(F.col("_new").isNull(), "kept")
        .when(F.col("_old") == F.col("_new"), "unchanged")
        .otherwise("updated")
    )
    merged_values = F.coalesce("_new", "_old")
    return old_df.join(new_df, list(key_cols), "full").select(
        *(
            merged_values[name].alias(name) if name in value_cols else name
            for name in target_df.columns
        ),
        action.alias("action"),
    )


def generate_ids_on_write(max_existing_id: int) -> Column:
    """Generate unique, non-consecutive ids above `max_existing_id` for rows written without a further shuffle.

    Each task assigns ids from its own range. A retried task may assign them in a different order, but only one
    attempt's files are committed, so ids remain unique.
    """
    return F.monotonically_increasing_id() + (max_existing_id + 1)


def with_new_ids(
    df: DataFrame,
    id_col: str,
    max_existing_id: int,
    key_cols: Sequence[str],
    order_cols: Sequence[str] = (),
) -> DataFrame:
    """Assign unique ids above `max_existing_id` to rows that have no id.

    Only a few rows may share a key. They must differ in `order_cols`, and their ids increase in that order.

    Rows are hashed by key into n stripes, and stripe s assigns the offsets s, s + n, s + 2n and so on.
    This needs one balanced shuffle and no global sort, leaves few gaps, and is deterministic across
    task retries.
    """
    num_stripes = _STRIPES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    stripe = F.pmod(F.xxhash64(*key_cols), F.lit(num_stripes))
    if id_col not in df.columns:
        df = df.withColumn(id_col, F.lit(None).cast("bigint"))
    null_ids_first = Window.partitionBy(stripe).orderBy(
        F.col(id_col).isNotNull(), *key_cols, *order_cols
    )
    row_ix = F.row_number().over(null_ids_first).cast("bigint") - 1
    return df.withColumn(
        id_col,
        F.coalesce(id_col, row_ix * num_stripes + stripe + (max_existing_id + 1)),
    )
