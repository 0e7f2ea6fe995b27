"""Skew-resistant row_number, lag and lead for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priceflow.sources.scratch import materialize


def _with_window_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    carry: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumns(
        {
            "position": F.row_number().over(window).cast("bigint"),
            "previous": F.lag(F.struct(*carry)).over(window),
            "next": F.lead(F.struct(*carry)).over(window),
        }
    )


def with_adjacent_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    carry: Sequence[str],
) -> DataFrame:
    """Add each row's 1-based `position` in its group, and the `carry` columns of the `previous` and `next` rows.

    `group_cols` must not be null, and `order_cols` must uniquely identify each row within a group.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned and numbered per
    partition. Offsets and boundary values come from a summary of each partition's row count, first row and last row.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_cols = [*group_cols, "_slice"]
    carry_struct = F.struct(*carry)
    sort_key = F.struct(*order_cols)
    summary_window = Window.partitionBy(*group_cols).orderBy("_slice")
    boundaries = (
        partitioned_df.groupBy(*partition_cols)
        .agg(
            F.count("*").alias("_rows"),
            F.min_by(carry_struct, sort_key).alias("_first"),
            F.max_by(carry_struct, sort_key).alias("_last"),
        )
        .select(
            *partition_cols,
            (F.sum("_rows").over(summary_window) - F.col("_rows")).alias(
                "_rows_before"
            ),
            F.lag("_last").over(summary_window).alias("_before"),
            F.lead("_first").over(summary_window).alias("_after"),
        )
    )
    return (
        _with_window_columns(partitioned_df, partition_cols, order_cols, carry)
        .join(boundaries, partition_cols)
        .select(
            *df.columns,
            (F.col("position") + F.col("_rows_before")).alias("position"),
            F.coalesce("previous", "_before").alias("previous"),
            F.coalesce("next", "_after").alias("next"),
        )
    )
