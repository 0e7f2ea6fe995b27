"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.sources.scratch import materialize

SKETCH_ACCURACY = 10_000


def _with_median_bounds(
    df: DataFrame, group_keys: Sequence[str], column: str, accuracy: int
) -> DataFrame:
    """Add a `bracket` column for large groups: two of the group's values that are guaranteed to bound its median."""
    large_groups = materialize(
        df.groupBy(*group_keys).count().filter(F.col("count") > accuracy)
    )
    margin = 2 / accuracy
    bounds = (
        df.join(large_groups, list(group_keys), "left_semi")
        .groupBy(*group_keys)
        .agg(
            F.percentile_approx(column, [0.5 - margin, 0.5 + margin], accuracy).alias(
                "bracket"
            )
        )
    )
    return df.join(materialize(bounds), list(group_keys), "left")


def compute_range_and_median(
    df: DataFrame,
    group_keys: Sequence[str],
    column: str,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return each group's `size` and the minimum (`low`), exact `median` and maximum (`high`) of a non-null double column.

    Spark's built-in median collects all of a group's values in one task. Here only small groups are collected in full.
    For large groups, a quantile sketch first bounds the median. Values outside the bounds are only
    counted, and at most a fraction `6 / accuracy` of the group's values lie within them.
    The input is scanned several times, so pass a materialized table rather than an expensive query.
    """
    value = F.col(column)
    lower_bound = F.col("bracket")[0]
    upper_bound = F.col("bracket")[1]
    should_collect = F.col("bracket").isNull() | (
        (value > lower_bound) & (value < upper_bound)
    )
    summary = (
        _with_median_bounds(df, group_keys, column, accuracy)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("size"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.min(lower_bound).alias("floor"),
            F.min(upper_bound).alias("ceiling"),
            F.count_if(value <= lower_bound).alias("up_to_floor"),
            F.sort_array(F.collect_list(F.when(should_collect, value))).alias("middle"),
        )
    )

    def get_value_at_rank(rank: Column) -> Column:
        offset = (rank - F.col("up_to_floor") - 1).cast("bigint")
        return (
            F.when(offset < 0, F.col("floor"))
            .when(offset >= F.size("middle"), F.col("ceiling"))
            .otherwise(F.col("middle")[offset.cast("int")])
        )

    lower_rank = F.floor((F.col("size") + 1) / 2)
    upper_rank = F.floor(F.col("size") / 2) + 1
    return summary.select(
        *group_keys,
        "size",
        "low",
        ((get_value_at_rank(lower_rank) + get_value_at_rank(upper_rank)) / 2).alias(
            "median"
        ),
        "high",
    )
