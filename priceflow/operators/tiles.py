"""Cogrouping two DataFrames by key in tiles of bounded size."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from priceflow.sources.scratch import materialize


def cogroup_in_tiles(
    left: DataFrame,
    right: DataFrame,
    key_col: str,
    left_tile_rows: int,
    right_tile_rows: int,
) -> PandasCogroupedOps:
    """Cogroup by key so that each matching pair of left and right rows appears in exactly one tile.

    Skewed keys are salted into strips by a hash of `id`, limiting each tile to roughly `left_tile_rows` by
    `right_tile_rows` rows. Both inputs are read twice, so pass materialized DataFrames.
    """

    def count_strips(df: DataFrame, rows_per_strip: int, side: str) -> DataFrame:
        return df.groupBy(key_col).agg(
            F.ceil(F.count("*") / rows_per_strip).alias(f"{side}_strips")
        )

    strip_counts = materialize(
        count_strips(left, left_tile_rows, "left").join(
            count_strips(right, right_tile_rows, "right"), key_col
        )
    )
    # Tiles are compute-heavy for their size, so distribute each key's tiles round-robin and avoid coalescing.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.expr(f"int(pmod(hash({key_col}) + tile, {num_partitions}))")

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        tiled_df = (
            df.join(strip_counts, key_col)
            .withColumn(f"{side}_strip", F.expr(f"pmod(xxhash64(id), {side}_strips)"))
            .withColumn(
                f"{other_side}_strip",
                F.expr(f"explode(sequence(0, {other_side}_strips - 1))"),
            )
            .selectExpr(*df.columns, "left_strip * right_strips + right_strip AS tile")
            .withColumn("task", partition_id)
        )
        # Both sides may share lineage, so re-alias the columns to avoid ambiguous references in the cogroup.
        return (
            tiled_df.toDF(*tiled_df.columns)
            .repartitionById(num_partitions, "task")
            .groupBy("task", key_col, "tile")
        )

    return group_by_tile(left, "left", "right").cogroup(
        group_by_tile(right, "right", "left")
    )
