"""Convert units using the unit table's hierarchy, where each unit is defined relative to a base unit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.functions.numbers import is_positive_finite
from priceflow.sources.scratch import materialize_with_metrics

# Each iteration multiplies the maximum path length by this factor.
_PATH_GROWTH_FACTOR = 8


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with repeated self-joins, appending the path that starts at its last unit."""
    next_paths = paths.selectExpr(
        "unit_id", "struct(status, reached, hops, per_root)"
    ).toDF("reached", "onward")
    for _ in range(_PATH_GROWTH_FACTOR - 1):
        paths = paths.join(next_paths, "reached", "left").selectExpr(
            "unit_id",
            "coalesce(status, if(onward IS NULL, 'broken', onward.status)) AS status",
            "if(status IS NULL, onward.reached, reached) AS reached",
            "if(status IS NULL, hops + coalesce(onward.hops, 0), hops) AS hops",
            "if(status IS NULL, per_root * onward.per_root, per_root) AS per_root",
        )
    return paths


def unit_closure(units: DataFrame) -> DataFrame:
    """Resolve each unit's `root_unit_id`, the `hops` to that root, and `per_root` (units per root unit).

    `status` is ok, broken (the path has a missing unit or an invalid factor) or cycle; the three values are
    null unless it is ok. A terminating path contains terminating subpaths of every shorter length, so once
    no resolved path reaches the current length limit, all unresolved paths must lead into cycles.
    """
    is_root = F.isnull("base_unit_id")
    has_valid_factor = F.coalesce(
        is_positive_finite(F.col("conversion_factor")), F.lit(False)
    )
    paths = units.select(
        "unit_id",
        F.when(is_root, "ok").when(~has_valid_factor, "broken").alias("status"),
        F.coalesce("base_unit_id", "unit_id").alias("reached"),
        F.when(is_root, 0).otherwise(1).alias("hops"),
        F.when(is_root, 1.0).otherwise(F.col("conversion_factor")).alias("per_root"),
    )
    length_limit, max_hops = 1, 0
    while max_hops + 1 >= length_limit:
        paths, metrics = materialize_with_metrics(
            _extend_paths(paths), {"hops": "max(if(status IS NULL, 0, hops))"}
        )
        length_limit = length_limit * _PATH_GROWTH_FACTOR
        max_hops = metrics["hops"] or 0
    return paths.selectExpr(
        "unit_id",
        "coalesce(status, 'cycle') AS status",
        "if(status = 'ok', reached, NULL) AS root_unit_id",
        "if(status = 'ok', hops, NULL) AS hops",
        "if(status = 'ok', per_root, NULL) AS per_root",
    )


def get_convertible_units(closure: DataFrame, prefix: str) -> DataFrame:
    """Return the convertible units as `<prefix>_unit_id`, `<prefix>_root` and `<prefix>_per_root`."""
    return (
        closure.filter(F.col("status") == "ok")
        .select("unit_id", "root_unit_id", "per_root")
        .toDF(f"{prefix}_unit_id", f"{prefix}_root", f"{prefix}_per_root")
    )


def convert_to_expected_units(
    raw_prices: DataFrame, configs: DataFrame, units: DataFrame
) -> DataFrame:
    """Convert each raw price to a unit price in its config's expected unit, keeping the source currency."""
    closure = unit_closure(units)
    config_units = configs.select(
        "product_config_id", "input_unit_id", "expected_unit_id", "input_quantity"
    )
    status = (
        F.when(F.col("input_quantity") <= 0, "bad_quantity")
        .when(F.col("input_unit_id") == F.col("expected_unit_id"), "same_unit")
        .when(F.col("input_root") == F.col("expected_root"), "converted")
        .otherwise("no_conversion")
    )
    per_input_unit = F.try_divide(
        F.col("price_value").cast("double"), F.col("input_quantity").cast("double")
    )
    unit_price = F.when(F.col("status") == "same_unit", per_input_unit).when(
        F.col("status") == "converted",
        per_input_unit * F.col("input_per_root") / F.col("expected_per_root"),
    )
    return (
        raw_prices.join(config_units, "product_config_id")
        .join(get_convertible_units(closure, "input"), "input_unit_id", "left")
        .join(get_convertible_units(closure, "expected"), "expected_unit_id", "left")
        .withColumn("status", status)
        .select(
            "raw_data_id", "expected_unit_id", "status", unit_price.alias("unit_price")
        )
    )
