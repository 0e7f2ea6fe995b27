"""Convert prices to SI units using a static rate list, as in the daily standardize job."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.operators.columns import require_columns


class UnitRate(NamedTuple):
    """A conversion rate: `factor` units equal one `si_unit`. If `si_unit` is None, the unit maps to itself."""

    code: str
    category: str
    si_unit: str | None
    factor: float


# The agreed conversion rates. Stored prices depend on these values, so the questionable ones (yr, MMBtu, oz t, gal)
# are left unchanged; `unit_factor_audit` reports where they differ from the unit table's conversion factors.
UNIT_RATES = (
    UnitRate("m2", "area", "m2", 1),
    UnitRate("acre", "area", "m2", 0.0002471053815),
    UnitRate("mo", "days", "mo", 1),
    UnitRate("yr", "days", "mo", 12),
    UnitRate("kWh", "energy", "kWh", 1),
    UnitRate("MWh", "energy", "kWh", 0.001),
    UnitRate("MMBtu", "energy", "kWh", 3412.14),
    UnitRate("kg", "mass", "kg", 1),
    UnitRate("tonne", "mass", "kg", 0.001),
    UnitRate("g", "mass", "kg", 1000),
    UnitRate("oz t", "mass", "kg", 0.0311035),
    UnitRate("ton (US)", "mass", "kg", 0.0011023113109244),
    UnitRate("lb", "mass", "kg", 2.20462),
    UnitRate("candy", "mass", "kg", 0.003937007),
    UnitRate("L", "volume", "L", 1),
    UnitRate("m3", "volume", "L", 0.001),
    UnitRate("% vol/hl", "volume", "L", 0.01),
    UnitRate("kL", "volume", "L", 0.001),
    UnitRate("gal", "volume", "L", 3.78541),
    UnitRate("bbl", "volume", "L", 0.0062898108),
    UnitRate("dozen", "unit", None, 1),
    UnitRate("gj", "unit", None, 1),
    UnitRate("1000 cans", "unit", None, 1),
    UnitRate("%", "unit", None, 1),
    UnitRate("1000 board feet", "unit", None, 1),
)


def lookup_unit_rate(
    unit_code: Column, rates: Sequence[UnitRate] = UNIT_RATES, ignore_case: bool = False
) -> Column:
    """Return the (category, si_unit, factor) struct for a unit code, or null if it is not in `rates`.

    Only the input code is lowercased by default, so entries with uppercase letters match only with `ignore_case`.
    """
    rates_by_code = {
        (rate.code.lower() if ignore_case else rate.code): rate._asdict()
        for rate in rates
    }
    map_schema = "map<string, struct<category string, si_unit string, factor double>>"
    rate_map = F.from_json(F.lit(json.dumps(rates_by_code)), map_schema)
    entry = F.try_element_at(rate_map, F.lower(unit_code))
    return entry.withField("si_unit", F.coalesce(entry.si_unit, unit_code))


def unit_rates(units: DataFrame, rates: Sequence[UnitRate] = UNIT_RATES) -> DataFrame:
    """Look up each stored unit in `rates`. The `loose_` columns hold the case-insensitive match."""
    strict, loose = (
        lookup_unit_rate(F.col("unit_code"), rates, ignore_case)
        for ignore_case in (False, True)
    )
    return units.select(
        "unit_id",
        "unit_code",
        strict.category.alias("rate_category"),
        strict.si_unit.alias("si_unit"),
        strict.factor.alias("factor"),
        loose.si_unit.alias("loose_si_unit"),
        loose.factor.alias("loose_factor"),
    )


def with_standard_unit(
    df: DataFrame, units: DataFrame, rates: Sequence[UnitRate] = UNIT_RATES
) -> DataFrame:
    """Add the `factor` for `input_unit_id` and the `unit_id` of its SI unit (null if not in `units`)."""
    unit_factors = units.withColumn(
        "rate", lookup_unit_rate(F.col("unit_code"), rates)
    ).selectExpr(
        "unit_id AS input_unit_id", "lower(rate.si_unit) AS si_code", "rate.factor"
    )
    si_unit_ids = units.groupBy(F.lower("unit_code").alias("si_code")).agg(
        F.min("unit_id").alias("unit_id")
    )
    return (
        df.join(unit_factors, "input_unit_id", "left")
        .join(si_unit_ids, "si_code", "left")
        .drop("si_code")
    )


def si_price(factor: Column) -> Column:
    """Return the price multiplied by the input quantity in SI units."""
    return F.col("price_value").cast("double") * F.try_divide(
        F.col("input_quantity").cast("double"), factor
    )


def convert_prices(
    prices: DataFrame,
    rates: Sequence[UnitRate] | None = UNIT_RATES,
    ignore_case: bool = False,
) -> DataFrame:
    """Add `final_unit_code` and `si_price_value`, both null if the unit has no match in `rates`.

    If `rates` is None or empty, return the input unchanged.
    """
    if not rates:
        return prices
    require_columns(
        prices, ["price_value", "unit_code", "input_quantity"], "The prices to convert"
    )
    return (
        prices.withColumn(
            "_rate", lookup_unit_rate(F.col("unit_code"), rates, ignore_case)
        )
        .withColumns(
            {
                "final_unit_code": F.col("_rate.si_unit"),
                "si_price_value": si_price(F.col("_rate.factor")),
            }
        )
        .drop("_rate")
    )
