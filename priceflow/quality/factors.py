"""Audit exchange rates and unit conversion factors. One wrong factor corrupts every price that uses it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priceflow.conversion.rates import alias_currencies
from priceflow.conversion.si_units import with_standard_unit
from priceflow.conversion.unit_chains import get_convertible_units, unit_closure
from priceflow.functions.numbers import is_positive_finite
from priceflow.settings import DOLLAR


def audit_exchange_rates(rates: DataFrame, spike_ratio: float = 3.0) -> DataFrame:
    """Return one `finding` for each check that a stored exchange rate fails.

    - unusable: the average is not positive and finite.
    - swapped_bounds: the minimum exceeds the maximum.
    - outside_bounds: a usable average does not lie between the two bounds.
    - spike: a usable average is above, or below, both the previous and next usable averages of its currency
      pair by more than a factor of `spike_ratio`.
    """
    average = F.col("average_rate")
    low = F.col("min_rate")
    high = F.col("max_rate")
    is_usable = is_positive_finite(average)
    # A currency pair has one rate per day, so window partition size is bounded by the number of days.
    pair_window = Window.partitionBy(
        "from_currency_id", "to_currency_id", is_usable
    ).orderBy("rate_date", "rate_id")
    prev_rate = F.lag(average).over(pair_window)
    next_rate = F.lead(average).over(pair_window)
    checks = {
        "unusable": ~is_usable,
        "swapped_bounds": low > high,
        "outside_bounds": is_usable
        & (((average < low) & (average < high)) | ((average > low) & (average > high))),
        "spike": is_usable
        & (
            ((average > prev_rate * spike_ratio) & (average > next_rate * spike_ratio))
            | (
                (average * spike_ratio < prev_rate)
                & (average * spike_ratio < next_rate)
            )
        ),
    }
    return (
        rates.withColumn(
            "findings",
            F.array(*(F.when(failed, name) for name, failed in checks.items())),
        )
        .select("*", F.explode("findings").alias("finding"))
        .filter(F.col("finding").isNotNull())
        .select(
            "rate_id",
            "finding",
            "rate_date",
            "from_currency_id",
            "to_currency_id",
            "average_rate",
        )
    )


def with_price_counts(
    findings: DataFrame, usd_prices: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Add to each `audit_exchange_rates` finding the number of prices converted to USD at the flagged rate."""
    prices_per_rate = (
        usd_prices.filter(F.col("currency_code") != DOLLAR)
        .groupBy(F.col("input_currency_id").alias("to_currency_id"), "rate_date")
        .agg(F.count("*").alias("price_count"), F.lit(DOLLAR).alias("from_code"))
    )
    return (
        findings.join(alias_currencies(currencies, "from"), "from_currency_id", "left")
        .join(prices_per_rate, ["from_code", "to_currency_id", "rate_date"], "left")
        .select(*findings.columns, F.zeroifnull("price_count").alias("price_count"))
    )


def find_unit_factor_conflicts(
    units: DataFrame,
    configs: DataFrame,
    raw_prices: DataFrame,
    tolerance: float = 0.001,
) -> DataFrame:
    """Compare each unit factor in the fixed rate list with the one derived from the unit table's conversion chain.

    `verdict` is agrees, inverted (the factors are reciprocals), differs or no_chain. `price_count` is the
    number of raw prices quoted in the unit.
    """
    closure = unit_closure(units)
    prices_per_unit = (
        raw_prices.groupBy("product_config_id")
        .count()
        .join(configs, "product_config_id")
        .groupBy("input_unit_id")
        .agg(F.sum("count").alias("price_count"))
    )
    listed_factor = F.col("factor")
    chained_factor = F.when(
        F.col("input_root") == F.col("si_root"),
        F.col("input_per_root") / F.col("si_per_root"),
    )
    verdict = (
        F.when(chained_factor.isNull(), "no_chain")
        .when(F.abs(chained_factor / listed_factor - 1) <= tolerance, "agrees")
        .when(F.abs(chained_factor * listed_factor - 1) <= tolerance, "inverted")
        .otherwise("differs")
    )
    return (
        with_standard_unit(
            units.select(F.col("unit_id").alias("input_unit_id"), "unit_code"), units
        )
        .filter(listed_factor.isNotNull())
        .withColumnRenamed("unit_id", "si_unit_id")
        .join(get_convertible_units(closure, "input"), "input_unit_id", "left")
        .join(get_convertible_units(closure, "si"), "si_unit_id", "left")
        .join(prices_per_unit, "input_unit_id", "left")
        .select(
            F.col("input_unit_id").alias("unit_id"),
            "unit_code",
            listed_factor.alias("listed_factor"),
            chained_factor.alias("chained_factor"),
            verdict.alias("verdict"),
            F.zeroifnull("price_count").alias("price_count"),
        )
    )
