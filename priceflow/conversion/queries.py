"""Named queries for unit and currency conversion."""

from pyspark.sql import DataFrame, SparkSession

from priceflow.conversion import dollars, rates, si_units, unit_chains
from priceflow.sources.store import read_table, read_tables
from priceflow.tables import (
    CURRENCIES,
    EXCHANGE_RATES,
    PRODUCT_CONFIGS,
    RAW_PRICES,
    SOURCES,
    UNITS,
)
from priceflow.views.lookups import get_configured_prices, with_input_unit


def _dollar_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return dollars.convert_to_usd(*read_tables(spark, data_dir, *dollars.INPUT_TABLES))


def unit_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each stored unit's SI unit and conversion factor in the static rate list."""
    return si_units.unit_rates(read_table(spark, data_dir, UNITS))


def unit_price_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw prices using the static rate list. Unconvertible rows are kept with null results."""
    raw, configs, sources, units = read_tables(
        spark, data_dir, RAW_PRICES, PRODUCT_CONFIGS, SOURCES, UNITS
    )
    converted = si_units.convert_prices(
        with_input_unit(get_configured_prices(raw, configs, sources), units)
    )
    return converted.select(
        "raw_data_id", "unit_code", "final_unit_code", "si_price_value"
    )


def unit_conversion_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's root unit and cumulative factor, or the reason it cannot be resolved."""
    return unit_chains.unit_closure(read_table(spark, data_dir, UNITS))


def expected_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw prices to unit prices in each config's expected unit."""
    return unit_chains.convert_to_expected_units(
        *read_tables(spark, data_dir, RAW_PRICES, PRODUCT_CONFIGS, UNITS)
    )


def usd_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw prices to USD using the latest rate as of each price date."""
    return _dollar_prices(spark, data_dir).select(
        "raw_data_id", "currency_code", "rate_date", "rate", "usd_price"
    )


def rate_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exchange rate coverage by currency and month, including stale and missing rates."""
    return dollars.rate_coverage(_dollar_prices(spark, data_dir))


def usd_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each series' monthly USD price change to the local price and the exchange rate."""
    return dollars.change_attribution(_dollar_prices(spark, data_dir))


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cross rates for all currency pairs, triangulated through USD."""
    return rates.cross_rates(*read_tables(spark, data_dir, EXCHANGE_RATES, CURRENCIES))


def usd_rate_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily USD rates derived from the shortest path through quoted currency pairs."""
    return rates.find_usd_rate_paths(
        *read_tables(spark, data_dir, EXCHANGE_RATES, CURRENCIES)
    )
