"""Named queries that audit the store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from priceflow.conversion import dollars
from priceflow.quality import constraints, factors, lineage, product_names, references
from priceflow.settings import RUN_DATE
from priceflow.sources.store import PriceStore, read_table, read_tables
from priceflow.tables import (
    LANDED_PAGES,
    PRODUCT_CONFIGS,
    PRODUCTS,
    RAW_PRICES,
    SOURCES,
    STANDARD_PRICES,
    UNITS,
)


def unique_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys per stored table, by exact match and by null-safe match ignoring case and padding."""
    return constraints.audit_keys(PriceStore(spark, data_dir))


def null_and_length_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and over-length values in each text column."""
    return constraints.audit_texts(PriceStore(spark, data_dir))


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored foreign key that references a missing row."""
    return references.audit_references(PriceStore(spark, data_dir))


def price_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw price has zero, one or multiple standardized rows."""
    return lineage.trace_raw_to_standard(
        *read_tables(spark, data_dir, RAW_PRICES, STANDARD_PRICES)
    )


def source_freshness(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the latest page, raw price and standardized price dates for each source."""
    inputs = read_tables(
        spark, data_dir, SOURCES, LANDED_PAGES, RAW_PRICES, STANDARD_PRICES
    )
    return lineage.compute_source_freshness(*inputs, run_date)


def standard_price_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between standardized prices and their upstream raw rows and configs."""
    return lineage.reconcile_standard_prices(
        *read_tables(
            spark, data_dir, STANDARD_PRICES, RAW_PRICES, PRODUCT_CONFIGS, UNITS
        )
    )


def product_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster catalogue products with near-duplicate names."""
    return product_names.cluster_product_names(read_table(spark, data_dir, PRODUCTS))


def exchange_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unusable rates, bound violations and spikes, with the number of USD prices each affects."""
    raw_prices, configs, currencies, rates = read_tables(
        spark, data_dir, *dollars.INPUT_TABLES
    )
    usd_prices = dollars.convert_to_usd(raw_prices, configs, currencies, rates)
    return factors.with_price_counts(
        factors.audit_exchange_rates(rates), usd_prices, currencies
    )


def unit_factor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare conversion factors in the fixed rate list and the unit table, and count the affected prices."""
    return factors.find_unit_factor_conflicts(
        *read_tables(spark, data_dir, UNITS, PRODUCT_CONFIGS, RAW_PRICES)
    )
