"""Named queries for incoming feed rows and spreadsheet uploads."""

from pyspark.sql import DataFrame, SparkSession

from priceflow.intake import backlog, cleaning, feed, matching, sheet
from priceflow.sources.store import PriceStore, read_table, read_tables
from priceflow.tables import (
    CONFIG_SHEET,
    CURRENCIES,
    LOCATIONS,
    PRICE_FEED,
    PRODUCT_CONFIGS,
    PRODUCTS,
    SOURCES,
    UNITS,
)


def product_config_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source and product name to its product config."""
    return matching.build_config_map(
        *read_tables(spark, data_dir, PRODUCT_CONFIGS, PRODUCTS, SOURCES)
    )


def rule_based_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, normalize names and round prices to two decimals, keeping unparseable prices as text."""
    raw_feed = read_table(spark, data_dir, PRICE_FEED)
    projected_feed = raw_feed.select(
        "seq", "product", "product_category", "price_date", "price_value"
    )
    return cleaning.clean_fields(
        feed.deduplicate_feed(projected_feed), cleaning.FEED_RULES
    )


def unknown_product_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scraped product names whose prices are rejected because their source has no matching config."""
    store = PriceStore(spark, data_dir)
    return backlog.unknown_products(
        store.read(PRICE_FEED),
        matching.materialize_config_map(store),
        store.read(PRODUCTS),
    )


def unknown_product_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest configured name for each misspelled product name in the feed."""
    store = PriceStore(spark, data_dir)
    return backlog.suggest_spellings(
        store.read(PRICE_FEED), matching.materialize_config_map(store)
    )


def config_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each config's version history across spreadsheet uploads."""
    validated_sheet = sheet.validate_sheet(
        *read_tables(spark, data_dir, CONFIG_SHEET, LOCATIONS, CURRENCIES, UNITS)
    )
    return sheet.build_config_history(validated_sheet)
