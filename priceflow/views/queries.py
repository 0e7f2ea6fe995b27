"""Named queries that list and export the store's tables."""

from pyspark.sql import DataFrame, SparkSession

from priceflow.settings import MAIN_SOURCE
from priceflow.sources import json_records, scratch
from priceflow.sources.store import PriceStore, read_table
from priceflow.tables import PRODUCT_CONFIGS
from priceflow.views import lists


def raw_price_read(
    spark: SparkSession, data_dir: str, source_name: str = MAIN_SOURCE
) -> DataFrame:
    """Return one source's raw prices with their currency, unit, quantity and location."""
    return lists.get_source_prices(PriceStore(spark, data_dir), source_name)


def config_list_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all configs with ids resolved to names and codes."""
    return lists.configs(PriceStore(spark, data_dir))


def raw_price_list_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw prices with their source, product and location names."""
    return lists.raw_prices(PriceStore(spark, data_dir))


def standard_price_list_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all standardized prices with their source, product and location names and unit code."""
    return lists.standard_prices(PriceStore(spark, data_dir))


def fetch_window_list_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch settings of sources that define them, without applying defaults."""
    return lists.get_fetch_settings(PriceStore(spark, data_dir))


def dimension_list_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sources, products, locations, units and currencies in one DataFrame."""
    return lists.dimensions(PriceStore(spark, data_dir))


def config_json_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export all configs as JSON records to `folder` (a scratch path by default) and read them back."""
    folder = folder or scratch.new_scratch_path(spark, "configs")
    json_records.write_json_records(
        read_table(spark, data_dir, PRODUCT_CONFIGS), folder
    )
    return json_records.read_json_records(spark, folder, PRODUCT_CONFIGS)
