"""List views of the store's tables. Rows with an unmatched foreign key are kept, with a null name."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.intake.matching import filter_sources_by_name
from priceflow.sources.scratch import materialize
from priceflow.sources.store import PriceStore
from priceflow.tables import (
    CURRENCIES,
    LOCATIONS,
    PRODUCT_CONFIGS,
    PRODUCTS,
    RAW_PRICES,
    SOURCES,
    STANDARD_PRICES,
    UNITS,
)
from priceflow.views.lookups import (
    get_configured_prices,
    with_config,
    with_input_currency,
    with_input_unit,
    with_dimension_name,
)

# Maps each dimension to its table and an optional detail column that supplements the name or code.
_DIMENSION_TABLES = {
    "source": (SOURCES, None),
    "product": (PRODUCTS, None),
    "location": (LOCATIONS, "region"),
    "unit": (UNITS, "description"),
    "currency": (CURRENCIES, "currency_name"),
}


def _build_label(*columns: str) -> Column:
    return F.concat_ws(" - ", *(F.col(name).cast("string") for name in columns)).alias(
        "label"
    )


def _with_dimension_names(df: DataFrame, store: PriceStore) -> DataFrame:
    for dimension in ("source", "product", "location"):
        df = with_dimension_name(
            df, store.read(_DIMENSION_TABLES[dimension][0]), dimension
        )
    return df


def _with_input_codes(df: DataFrame, store: PriceStore) -> DataFrame:
    return with_input_unit(
        with_input_currency(df, store.read(CURRENCIES)), store.read(UNITS)
    )


def configs(store: PriceStore) -> DataFrame:
    """Return product configs with their foreign keys resolved to names and codes."""
    return _with_input_codes(
        _with_dimension_names(store.read(PRODUCT_CONFIGS), store), store
    ).select(
        "product_config_id",
        "source_name",
        "product_name",
        "input_quantity",
        "currency_code",
        "unit_code",
        "location_name",
        "last_update",
        _build_label("product_name", "location_name", "unit_code", "input_quantity"),
    )


def raw_prices(store: PriceStore) -> DataFrame:
    """Return each raw price with its own source name and its config's product and location names."""
    # Join names onto the configs first, so that the much larger price table needs two joins instead of four.
    configs_df = with_dimension_name(
        store.read(PRODUCT_CONFIGS), store.read(PRODUCTS), "product"
    )
    configs_df = with_dimension_name(configs_df, store.read(LOCATIONS), "location")
    configs_df = materialize(
        configs_df.select("product_config_id", "product_name", "location_name")
    )
    return with_config(
        with_dimension_name(store.read(RAW_PRICES), store.read(SOURCES), "source"),
        configs_df,
    ).select(
        "raw_data_id",
        "source_name",
        "price_date",
        "product_name",
        "location_name",
        "price_value",
        "product_category",
        "last_update",
        _build_label("product_name", "price_date", "price_value"),
    )


def standard_prices(store: PriceStore) -> DataFrame:
    """Return standardized prices with their source, product, location and unit."""
    return (
        _with_dimension_names(store.read(STANDARD_PRICES), store)
        .join(store.read(UNITS).select("unit_id", "unit_code"), "unit_id", "left")
        .select(
            "standard_id",
            "source_name",
            "product_name",
            "location_name",
            "unit_code",
            "price_usd",
            "source_date",
            "last_update",
            _build_label("product_name", "location_name", "unit_code", "price_usd"),
        )
    )


def get_fetch_settings(store: PriceStore) -> DataFrame:
    """Return the fetch settings of sources that define them, without applying defaults."""
    configured_df = store.read(SOURCES).filter(F.col("web_config").isNotNull())
    return configured_df.select("source_id", "source_name", "web_config.*")


def dimensions(store: PriceStore) -> DataFrame:
    """Return the union of all five dimension tables."""
    dimension_dfs = (
        store.read(table).select(
            F.lit(dimension).alias("dimension"),
            F.col(table.id).alias("member_id"),
            F.col(table.unique_key[0]).alias("label"),
            (
                F.col(detail_column) if detail_column else F.lit(None).cast("string")
            ).alias("detail"),
            "last_update",
        )
        for dimension, (table, detail_column) in _DIMENSION_TABLES.items()
    )
    return reduce(DataFrame.union, dimension_dfs)


def get_source_prices(store: PriceStore, source_name: str) -> DataFrame:
    """Return one source's raw prices with their quoted currency, unit, quantity and location."""
    sources_df = filter_sources_by_name(store.read(SOURCES), source_name)
    prices_df = get_configured_prices(
        store.read(RAW_PRICES), store.read(PRODUCT_CONFIGS), sources_df
    )
    return _with_input_codes(prices_df, store).select(
        "raw_data_id",
        "price_date",
        F.col("price_value").cast("double"),
        "product_category",
        "product_config_id",
        "input_currency_id",
        F.col("currency_code").alias("expected_currency_code"),
        "input_unit_id",
        F.col("unit_code").alias("expected_unit_code"),
        F.col("input_quantity").cast("double"),
        "location_id",
    )
