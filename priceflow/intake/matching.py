"""Match user-entered and scraped names to stored sources and configs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.functions.text import name_key
from priceflow.operators.joins import join_lookup
from priceflow.sources.scratch import materialize
from priceflow.sources.store import PriceStore
from priceflow.tables import PRODUCT_CONFIGS, PRODUCTS, SOURCES

LISTING_KEY = ("source_id", "product_key")


def filter_sources_by_name(sources: DataFrame, source_name: str) -> DataFrame:
    """Filter sources by name, ignoring case and surrounding whitespace. Multiple sources may match."""
    return sources.filter(name_key("source_name") == name_key(F.lit(source_name)))


def select_sources(store: PriceStore, source_name: str | None) -> DataFrame:
    """Return sources, optionally filtered by name. Raise on an unknown name so a typo is not a silent no-op."""
    if source_name is None:
        return store.read(SOURCES)
    matched_sources = filter_sources_by_name(store.read(SOURCES), source_name)
    if matched_sources.isEmpty():
        raise ValueError(f"No source is named {source_name!r}")
    return matched_sources


def with_dimension_id(
    df: DataFrame, dimension: DataFrame, name_column: str, id_column: str
) -> DataFrame:
    """Add the dimension ID by exact match on `name_column`, using the lowest ID for duplicate names."""
    return join_lookup(
        df,
        dimension.groupBy(name_column).agg(F.min(id_column).alias(id_column)),
        [name_column],
    )


def build_config_map(
    configs: DataFrame, products: DataFrame, sources: DataFrame
) -> DataFrame:
    """Build a lookup from source and normalized product name to product config.

    Scraped rows have no unit or location, so when several configs share a key the newest takes
    precedence. A `config_count` above 1 identifies these cases.
    """
    return (
        configs.join(sources, "source_id", "left_semi")
        .join(
            products.select(
                "product_id", name_key("product_name").alias("product_key")
            ),
            "product_id",
        )
        .groupBy(*LISTING_KEY)
        .agg(
            F.max("product_config_id").alias("product_config_id"),
            F.count("*").alias("config_count"),
        )
    )


def materialize_config_map(store: PriceStore) -> DataFrame:
    """Materialize `build_config_map` for the store, so joins shuffle scraped rows only if the lookup is large."""
    config_map = build_config_map(
        store.read(PRODUCT_CONFIGS), store.read(PRODUCTS), store.read(SOURCES)
    )
    return materialize(config_map.drop("config_count"))
