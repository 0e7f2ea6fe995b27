"""Audit unique keys and text lengths, neither of which Parquet enforces."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from priceflow.functions.text import name_key, whole
from priceflow.sources.store import PriceStore
from priceflow.tables import (
    CONFIG_SHEET,
    CURRENCIES,
    LOCATIONS,
    PRICE_FEED,
    PRODUCTS,
    RAW_PRICES,
    SOURCES,
    STORED_TABLES,
    UNITS,
    Table,
)

# Text columns to audit, mapped to the maximum length declared by the store (None if unbounded).
TEXT_LIMITS: Mapping[Table, Mapping[str, int | None]] = {
    PRICE_FEED: {
        "product": 255,
        "product_category": 100,
        "price_value": None,
        "price_date": None,
    },
    CONFIG_SHEET: {
        "product_name": 255,
        "source_name": 255,
        "location_name": 100,
        "current_currency": 10,
        "current_unit": 50,
        "current_quantity": None,
    },
    SOURCES: {"source_name": 255},
    PRODUCTS: {"product_name": 255},
    LOCATIONS: {"location_name": 100, "region": 100},
    UNITS: {"unit_code": 50, "description": 255},
    CURRENCIES: {"currency_code": 10, "currency_name": 100},
    RAW_PRICES: {"product_category": 100},
}


def count_key_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row with the table's strict and loose duplicate key counts.

    Strict duplicates match exactly and contain no nulls, so a unique constraint would reject them. Loose duplicates
    match null-safely, ignoring case and padding, so they include equivalent keys that a constraint would accept.
    """
    key_cols = table.unique_key
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key_cols)
    key_counts = df.groupBy(*key_cols).agg(F.count("*").alias("copies"))
    key_counts = key_counts.selectExpr(
        "*", f"bigint(copies > 1 AND {key_not_null}) AS strict"
    )
    normalized_keys = {
        name: name_key(name)
        for name in key_cols
        if table.schema[name].dataType == StringType()
    }
    if normalized_keys:
        sums = (F.sum(name).alias(name) for name in ("copies", "strict"))
        key_counts = (
            key_counts.withColumns(normalized_keys).groupBy(*key_cols).agg(*sums)
        )
    return key_counts.selectExpr(
        f"'{table.name}' AS table_name",
        "zeroifnull(sum(copies)) AS row_count",
        "zeroifnull(sum(strict)) AS strict_keys",
        "count_if(copies > 1) AS loose_keys",
        "zeroifnull(sum(copies - 1)) AS loose_extra_rows",
    )


def count_text_violations(
    df: DataFrame, table: Table, limits: Mapping[str, int | None]
) -> DataFrame:
    """Count the null, blank and over-length values of each column in `limits` in a single pass."""
    column_stats = (f"""struct(
            '{table.name}' AS table_name,
            '{name}' AS column_name,
            count(*) AS row_count,
            count_if({name} IS NULL) AS null_rows,
            count_if({name}_is_blank) AS empty_rows,
            count_if({name}_length > {limit or "NULL"}) AS long_rows,
            max({name}_length) AS max_length
        )""" for name, limit in limits.items())
    return (
        df.withColumns(
            {f"{name}_is_blank": F.rlike(name, F.lit(whole(""))) for name in limits}
        )
        .withColumns({f"{name}_length": F.length(name) for name in limits})
        .selectExpr(f"array({', '.join(column_stats)}) AS columns")
        .select(F.inline("columns"))
    )


def audit_keys(store: PriceStore) -> DataFrame:
    """Count duplicate keys in every stored table."""
    return reduce(
        DataFrame.union,
        (
            count_key_violations(store.read(table), table)
            for table in STORED_TABLES.values()
        ),
    )


def audit_texts(store: PriceStore) -> DataFrame:
    """Count null, blank and over-length values for every column in `TEXT_LIMITS`."""
    audits = (
        count_text_violations(store.read(table), table, limits)
        for table, limits in TEXT_LIMITS.items()
    )
    return reduce(DataFrame.union, audits)
