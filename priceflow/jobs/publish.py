"""Rebuild tables for downstream consumers. Each table is replaced atomically."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priceflow.conversion.comparable import (
    COMPARABLE_PRICES,
    EXCLUSION_RULES,
    comparable,
    normalize_prices,
)
from priceflow.sources.measures import write_with_metrics
from priceflow.sources.store import PriceStore
from priceflow.tables import (
    CURRENCIES,
    PRODUCT_CONFIGS,
    PRODUCTS,
    RAW_PRICES,
    SERIES_KEY,
    UNITS,
    Table,
)
from priceflow.views.lookups import (
    with_config,
    with_input_currency,
    with_input_unit,
    with_dimension_name,
)

PRICE_BOARD = Table("price_board", "transformed")
COMPARABLE_EXCLUSIONS = Table("comparable_exclusions", "audit")

LOOKBACK_DAYS = (7, 30, 365)


def publish_board(store: PriceStore, run_date: date) -> DataFrame:
    """Publish the latest price of each flagged series, along with its prices as of a week, month and year earlier."""
    flagged_configs = store.read(PRODUCT_CONFIGS).filter("upload_on_pr")
    age_days = F.datediff(
        F.max("price_date").over(Window.partitionBy(*SERIES_KEY)), "price_date"
    )
    lookbacks = {"price_value": 0, **{f"price_{days}d": days for days in LOOKBACK_DAYS}}
    prices = (
        store.read(RAW_PRICES, (date.min, run_date))
        .join(flagged_configs, "product_config_id", "left_semi")
        .withColumn("age", age_days)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("price_date").alias("price_date"),
            *(
                F.min_by(
                    "price_value", F.when(F.col("age") >= days, F.col("age"))
                ).alias(name)
                for name, days in lookbacks.items()
            ),
        )
    )
    board = with_dimension_name(
        with_config(prices, flagged_configs), store.read(PRODUCTS), "product"
    )
    board = with_input_unit(
        with_input_currency(board, store.read(CURRENCIES)), store.read(UNITS)
    )
    attribute_cols = ("product_name", "currency_code", "unit_code", "input_quantity")
    return store.replace(
        PRICE_BOARD,
        board.select(*SERIES_KEY, *attribute_cols, "price_date", *lookbacks),
    ).rows


def publish_comparable_prices(store: PriceStore) -> tuple[DataFrame, DataFrame]:
    """Publish the table of comparable prices.

    Returns the table and the number of excluded raw prices per reason, counted in the same pass as the write.
    """
    exclusion_counts = write_with_metrics(
        normalize_prices(store),
        lambda normalized: store.replace(COMPARABLE_PRICES, comparable(normalized)),
        {reason: f"count_if(exclusion = '{reason}')" for reason in EXCLUSION_RULES},
    )
    stack_args = ", ".join(
        f"'{reason}', {count}L" for reason, count in exclusion_counts.items()
    )
    report = store.spark.sql(
        f"SELECT stack({len(exclusion_counts)}, {stack_args}) AS (exclusion, raw_rows)"
    ).filter("raw_rows > 0")
    return (
        store.read(COMPARABLE_PRICES),
        store.replace(COMPARABLE_EXCLUSIONS, report).rows,
    )
