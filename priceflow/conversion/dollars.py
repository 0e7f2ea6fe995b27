"""Convert prices to USD using the latest exchange rate on or before the price date.

A typical as-of join sorts prices by currency and date, but prices are heavily skewed toward a few currencies.
Instead, rates are forward-filled to one row per currency and day, regardless of the number of prices.
This turns the as-of join into an equi-join and avoids sorting the prices.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priceflow.conversion.rates import get_usd_rates
from priceflow.functions.dates import date_sequence
from priceflow.settings import DOLLAR
from priceflow.tables import (
    CURRENCIES,
    EXCHANGE_RATES,
    PRODUCT_CONFIGS,
    RAW_PRICES,
    SERIES_KEY,
)
from priceflow.views.lookups import with_config, with_input_currency

# Input tables for `convert_to_usd`, in argument order.
INPUT_TABLES = (RAW_PRICES, PRODUCT_CONFIGS, CURRENCIES, EXCHANGE_RATES)


def with_usd_price(
    prices: DataFrame, rates: DataFrame, currencies: DataFrame, prefix: str = ""
) -> DataFrame:
    """Add `rate_date`, `rate` and `usd_price`, prefixed with `prefix`. All are null if no rate is available."""
    usd_rates = get_usd_rates(rates, currencies).withColumnRenamed(
        "to_currency_id", "input_currency_id"
    )
    latest_rate_dates = usd_rates.groupBy("input_currency_id").agg(
        F.max("rate_date").alias("last_quoted")
    )
    next_date = F.lead("rate_date").over(
        Window.partitionBy("input_currency_id").orderBy("rate_date", "rate_id")
    )
    daily_rates = usd_rates.withColumn(
        "valid_to", F.coalesce(F.date_sub(next_date, 1), "rate_date")
    ).select(
        "input_currency_id",
        F.explode(date_sequence(F.col("rate_date"), F.col("valid_to"))).alias("day"),
        "rate_date",
        "average_rate",
    )
    is_usd = F.col("currency_code") == DOLLAR
    rate = F.when(is_usd, 1.0).otherwise(F.col("average_rate"))
    return (
        prices.join(latest_rate_dates, "input_currency_id", "left")
        .withColumn("day", F.least("price_date", "last_quoted"))
        .join(daily_rates, ["input_currency_id", "day"], "left")
        .select(
            *prices.columns,
            F.when(is_usd, F.col("price_date"))
            .otherwise(F.col("rate_date"))
            .alias(f"{prefix}rate_date"),
            rate.alias(f"{prefix}rate"),
            (F.col("price_value").cast("double") / rate).alias(f"{prefix}usd_price"),
        )
    )


def convert_to_usd(
    raw_prices: DataFrame, configs: DataFrame, currencies: DataFrame, rates: DataFrame
) -> DataFrame:
    """Join raw prices to their configs and add the USD price. Prices without a config are dropped."""
    prices = with_input_currency(with_config(raw_prices, configs, "inner"), currencies)
    return with_usd_price(prices, rates, currencies)


def find_restatements(
    usd_prices: DataFrame, new_rates: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Return the `convert_to_usd` rows whose rate changes under `new_rates`, with old and new values."""
    old_prices = usd_prices.drop("rate_date").withColumnsRenamed(
        {"rate": "old_rate", "usd_price": "old_usd_price"}
    )
    return (
        with_usd_price(old_prices, new_rates, currencies, prefix="new_")
        .filter(~F.col("old_rate").eqNullSafe(F.col("new_rate")))
        .select(
            "raw_data_id",
            "currency_code",
            "price_date",
            "old_rate",
            "new_rate",
            "old_usd_price",
            "new_usd_price",
        )
    )


def rate_coverage(usd_prices: DataFrame) -> DataFrame:
    """Count `convert_to_usd` rows with a same-day, forward-filled or missing rate, by non-USD currency and month."""
    rate_age = F.datediff("price_date", "rate_date")
    return (
        usd_prices.filter(F.col("currency_code") != DOLLAR)
        .groupBy("currency_code", F.trunc("price_date", "month").alias("price_month"))
        .agg(
            F.count("*").alias("price_count"),
            F.count_if(rate_age == 0).alias("same_day"),
            F.count_if(rate_age > 0).alias("carried"),
            F.count_if(rate_age.isNull()).alias("no_rate"),
            F.max(rate_age).alias("max_rate_age"),
        )
    )


def change_attribution(usd_prices: DataFrame) -> DataFrame:
    """Decompose each series' month-over-month USD price change into local price and exchange rate factors."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("price_month")
    closing_columns = {
        "local_price": F.col("price_value").cast("double"),
        "rate": "rate",
        "usd_price": "usd_price",
    }
    return (
        usd_prices.filter(F.col("usd_price") > 0)
        .groupBy(*SERIES_KEY, F.trunc("price_date", "month").alias("price_month"))
        .agg(
            *(
                F.max_by(column, "price_date").alias(name)
                for name, column in closing_columns.items()
            )
        )
        .withColumn(
            "previous",
            F.lag(F.struct("price_month", *closing_columns)).over(series_window),
        )
        .filter(F.add_months("previous.price_month", 1) == F.col("price_month"))
        .select(
            *SERIES_KEY,
            "price_month",
            (F.col("local_price") / F.col("previous.local_price")).alias(
                "local_factor"
            ),
            (F.col("previous.rate") / F.col("rate")).alias("currency_factor"),
            (F.col("usd_price") / F.col("previous.usd_price")).alias("usd_factor"),
        )
    )
