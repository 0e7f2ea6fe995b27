"""Approximate quantiles and distinct counts from sketches that are built per task and merged by Spark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.analytics.series import filter_positive_prices
from priceflow.functions.text import name_key
from priceflow.sources.store import PriceStore
from priceflow.tables import MONEY, PRICE_FEED, Table
from priceflow.views.lookups import with_config

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
QUOTE_GROUP_KEY = ("product_id", "input_currency_id", "input_unit_id", "input_quantity")

COVERAGE_SKETCHES = Table("coverage_sketches", "transformed")

# 2^14 HyperLogLog registers give a standard error of 0.8% at 8 kB per sketch.
_LOG_REGISTERS = 14


def price_bands(
    prices: DataFrame, configs: DataFrame, sketch_size: int = 4000
) -> DataFrame:
    """Estimate quantiles of positive prices per `QUOTE_GROUP_KEY`, with a rank error within about 3/`sketch_size`.

    The KLL sketches store prices as integers scaled by 10,000, so each quantile is an exact quoted price, even for
    large values.
    """
    scaled_price = (F.col("price_value") * 10_000).cast("bigint")
    sketches = (
        with_config(filter_positive_prices(prices), configs, "inner")
        .groupBy(*QUOTE_GROUP_KEY)
        .agg(
            F.count("*").alias("price_count"),
            F.kll_sketch_agg_bigint(scaled_price, sketch_size).alias("sketch"),
        )
    )
    quantiles = {
        name: (
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).cast(
                "decimal(20, 0)"
            )
            / 10_000
        ).cast(MONEY)
        for name, rank in QUANTILES.items()
    }
    return sketches.withColumns(quantiles).drop("sketch")


def store_coverage_sketches(store: PriceStore) -> DataFrame:
    """Store the feed's monthly row counts and HyperLogLog sketches of its distinct products and listings."""
    product_key = F.col("product_key")
    listing_key = F.concat_ws(":", "source_id", product_key)
    sketches = (
        store.read(PRICE_FEED)
        .withColumn("product_key", name_key("product"))
        .filter(product_key != "")
        .groupBy(F.trunc(F.col("scraped_at").cast("date"), "month").alias("feed_month"))
        .agg(
            F.count("*").alias("delivered_rows"),
            F.hll_sketch_agg(product_key, _LOG_REGISTERS).alias("products"),
            F.hll_sketch_agg(listing_key, _LOG_REGISTERS).alias("listings"),
        )
    )
    return store.replace(COVERAGE_SKETCHES, sketches).rows


def coverage(sketches: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Merge any set of monthly sketches into row counts and distinct product and listing counts, optionally grouped."""
    return sketches.groupBy(*group_cols).agg(
        F.zeroifnull(F.sum("delivered_rows")).alias("delivered_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("products")).alias("product_count"),
        F.hll_sketch_estimate(F.hll_union_agg("listings")).alias("listing_count"),
    )


def coverage_by_period(sketches: DataFrame) -> DataFrame:
    """Return `coverage` for each month, plus a grand total row with the period "all"."""
    monthly = coverage(sketches, F.date_format("feed_month", "yyyy-MM").alias("period"))
    return monthly.unionByName(coverage(sketches).withColumn("period", F.lit("all")))
