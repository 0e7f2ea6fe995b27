"""Compare each product's normalized prices across sources and locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.operators.median import compute_range_and_median
from priceflow.sources.scratch import materialize

# Grouping key for comparing quotes across sources: same product, root unit and date.
MARKET_DAY_KEY = ("product_id", "root_unit_id", "price_date")

UNKNOWN, ALL = "(unknown)", "(all)"


def source_quotes(comparable_prices: DataFrame) -> DataFrame:
    """Average prices across locations into one `quote` per source and market day, so each source counts once."""
    return materialize(
        comparable_prices.groupBy(*MARKET_DAY_KEY, "source_id").agg(
            F.avg("usd_per_unit").alias("quote")
        )
    )


def compute_consensus(quotes: DataFrame) -> DataFrame:
    """Compute the min, median and max of `source_quotes` for each market day with at least two sources."""
    return (
        compute_range_and_median(quotes, MARKET_DAY_KEY, "quote")
        .filter(F.col("size") >= 2)
        .toDF(*MARKET_DAY_KEY, "source_count", "low_usd", "median_usd", "high_usd")
        .withColumn("spread_ratio", F.try_divide("high_usd", "low_usd"))
    )


def regional_rollup(comparable_prices: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate each product's monthly prices by location, by region and overall.

    Prices are aggregated once by location; the regional and overall levels are rolled up from those aggregates.
    """
    month_key = ["product_id", "root_unit_id", "price_month"]
    geo_cols = ["region", "location_name"]
    by_location = (
        comparable_prices.withColumn("price_month", F.trunc("price_date", "month"))
        .groupBy(*month_key, "location_id")
        .agg(
            F.count("*").alias("prices"),
            F.sum("usd_per_unit").alias("total"),
            F.min("usd_per_unit").alias("low"),
            F.max("usd_per_unit").alias("high"),
        )
        .join(locations, "location_id", "left")
        .fillna(UNKNOWN, geo_cols)
    )
    level = F.when(F.grouping("region") == 1, "all").when(
        F.grouping("location_name") == 1, "region"
    )
    return (
        by_location.groupingSets(
            [[*month_key, *geo_cols[:depth]] for depth in range(3)],
            *month_key,
            *geo_cols
        )
        .agg(
            level.otherwise("location").alias("level"),
            F.sum("prices").alias("price_count"),
            (F.sum("total") / F.sum("prices")).alias("mean_usd"),
            F.min("low").alias("low_usd"),
            F.max("high").alias("high_usd"),
        )
        .fillna(ALL, geo_cols)
        .select(
            *month_key,
            "level",
            *geo_cols,
            "price_count",
            "mean_usd",
            "low_usd",
            "high_usd"
        )
    )
