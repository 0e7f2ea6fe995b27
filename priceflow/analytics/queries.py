"""Named queries that analyse the stored prices."""

from pyspark.sql import DataFrame, SparkSession

from priceflow.analytics import comovement, markets, premiums, sectors, series, sketches
from priceflow.conversion.comparable import comparable, normalize_prices
from priceflow.sources.store import PriceStore, read_table, read_tables
from priceflow.tables import LOCATIONS, PRODUCT_CONFIGS, RAW_PRICES


def _read_comparable_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparable(normalize_prices(PriceStore(spark, data_dir)))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price's change from the previous quote in its series."""
    return series.compute_price_changes(read_table(spark, data_dir, RAW_PRICES))


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly OHLC bars per series, with month-over-month and year-over-year growth."""
    return series.monthly_bars(read_table(spark, data_dir, RAW_PRICES))


def daily_price_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each series to every calendar day, including the age of the quote used."""
    return series.forward_fill_daily(read_table(spark, data_dir, RAW_PRICES))


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges to re-scrape, where a series has no prices although its source published."""
    return series.find_gaps(read_table(spark, data_dir, RAW_PRICES))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more unchanged quotes, which can indicate that a source stopped updating."""
    return series.find_stale_runs(read_table(spark, data_dir, RAW_PRICES))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 30-day statistics for each price."""
    return series.rolling_stats(read_table(spark, data_dir, RAW_PRICES))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier prices that are likely scraping errors."""
    return series.find_outliers(read_table(spark, data_dir, RAW_PRICES))


def price_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential trend to each series with at least ten positive prices."""
    return series.fit_trends(read_table(spark, data_dir, RAW_PRICES))


def weekly_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers per sector and week."""
    return sectors.top_movers(read_table(spark, data_dir, RAW_PRICES))


def sector_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained monthly price index for each sector."""
    return sectors.chained_index(read_table(spark, data_dir, RAW_PRICES))


def cross_source_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's daily median price and spread across sources."""
    return markets.compute_consensus(
        markets.source_quotes(_read_comparable_prices(spark, data_dir))
    )


def regional_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each product's monthly USD prices by location, by region and overall."""
    return markets.regional_rollup(
        _read_comparable_prices(spark, data_dir), read_table(spark, data_dir, LOCATIONS)
    )


def source_premium_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's premium factor relative to the market, controlling for product and date coverage."""
    return premiums.estimate_source_premiums(
        markets.source_quotes(_read_comparable_prices(spark, data_dir))
    )


def comoving_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, find the five products with the most similar weekly returns."""
    return comovement.find_comoving_products(
        *read_tables(spark, data_dir, RAW_PRICES, PRODUCT_CONFIGS)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price quantiles, giving a typical range for validating new quotes."""
    return sketches.price_bands(
        *read_tables(spark, data_dir, RAW_PRICES, PRODUCT_CONFIGS)
    )


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products and listings scraped, by month and overall."""
    return sketches.coverage_by_period(
        sketches.store_coverage_sketches(PriceStore.trial(spark, data_dir))
    )
