"""Dry runs of the streams, exposed as named queries.

Each query streams the landed data in the data directory into a scratch store and returns the resulting table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from priceflow.pages.rates import RATE_HEADERS
from priceflow.sources.store import PriceStore
from priceflow.streaming import prices, quotes, rates, scrapers
from priceflow.streaming.runner import TriggerConfig
from priceflow.tables import PRICE_KEY, SERIES_KEY


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[PriceStore, TriggerConfig], StreamingQuery],
    pace: TriggerConfig,
) -> PriceStore:
    store = PriceStore.trial(spark, data_dir)
    start_query(store, pace).awaitTermination()
    return store


def stream_raw_price_load(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Stream the feed and return the inserted raw prices."""
    inserted_df = prices.read_stream_prices(
        _run_stream_to_completion(spark, data_dir, prices.start_feed_load, pace),
        prices.FEED_LOAD,
    )
    return inserted_df.select(*PRICE_KEY, "seq", "price_value", "product_category")


def stream_pages_to_standard(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Stream the price pages and return the inserted standardized prices."""
    inserted_df = prices.standard_prices_from_pages(
        _run_stream_to_completion(spark, data_dir, prices.start_page_load, pace)
    )
    return inserted_df.select(
        *SERIES_KEY,
        "source_date",
        "product_id",
        "location_id",
        "quantity",
        "unit_id",
        "price_usd",
        "page_id"
    )


def stream_rate_upsert(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Stream the rate pages and return the updated exchange rate table."""
    rates_df = rates.rates_with_origin(
        _run_stream_to_completion(spark, data_dir, rates.start_rate_upsert, pace)
    )
    return rates_df.select(
        "from_currency_id", "to_currency_id", "rate_date", *RATE_HEADERS, "page_id"
    )


def stream_latest_price(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Stream the feed and return the latest price for each series."""
    return _run_stream_to_completion(
        spark, data_dir, quotes.start_current_prices, pace
    ).read_or_empty(quotes.CURRENT_PRICES)


def stream_price_alerts(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Return the scraped prices that changed by at least 10% from the previous quote."""
    return quotes.standing_alerts(
        _run_stream_to_completion(spark, data_dir, quotes.start_price_alerts, pace)
    )


def stream_feed_health(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Return counts of valid and rejected feed rows by source and hour."""
    return _run_stream_to_completion(
        spark, data_dir, scrapers.start_feed_health, pace
    ).read_or_empty(scrapers.FEED_HEALTH)


def stream_scrape_runs(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Return the timing and data volume of each source's scraper runs."""
    return scrapers.known_runs(
        _run_stream_to_completion(spark, data_dir, scrapers.start_scrape_runs, pace)
    )
