"""Named queries that preview the next run's requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from priceflow.plans import requests, windows
from priceflow.settings import RUN_DATE
from priceflow.sources.store import read_table, read_tables
from priceflow.tables import LANDED_PAGES, SOURCES, STANDARD_PRICES


def extraction_windows(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the next date range to extract for each source."""
    sources, standard_prices = read_tables(spark, data_dir, SOURCES, STANDARD_PRICES)
    return windows.plan_extraction_windows(sources, standard_prices, run_date).drop(
        "base_url"
    )


def daily_request_plan(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the price page request for each source and planned date, with its fetch status."""
    sources, standard_prices, pages = read_tables(
        spark, data_dir, SOURCES, STANDARD_PRICES, LANDED_PAGES
    )
    price_requests = requests.build_price_requests(
        windows.plan_extraction_windows(sources, standard_prices, run_date)
    )
    return requests.with_price_request_status(price_requests, pages)


def rate_request_grid(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the rate page request for each collected currency and four-month window, with its fetch status."""
    pages = read_table(spark, data_dir, LANDED_PAGES)
    return requests.with_rate_request_status(
        requests.build_rate_requests(spark, run_date), pages
    )
