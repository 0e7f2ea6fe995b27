"""Named queries over the landed pages in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from priceflow.pages import layout, prices, rates, tables
from priceflow.sources.landing import read_pages_for_parsing
from priceflow.sources.store import PriceStore, read_table
from priceflow.tables import LANDED_PAGES


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pages_for_parsing(PriceStore(spark, data_dir))


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell text of every table row on every page."""
    return tables.table_rows(_read_pages(spark, data_dir))


def table_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data table's headers and size, flagging mismatches between row and header width."""
    return tables.extract_table_headers(_read_pages(spark, data_dir))


def page_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every data cell with its header, unioning each page's tables by header name."""
    return tables.extract_table_cells(_read_pages(spark, data_dir))


def price_page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each price page yields prices for its date, with the failure reason if not."""
    return prices.get_page_status(_read_pages(spark, data_dir))


def page_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw price rows from all usable price pages."""
    return prices.price_rows(_read_pages(spark, data_dir)).select(
        "page_id",
        "table_ix",
        "row_ix",
        "source_id",
        "product",
        "product_category",
        "price_value",
        "price_date",
    )


def rate_page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, rates and validation outcome of each row on the exchange-rate pages."""
    return rates.extract_rate_rows(_read_pages(spark, data_dir)).select(
        "page_id",
        "table_ix",
        "row_ix",
        "from_code",
        "to_code",
        "rate_date",
        *rates.RATE_HEADERS,
        "outcome"
    )


def currency_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currencies listed on each currency page."""
    return rates.extract_currency_options(
        read_table(spark, data_dir, LANDED_PAGES)
    ).drop("fetched_at")


def header_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scraped headers with their standard names and parsed month and day."""
    return layout.build_header_catalog(_read_pages(spark, data_dir))


def page_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages on which a site changed the columns of its price table."""
    return layout.detect_layout_changes(_read_pages(spark, data_dir))
