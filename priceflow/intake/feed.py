"""Parse scraped rows into typed prices and flag invalid rows with a rejection reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.functions.dates import iso_date
from priceflow.functions.numbers import quoted_price
from priceflow.functions.text import name_key
from priceflow.intake.matching import LISTING_KEY
from priceflow.operators.columns import with_columns_evaluated_once, with_fallback

# Maps each rejection reason to the column that triggers it when null, in evaluation order.
REJECTION_RULES = {
    "bad_date": "price_date",
    "unknown_product": "product_config_id",
    "bad_price": "price_value",
}

_RAW_TEXT_COLUMNS = ("product", "price_text", "date_text")


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Drop redelivered feed rows. These are exact duplicates, so select `seq` and the required columns first."""
    return feed.distinct()


def _resolve_column_aliases(df: DataFrame) -> DataFrame:
    """Fall back to the `Price` and `Date` columns, since some scrapers keep the source page's headers."""
    return with_fallback(
        with_fallback(df, "price_value", "Price"), "price_date", "Date"
    )


def _read(df: DataFrame, **extra_columns: Column) -> DataFrame:
    parsed_columns = {
        "product_key": name_key("product"),
        "price_value": quoted_price("price_text"),
        **extra_columns,
    }
    return with_columns_evaluated_once(
        df.withColumnRenamed("price_value", "price_text"), parsed_columns
    )


def parse_page_rows(df: DataFrame) -> DataFrame:
    """Add `product_key` and parse `price_value` as a number, keeping the raw text as `price_text`.

    If `price_value` or `price_date` is missing, null or empty, fall back to the `Price` or `Date` column.
    """
    resolved = _resolve_column_aliases(df)
    return _read(
        resolved.withColumn("price_date", iso_date("price_date"))
        if "Date" in df.columns
        else resolved
    )


def parse_feed_rows(feed: DataFrame) -> DataFrame:
    """Parse feed rows like `parse_page_rows`, also parsing the date string and keeping it as `date_text`."""
    return _read(
        _resolve_column_aliases(feed).withColumnRenamed("price_date", "date_text"),
        price_date=iso_date("date_text"),
    )


def validate_prices(parsed_rows: DataFrame, config_map: DataFrame) -> DataFrame:
    """Join parsed rows to their configs and add a `rejection` reason, which is null for valid rows.

    Only rejected rows keep their raw text, which reduces the data passed to downstream stages.
    """
    when_clauses = " ".join(
        f"WHEN {column} IS NULL THEN '{reason}'"
        for reason, column in REJECTION_RULES.items()
    )
    text_columns = (name for name in _RAW_TEXT_COLUMNS if name in parsed_rows.columns)
    return (
        parsed_rows.join(
            config_map.select(*LISTING_KEY, "product_config_id"),
            list(LISTING_KEY),
            "left",
        )
        .drop("product_key")
        .withColumn("rejection", F.expr(f"CASE {when_clauses} END"))
        .withColumns(
            {
                name: F.expr(f"if(rejection IS NULL, NULL, {name})")
                for name in text_columns
            }
        )
    )


def validate_page_rows(df: DataFrame, config_map: DataFrame) -> DataFrame:
    return validate_prices(parse_page_rows(df), config_map)


def validate_feed(feed: DataFrame, config_map: DataFrame) -> DataFrame:
    """Parse the feed and apply `validate_prices`, without deduplicating redelivered rows."""
    return validate_prices(parse_feed_rows(feed), config_map)


def is_valid() -> Column:
    return F.isnull("rejection")
