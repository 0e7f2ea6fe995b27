"""Load raw prices from the feed of scraped text rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.functions.dates import DateRanges, utc_now
from priceflow.intake.feed import validate_feed, deduplicate_feed, is_valid
from priceflow.intake.matching import materialize_config_map
from priceflow.jobs.loads import LoadResult, StagedBatch, load_raw_prices, stage
from priceflow.operators.merge import generate_ids_on_write, last_per_key
from priceflow.sources.measures import build_month_metrics, parse_month_spans
from priceflow.sources.scratch import materialize_with_metrics
from priceflow.sources.store import PriceStore
from priceflow.tables import PRICE_KEY, RAW_PRICES, Table

REJECTED_FEED_ROWS = Table("rejected_feed_rows", "audit", upsert_key=("seq",))
PRICE_CORRECTIONS = Table("price_corrections", "audit", upsert_key=("seq",))


def stage_feed(store: PriceStore, feed: DataFrame) -> StagedBatch:
    """Validate the feed against the stored configs, drop duplicate deliveries, and stage the result."""
    return stage(deduplicate_feed(validate_feed(feed, materialize_config_map(store))))


def load_feed(store: PriceStore, feed: DataFrame) -> tuple[LoadResult, DataFrame]:
    """Insert new prices from the feed, keeping the earliest valid row per key.

    Returns the load result and each row's `outcome`: its rejection reason, `duplicate` or `inserted`.
    """
    staged = stage_feed(store, feed)
    load_result = load_raw_prices(store, staged, ["seq"], REJECTED_FEED_ROWS)
    outcomes = staged.rows.join(
        load_result.inserted.selectExpr("seq", "'inserted' AS won"), "seq", "left"
    ).selectExpr(
        "seq",
        *PRICE_KEY,
        "price_value",
        "coalesce(rejection, won, 'duplicate') AS outcome",
    )
    return load_result, outcomes


def _get_latest_feed_rows(
    store: PriceStore, feed: DataFrame
) -> tuple[DataFrame, DateRanges]:
    valid_rows = validate_feed(feed, materialize_config_map(store)).filter(is_valid())
    latest_rows = last_per_key(
        valid_rows.select(*PRICE_KEY, "seq", "price_value", "product_category"),
        PRICE_KEY,
        ["seq"],
    )
    latest_rows, metrics = materialize_with_metrics(
        latest_rows, build_month_metrics("price_date")
    )
    return latest_rows, parse_month_spans(metrics)


def _find_corrections(
    store: PriceStore, latest_rows: DataFrame, date_ranges: DateRanges
) -> DataFrame:
    existing_prices = store.read(RAW_PRICES, date_ranges).withColumnsRenamed(
        {"price_value": "old_price", "product_category": "old_category"}
    )
    is_new = F.isnull("raw_data_id")
    return (
        latest_rows.join(existing_prices, list(PRICE_KEY), "left")
        .filter("price_value IS DISTINCT FROM old_price")
        .select(
            F.coalesce(
                "raw_data_id", generate_ids_on_write(store.highest_id(RAW_PRICES))
            ).alias("raw_data_id"),
            *PRICE_KEY,
            "seq",
            F.when(is_new, "inserted").otherwise("updated").alias("action"),
            "old_price",
            F.col("price_value").alias("new_price"),
            F.when(is_new, F.col("product_category"))
            .otherwise(F.col("old_category"))
            .alias("product_category"),
        )
    )


def apply_corrections(store: PriceStore, feed: DataFrame) -> DataFrame:
    """Upsert the latest valid feed row per key into the raw table and return the changes.

    An updated price keeps its ID and category. The change log is written first, so no change can go
    unlogged. Only the changed rows are then upserted, in a single write.
    """
    latest_rows, date_ranges = _get_latest_feed_rows(store, feed)
    with store.claim(RAW_PRICES):
        changes = _find_corrections(store, latest_rows, date_ranges).withColumn(
            "last_update", utc_now()
        )
        logged_changes = store.upsert(PRICE_CORRECTIONS, changes).rows
        corrected_prices = logged_changes.withColumnRenamed("new_price", "price_value")
        store.upsert(RAW_PRICES, corrected_prices.select(*RAW_PRICES.columns, "seq"))
    return logged_changes
