"""Streaming ingestion of prices from the landing zone.

Prices are deduplicated by earliest arrival, but files may be processed out of order, so each price records
its source stream and row. If an earlier arrival is processed later, it replaces the stored price and keeps
the same id. A stream never modifies prices that it didn't write.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from priceflow.functions.dates import DateRanges, utc_now
from priceflow.intake.feed import is_valid
from priceflow.intake.matching import materialize_config_map
from priceflow.jobs.extract import PAGE_ROW_KEY, REJECTED_PAGE_ROWS, stage_pages
from priceflow.jobs.feed import REJECTED_FEED_ROWS, stage_feed
from priceflow.jobs.loads import StagedBatch, load_raw_prices
from priceflow.jobs.standardize import insert_standard_prices
from priceflow.operators.merge import first_per_key
from priceflow.operators.together import run_concurrently
from priceflow.pages.tables import PRICE_LAYOUT, TableLayout
from priceflow.sources.landing import read_stream
from priceflow.sources.scratch import materialize
from priceflow.sources.store import PriceStore, WriteResult
from priceflow.streaming.runner import MicroBatch, TriggerConfig, start_stream
from priceflow.tables import (
    LANDED_PAGES,
    PRICE_FEED,
    PRICE_KEY,
    RAW_PRICES,
    STANDARD_PRICES,
    Table,
)

FEED_LOAD, PAGE_LOAD = "feed-load", "page-load"

UNUSABLE_PAGES = Table("unusable_pages", "audit", upsert_key=("page_id",))


def read_stream_prices(
    store: PriceStore, stream: str, dates: DateRanges | None = None
) -> DataFrame:
    """Read the raw prices written by a stream, including their lineage columns."""
    return store.read(RAW_PRICES.traced, dates).filter(F.col("stream") == stream)


def _correct_raw_prices(
    store: PriceStore, staged: StagedBatch, order: Sequence[str], batch: MicroBatch
) -> WriteResult | None:
    """Update the stream's prices for which this batch contains an earlier arrival. Return None if there are none."""
    if batch.is_first:
        return None
    # Usually no stored price arrived after the batch's earliest row, so Spark skips the join.
    first_arrival = staged.rows.agg(F.min(order[0])).first()[0]
    later_df = read_stream_prices(store, batch.stream, staged.dates).filter(
        F.col(order[0]) > first_arrival
    )
    existing_df = later_df.select(
        "raw_data_id", *PRICE_KEY, "stream", F.struct(*order).alias("holder")
    )
    valid_df = staged.rows.filter(is_valid()).select(
        *PRICE_KEY, "price_value", "product_category", *order
    )
    earlier_df = (
        valid_df.join(existing_df, list(PRICE_KEY))
        .filter(F.struct(*order) < F.col("holder"))
        .drop("holder")
    )
    corrections_df = materialize(first_per_key(earlier_df, ["raw_data_id"], order))
    batch_name = f"{batch.name}-earlier"
    if corrections_df.isEmpty() and not store.has_batch(RAW_PRICES, batch_name):
        return None
    return store.upsert(
        RAW_PRICES, corrections_df.withColumn("last_update", utc_now()), batch_name
    )


def start_feed_load(
    store: PriceStore, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Stream the feed into the raw price table, applying the same rules as `load_feed`."""

    def process_batch(feed: DataFrame, batch: MicroBatch) -> None:
        staged = stage_feed(store, feed)
        with store.claim(RAW_PRICES):
            _correct_raw_prices(store, staged, ["seq"], batch)
            load_raw_prices(
                store, staged, ["seq"], REJECTED_FEED_ROWS, batch.name, batch.stream
            )

    return start_stream(
        store,
        FEED_LOAD,
        read_stream(store, PRICE_FEED, pace.files_per_batch),
        process_batch,
        pace,
    )


def _correct_standard_prices(
    store: PriceStore, corrections: WriteResult, batch: MicroBatch
) -> None:
    updates_df = corrections.rows.selectExpr(
        "raw_data_id", "price_value AS price_usd", "last_update"
    )
    with store.claim(STANDARD_PRICES):
        existing_df = store.read(STANDARD_PRICES, corrections.dates).drop(
            "price_usd", "last_update"
        )
        store.upsert(
            STANDARD_PRICES,
            existing_df.join(updates_df, "raw_data_id"),
            f"{batch.name}-earlier",
        )


def start_page_load(
    store: PriceStore,
    pace: TriggerConfig = TriggerConfig(),
    layout: TableLayout = PRICE_LAYOUT,
    sites: DataFrame | None = None,
) -> StreamingQuery:
    """Stream price pages into the raw and standardized price tables. No date window is applied.

    Per-source column names in `sites` override those in `layout`.
    """

    def process_batch(pages: DataFrame, batch: MicroBatch) -> None:
        staged, statuses = stage_pages(
            pages, materialize_config_map(store), layout, sites
        )
        with store.claim(RAW_PRICES):
            corrections = _correct_raw_prices(store, staged, PAGE_ROW_KEY, batch)
            load_result, _ = run_concurrently(
                store.spark,
                lambda: load_raw_prices(
                    store,
                    staged,
                    PAGE_ROW_KEY,
                    REJECTED_PAGE_ROWS,
                    batch.name,
                    batch.stream,
                ),
                lambda: store.upsert(
                    UNUSABLE_PAGES, statuses.filter("status <> 'ok'"), batch.name
                ),
            )
        if corrections:
            _correct_standard_prices(store, corrections, batch)
        insert_standard_prices(store, load_result.inserted, batch.name)

    return start_stream(
        store,
        PAGE_LOAD,
        read_stream(store, LANDED_PAGES, pace.files_per_batch),
        process_batch,
        pace,
    )


def standard_prices_from_pages(store: PriceStore) -> DataFrame:
    """Return the standardized prices written by `start_page_load`, with their product config and source page ids."""
    lineage_df = read_stream_prices(store, PAGE_LOAD).select(
        "raw_data_id", "product_config_id", "page_id"
    )
    return store.read(STANDARD_PRICES).join(lineage_df, "raw_data_id")
