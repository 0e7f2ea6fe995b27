"""Tests that streaming results are independent of micro-batch boundaries, input order, and restarts."""

import os
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from priceflow.jobs import extract, fetch
from priceflow.jobs.rates import REJECTED_RATE_PAGES
from priceflow.sources.store import PriceStore
from priceflow.sources.web import Response, RetryPolicy
from priceflow.streaming import prices, quotes, rates, scrapers
from priceflow.streaming.runner import TriggerConfig
from priceflow.tables import (
    LANDED_PAGES,
    PRICE_FEED,
    RAW_PRICES,
    STANDARD_PRICES,
    Table,
)
from tests import market, odd_market
from tests.support import (
    ALL_TABLES,
    CrashingStore,
    make_arrow_table,
    assert_same_rows,
    collect_sorted_rows,
    get_sample_dir,
    run_reference_sql,
    write_data_dir,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

# Reference SQL name -> (start function, table whose write triggers the simulated crash, result reader).
STREAMS = {
    "stream_raw_price_load": (
        prices.start_feed_load,
        RAW_PRICES,
        lambda store: prices.read_stream_prices(store, prices.FEED_LOAD),
    ),
    "stream_pages_to_standard": (
        prices.start_page_load,
        RAW_PRICES,
        prices.standard_prices_from_pages,
    ),
    "stream_rate_upsert": (
        rates.start_rate_upsert,
        rates.RATE_FETCHES,
        rates.rates_with_origin,
    ),
    "stream_latest_price": (
        quotes.start_current_prices,
        quotes.CURRENT_PRICES,
        lambda store: store.read(quotes.CURRENT_PRICES),
    ),
    "stream_price_alerts": (
        quotes.start_price_alerts,
        quotes.ALERT_QUOTES,
        quotes.standing_alerts,
    ),
    "stream_feed_health": (
        scrapers.start_feed_health,
        scrapers.COUNTED_ROWS,
        lambda store: store.read(scrapers.FEED_HEALTH),
    ),
    "stream_scrape_runs": (
        scrapers.start_scrape_runs,
        scrapers.SCRAPED_ROWS,
        scrapers.known_runs,
    ),
}


def write_landing_files(folder: Path, table: Table, arrow_tables) -> None:
    """Write Arrow tables to Parquet with increasing modification times so a stream reads them in order."""
    landing_dir = folder / f"{table.name}.parquet"
    landing_dir.mkdir()
    for i, arrow_table in enumerate(arrow_tables):
        path = landing_dir / f"{i}.parquet"
        pq.write_table(arrow_table, path)
        os.utime(path, (1e9 + i,) * 2)


def write_out_of_order_copy(source_dir: str, folder: Path) -> str:
    """Copy a data directory, shuffling pages and feed rows into three files each and duplicating some feed rows."""
    rng = np.random.default_rng(1)
    for table in ALL_TABLES:
        path = Path(source_dir) / f"{table.name}.parquet"
        if table not in (LANDED_PAGES, PRICE_FEED):
            shutil.copyfile(path, folder / path.name)
            continue
        rows = pq.read_table(path)
        indices = rng.permutation(len(rows))
        if table is PRICE_FEED:
            indices = np.concatenate([indices, indices[:20]])
        write_landing_files(
            folder, table, [rows.take(chunk) for chunk in np.array_split(indices, 3)]
        )
    return str(folder)


def run_with_a_stop(store: PriceStore, name: str):
    start_stream, crash_after, read_result = STREAMS[name]
    with pytest.raises(StreamingQueryException, match="stopped after writing"):
        start_stream(
            CrashingStore(store, crash_after, nth=2), ONE_FILE_PER_BATCH
        ).awaitTermination()
    start_stream(store, ONE_FILE_PER_BATCH).awaitTermination()
    expected = run_reference_sql(name, store.root)
    return read_result(store).select(expected.column_names).toArrow(), expected


@pytest.fixture(scope="module")
def results(spark, pool, tmp_path_factory):
    edge_case_dir = write_data_dir(tmp_path_factory.mktemp("odd"), odd_market.TABLES)
    source_dirs = {"sample": get_sample_dir("sf0.01"), "odd": edge_case_dir}
    return {
        (name, dataset): pool.submit(
            run_with_a_stop,
            PriceStore(
                spark,
                write_out_of_order_copy(source_dir, tmp_path_factory.mktemp("stream")),
            ),
            name,
        )
        for name in STREAMS
        for dataset, source_dir in source_dirs.items()
    }


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("name", STREAMS)
def test_matches_reference_after_out_of_order_batches_and_restart(results, name, data):
    assert_same_rows(*results[name, data].result())


@pytest.fixture
def make_landing_store(spark, tmp_path):
    """Return a factory that builds a test market store with one landing file per list of feed rows."""

    def build_store(*feed_batches) -> PriceStore:
        for table in ALL_TABLES:
            if table is not PRICE_FEED:
                rows = make_arrow_table(table, market.CATALOGUE.get(table.name, []))
                pq.write_table(rows, tmp_path / f"{table.name}.parquet")
        write_landing_files(
            tmp_path,
            PRICE_FEED,
            [make_arrow_table(PRICE_FEED, rows) for rows in feed_batches],
        )
        return PriceStore(spark, tmp_path)

    return build_store


def test_late_quote_retracts_alert_and_old_quote_remains_baseline(make_landing_store):
    store = make_landing_store(
        [
            market.make_feed_row(1, "Zinc", "100", "2024-06-01"),
            market.make_feed_row(2, "Zinc", "112", "2024-06-03"),
        ],
        [market.make_feed_row(3, "Zinc", "106", "2024-06-02")],
        [market.make_feed_row(4, "Tin", "1", "never")],
        [market.make_feed_row(5, "Zinc", "100.8", "2025-06-01")],
    )
    quotes.start_price_alerts(store, ONE_FILE_PER_BATCH).awaitTermination()
    alerts = collect_sorted_rows(
        quotes.standing_alerts(store), "year(price_date)", "previous_price", "direction"
    )
    assert alerts == [(2025, 112, "down")]


def test_late_row_merges_two_scrape_runs(make_landing_store):
    def make_row_at(seq, time):
        return market.make_feed_row(
            seq, f"product {seq % 2}", "1", "2025-06-01", at=f"2025-06-01 {time}:00"
        )

    store = make_landing_store(
        [
            make_row_at(1, "08:00"),
            make_row_at(2, "09:00"),
            make_row_at(3, "09:10"),
            make_row_at(4, "12:00"),
        ],
        [],
        [make_row_at(5, "08:30")],
    )
    scrapers.start_scrape_runs(store, ONE_FILE_PER_BATCH).awaitTermination()
    runs = collect_sorted_rows(
        scrapers.known_runs(store), "hour(run_start)", "feed_rows", "product_count"
    )
    assert runs == [(8, 4, 2), (12, 1, 1)]


def test_running_stream_upserts_price_from_new_file_after_compaction(
    make_landing_store, tmp_path
):
    store = make_landing_store([market.make_feed_row(2, "Zinc", "31", "2025-06-01")])
    query = prices.start_feed_load(store, TriggerConfig(interval="200 milliseconds"))
    try:
        query.processAllAvailable()
        (original_row,) = store.compact(RAW_PRICES).rows.collect()
        late_file = tmp_path / "late.parquet"
        pq.write_table(
            make_arrow_table(
                PRICE_FEED, [market.make_feed_row(1, "Zinc", "30", "2025-06-01")]
            ),
            late_file,
        )
        late_file.rename(Path(store.export_path(PRICE_FEED)) / late_file.name)
        # The first call may return based on a directory listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        store.read(RAW_PRICES), "raw_data_id", "price_value"
    ) == [(original_row.raw_data_id, 30)]


def test_page_stream_ingests_fetched_pages_and_quarantines_rejects(make_store):
    store = make_store(
        landed_pages=[market.make_price_page(1, "2025-06-01", html=None)]
    )
    prices.start_page_load(store).awaitTermination()
    html = market.make_price_page(2, "2025-06-01", ("Zinc", "5"), ("Tin", "6"))["html"]
    fetch.fetch_pages(
        store,
        store.read(LANDED_PAGES),
        lambda request: Response(200, html),
        RetryPolicy(),
    )
    prices.start_page_load(store).awaitTermination()
    assert collect_sorted_rows(store.read(STANDARD_PRICES), "price_usd") == [(5,)]
    assert collect_sorted_rows(
        store.read(prices.UNUSABLE_PAGES), "page_id", "status"
    ) == [(1, "fetch_failed")]
    assert collect_sorted_rows(
        store.read(extract.REJECTED_PAGE_ROWS), "product", "rejection"
    ) == [("Tin", "unknown_product")]


def test_concurrent_load_streams_write_unique_keys_and_ids(make_store):
    store = make_store(
        price_feed=[
            market.make_feed_row(1, "Zinc", "30", "2025-06-01"),
            market.make_feed_row(2, "Zinc", "32", "2025-06-02"),
        ],
        landed_pages=[
            market.make_price_page(1, "2025-06-01", ("Zinc", "31"), ("Copper", "9"))
        ],
    )
    queries = [
        start_stream(PriceStore(store.spark, store.root))
        for start_stream in (prices.start_page_load, prices.start_feed_load)
    ]
    for query in queries:
        query.awaitTermination()
    ids, *key_columns = zip(
        *collect_sorted_rows(
            store.read(RAW_PRICES),
            "raw_data_id",
            "product_config_id",
            "day(price_date)",
        )
    )
    assert len(set(ids)) == 3
    assert sorted(zip(*key_columns)) == [
        (market.ALPHA_COPPER, 1),
        (market.ALPHA_ZINC, 1),
        (market.ALPHA_ZINC, 2),
    ]


def test_rate_stream_rejects_pages_with_unknown_currencies(make_store):
    store = make_store(
        landed_pages=[
            market.make_rate_page(1, "JPY", ("Friday 2 May 2025", "150", "149", "151"))
        ]
    )
    rates.start_rate_upsert(store).awaitTermination()
    assert collect_sorted_rows(
        store.read(REJECTED_RATE_PAGES), "page_id", "to_code"
    ) == [(1, "JPY")]
