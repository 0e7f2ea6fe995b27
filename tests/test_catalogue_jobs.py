"""Tests for the config sheet, currency, exchange rate, store maintenance and publishing jobs."""

import csv
import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from priceflow.jobs import feed, publish, rates, sheet, warehouse
from priceflow.jobs.loads import LoadCounts
from priceflow.remarks.prompts import ANSWER_SCHEMA
from priceflow.remarks.stated_prices import publish_stated_prices
from priceflow.sources.json_records import write_json_records
from priceflow.sources.store import PriceStore
from priceflow.tables import (
    CONFIG_SHEET,
    CURRENCIES,
    EXCHANGE_RATES,
    PRICE_FEED,
    PRODUCT_CONFIGS,
    PRODUCTS,
    RAW_PRICES,
    SOURCES,
    STANDARD_PRICES,
)
from tests import market
from tests.market import (
    ALPHA,
    ALPHA_COPPER,
    ALPHA_POWER,
    ALPHA_ZINC,
    COPPER,
    EUR,
    GBP,
    USD,
)
from tests.support import SimulatedCrash, CrashingStore, collect_sorted_rows

RUN_DATE = date(2025, 6, 30)


def write_sheet(path: Path, *rows) -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, delimiter=";").writerows(rows)
    return str(path)


def test_load_sheet_reads_csv_with_spreadsheet_headers(make_store, tmp_path):
    product_name = 'Pipe 3/4";\nwelded'
    path = write_sheet(
        tmp_path / "sheet.csv",
        "Source,Product,Note,Location,Current Currency,Current Unit,Current Quantity,Upload on PR".split(
            ","
        ),
        ("Gamma", product_name, "", "Port", "USD", "kg", "2.5", "True"),
        ("Gamma", "007", "", "Port", "USD", "stone", "1", ""),
        ("Delta", "Lead", "", "Port", "USD", "kg", "many", ""),
    )
    store = make_store()
    result = sheet.load_sheet(store, path, delimiter=";")
    assert result.counts == LoadCounts(inserted=1, skipped=0, failed=2)
    assert collect_sorted_rows(
        result.inserted, "product_name", "input_quantity", "upload_on_pr"
    ) == [(product_name, 2.5, True)]
    rejected = collect_sorted_rows(
        result.rejected, "cells.current_quantity", "rejection"
    )
    assert rejected == [("1", "unknown_unit"), ("many", "bad_quantity")]
    assert collect_sorted_rows(
        store.read(PRODUCTS).filter("product_id > 3"), "product_name"
    ) == [("007",), (product_name,)]
    assert collect_sorted_rows(
        store.read(SOURCES).filter("source_id > 2"), "source_name"
    ) == [("Gamma",)]


def test_load_sheet_raises_on_missing_required_header(make_store, tmp_path):
    with pytest.raises(ValueError, match="Current Unit"):
        sheet.load_sheet(
            make_store(),
            write_sheet(tmp_path / "sheet.csv", ("Product", "Source"), ("a", "b")),
            ";",
        )


def test_load_sheet_is_idempotent_after_crash(make_store):
    store = make_store(
        config_sheet=[
            market.sheet_row(1, "Tin", "Gamma"),
            market.sheet_row(2, "Tin", "Gamma"),
        ]
    )
    with pytest.raises(SimulatedCrash):
        sheet.load_sheet(CrashingStore(store, after=PRODUCTS), store.read(CONFIG_SHEET))
    counts = [
        sheet.load_sheet(store, store.read(CONFIG_SHEET)).counts for _ in range(2)
    ]
    assert counts == [LoadCounts(1, 1, 0), LoadCounts(0, 2, 0)]
    assert [
        store.read(table).count() for table in (PRODUCTS, SOURCES, PRODUCT_CONFIGS)
    ] == [4, 3, 5]


@pytest.fixture
def backlog_store(make_store):
    """Return a store with rejected feed rows for tin and lead, and an unloaded config sheet row for each."""
    store = make_store(
        config_sheet=[market.sheet_row(1, "Tin"), market.sheet_row(2, "Lead")],
        price_feed=[
            market.make_feed_row(1, "tin", "7", "2025-06-01"),
            market.make_feed_row(2, "Lead", "8", "2025-06-01"),
        ],
    )
    feed.load_feed(store, store.read(PRICE_FEED))
    return store


@pytest.mark.parametrize(
    "after", [PRODUCT_CONFIGS, RAW_PRICES], ids=["configs", "prices"]
)
def test_replay_backlog_recovers_prices_for_new_configs_after_crash(
    backlog_store, after
):
    store = backlog_store
    first_row_df = backlog_store.read(CONFIG_SHEET).filter("sheet_row = 1")
    with pytest.raises(SimulatedCrash):
        sheet.replay_backlog(CrashingStore(store, after), first_row_df)
    sheet.replay_backlog(store, first_row_df)
    new_configs_df = store.read(PRODUCT_CONFIGS.traced).filter("sheet_row = 1")
    assert (
        collect_sorted_rows(store.read(RAW_PRICES), "product_config_id")
        == collect_sorted_rows(new_configs_df, "product_config_id")
        != []
    )
    assert collect_sorted_rows(
        store.read(feed.REJECTED_FEED_ROWS), "product", "rejection"
    ) == [("Lead", "unknown_product")]


def test_replay_backlog_recovers_prices_incrementally(backlog_store):
    sheet_dfs = (
        backlog_store.read(CONFIG_SHEET).filter(f"sheet_row <= {last_row}")
        for last_row in (1, 2, 2)
    )
    recovered = [
        collect_sorted_rows(
            sheet.replay_backlog(backlog_store, sheet_df)[1].inserted, "price_value"
        )
        for sheet_df in sheet_dfs
    ]
    assert recovered == [[(7,)], [(8,)], []]


def test_successful_reload_removes_row_from_rejection_log(backlog_store):
    sheet.load_sheet(
        backlog_store, backlog_store.read(CONFIG_SHEET).filter("sheet_row = 2")
    )
    feed.load_feed(backlog_store, backlog_store.read(PRICE_FEED))
    assert collect_sorted_rows(
        backlog_store.read(feed.REJECTED_FEED_ROWS), "product"
    ) == [("tin",)]


def test_load_currencies_upserts_latest_name_and_preserves_ids(make_store):
    pages = [
        market.make_currency_page(1, EUR="Old", JPY="Yen"),
        market.make_currency_page(2, EUR="New"),
    ]
    store = make_store(landed_pages=pages)
    rates.load_currencies(store)
    currency_rows = collect_sorted_rows(store.read(CURRENCIES))
    assert [row[:3] for row in currency_rows[:3]] == [
        (USD, "USD", "Dollar"),
        (EUR, "EUR", "New"),
        (GBP, "GBP", "Pound"),
    ]
    assert currency_rows[3][1:4] == ("JPY", "Yen", False)
    rates.load_currencies(store)
    assert collect_sorted_rows(store.read(CURRENCIES)) == currency_rows


def test_load_rates_reports_skipped_rows_rejected_pages_and_open_requests(make_store):
    store = make_store(
        exchange_rates=[market.rate(7, "2025-05-02", USD, EUR, 0.5, 0.4, 0.6)],
        landed_pages=[
            market.make_rate_page(
                1, "EUR", ("Friday 2 May 2025", "0.9"), ("Total", "1", "1", "1")
            ),
            market.make_rate_page(2, "JPY", ("Friday 2 May 2025", "150", "149", "151")),
            market.make_rate_page(3, "GBP", html=None),
            market.make_currency_page(4, JPY="Yen"),
        ],
    )
    result = rates.load_rates(store, RUN_DATE)
    assert collect_sorted_rows(
        store.read(EXCHANGE_RATES), "rate_id", "average_rate", "min_rate"
    ) == [(7, 0.9, None)]
    assert collect_sorted_rows(result.skipped_rows, "cells[0]", "outcome") == [
        ("Total", "bad_date")
    ]
    assert collect_sorted_rows(result.refused_pages, "page_id") == [(2,)]
    assert result.open_requests.count() == 377
    unsuccessful_requests = collect_sorted_rows(
        result.open_requests.filter("fetches > 0"), "to_code", "status"
    )
    assert unsuccessful_requests == [("GBP", "failed"), ("JPY", "unusable")]
    assert collect_sorted_rows(rates.load_rates(store, RUN_DATE).rates, "action") == [
        ("unchanged",)
    ]


def test_load_rates_seeds_empty_currency_table(make_store):
    pages = [
        market.make_rate_page(1, "JPY", ("Friday 2 May 2025", "150", "1", "2")),
        market.make_currency_page(2, USD="Dollar", JPY="Yen"),
    ]
    store = make_store(currencies=[], landed_pages=pages)
    assert collect_sorted_rows(
        rates.load_rates(store, RUN_DATE).rates, "average_rate", "action"
    ) == [(150.0, "inserted")]
    assert collect_sorted_rows(store.read(CURRENCIES), "currency_code") == [
        ("JPY",),
        ("USD",),
    ]


def test_quarantine_cascades_to_dependent_rows(spark, make_store, tmp_path):
    source_store = make_store(
        product_configs=[
            market.config(ALPHA_COPPER, ALPHA, COPPER),
            market.config(ALPHA_ZINC, ALPHA, product=99),
        ],
        raw_prices=[
            market.make_raw_price(1, ALPHA_COPPER, "2025-01-01", 1),
            market.make_raw_price(2, ALPHA_ZINC, "2025-01-01", 1),
        ],
        standard_prices=[
            market.make_standard_price(1, ALPHA, COPPER, "2025-01-01", 1, raw_data_id=2)
        ],
    )
    store = PriceStore(spark, tmp_path / "new")
    for _ in range(2):
        warehouse.import_exports(store, source_store.root)
        assert (
            collect_sorted_rows(store.read(RAW_PRICES))
            == collect_sorted_rows(source_store.read(RAW_PRICES))[:1]
        )
    quarantine_tables = map(
        warehouse.quarantine_of, (PRODUCT_CONFIGS, RAW_PRICES, STANDARD_PRICES)
    )
    assert [
        collect_sorted_rows(store.read(table), "inline(broken_references)")
        for table in quarantine_tables
    ] == [
        [("product_id", 99)],
        [("product_config_id", ALPHA_ZINC)],
        [("raw_data_id", 2)],
    ]


def test_schema_mismatch_fails_import_before_any_write(spark, make_store, tmp_path):
    source_store = make_store()
    pq.write_table(pa.table({"product_id": ["1"]}), source_store.export_path(PRODUCTS))
    with pytest.raises(
        ValueError, match="product_id is string, not bigint; product_name is missing"
    ):
        warehouse.import_exports(PriceStore(spark, tmp_path / "new"), source_store.root)
    assert not (tmp_path / "new").exists()


def test_dedupe_archives_duplicates_before_replacing_table(make_store):
    store = make_store(
        standard_prices=[
            market.make_standard_price(i, ALPHA, COPPER, "2025-01-01", i)
            for i in (1, 2, 3)
        ]
    )
    with pytest.raises(SimulatedCrash):
        warehouse.dedupe_standard_prices(
            CrashingStore(store, after=warehouse.REMOVED_STANDARD_PRICES)
        )
    assert store.read(STANDARD_PRICES).count() == 3
    for removed_count in (2, 0):
        assert collect_sorted_rows(
            warehouse.dedupe_standard_prices(store), "standard_id", "copies_removed"
        ) == [(1, removed_count)]
    assert collect_sorted_rows(
        store.read(warehouse.REMOVED_STANDARD_PRICES), "standard_id", "kept_id"
    ) == [(2, 1), (3, 1)]


def test_publish_board_overwrites_previous_board(make_store):
    store = make_store(
        raw_prices=[
            market.make_raw_price(day, ALPHA_COPPER, f"2025-06-{day}", day)
            for day in (10, 17)
        ]
    )
    for day, expected_rows in [(16, [(10, None)]), (17, [(17, 10)])]:
        publish.publish_board(store, date(2025, 6, day))
        assert (
            collect_sorted_rows(
                store.read(publish.PRICE_BOARD), "price_value", "price_7d"
            )
            == expected_rows
        )


def test_comparable_prices_are_normalised_across_units_and_currencies(make_store):
    day = "2025-06-02"
    store = make_store(
        exchange_rates=[market.rate(1, "2025-06-01", USD, EUR, 0.5)],
        raw_prices=[
            market.make_raw_price(1, ALPHA_COPPER, day, 2000),
            market.make_raw_price(2, ALPHA_ZINC, day, 1000),
            market.make_raw_price(3, market.BETA_COPPER, day, 2),
            market.make_raw_price(4, ALPHA_ZINC, "2025-05-31", 1000),
            market.make_raw_price(5, ALPHA_POWER, day, 0),
        ],
    )
    prices_df, exclusions_df = publish.publish_comparable_prices(store)
    assert collect_sorted_rows(prices_df, "usd_per_unit") == [(2.0,)] * 3
    assert collect_sorted_rows(exclusions_df) == [
        ("no_rate", 1),
        ("price_not_positive", 1),
    ]


def test_publish_stated_prices_uses_page_units_and_builds_prompts_for_unanswered_pages(
    make_store,
):
    # The remarks and model responses are synthetic.
    reply = market.reply(
        ("kg", "usd"), TIN=("Tonne", "EUR"), tin=("kg", "GBP"), Lead=("stone", "GBP")
    )
    quotes = [("Tin", "1,000"), ("Zinc", "3"), ("Lead", "4"), ("Iron", "ask")]
    pages = [
        market.make_price_page(
            1,
            "2025-06-02",
            *quotes,
            remarks="Tin in euros per tonne.",
            unit_reply=reply,
        ),
        market.make_price_page(
            2, "2025-06-03", quotes[0], remarks="As before.", unit_reply="Sorry"
        ),
    ]
    store = make_store(
        exchange_rates=[market.rate(1, "2025-06-01", USD, EUR, 0.5)], landed_pages=pages
    )
    prices_df, prompts_df = publish_stated_prices(store)
    assert collect_sorted_rows(
        prices_df, "page_id", "product", "basis", "rate", "usd_per_unit"
    ) == [
        (1, "Lead", "commodity", None, None),
        (1, "Tin", "commodity", 0.5, 2),
        (1, "Zinc", "default", 1, 3),
        (2, "Tin", "none", None, None),
    ]
    ((page_id, prompt),) = collect_sorted_rows(prompts_df)
    assert (
        page_id == 2 and "As before." in prompt and json.dumps(ANSWER_SCHEMA) in prompt
    )


def test_json_records_include_all_fields(make_store, tmp_path):
    store = make_store(
        product_configs=[market.config(2**62 + 1, ALPHA, COPPER, source_url="")]
    )
    write_json_records(store.read(PRODUCT_CONFIGS), str(tmp_path / "records"))
    (record,) = (
        json.loads(path.read_text()) for path in (tmp_path / "records").glob("*.json")
    )
    assert list(record) == PRODUCT_CONFIGS.columns
    assert (
        record["product_config_id"],
        record["source_url"],
        record["location_id"],
    ) == (2**62 + 1, "", None)
