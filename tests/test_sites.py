"""Tests for loading synthetic sites with different start dates, request settings and column headers in one run."""

from datetime import date
from functools import partial

import pytest

from priceflow.cli import main
from priceflow.jobs import extract, fetch, scrape
from priceflow.tables import LANDED_PAGES, RAW_PRICES, RECORDED_RESPONSES, SITE_SETTINGS
from tests import market
from tests.market import ALPHA, ALPHA_COPPER, BETA, BETA_COPPER
from tests.support import SimulatedCrash, CrashingStore, collect_sorted_rows

ALPHA_PAGE = market.render_html_table(
    ("Commodity", "Sectors", "06-30"),
    ("Copper", "Metals", "1"),
    ("Zinc", "Metals", "ask"),
)
# "Commodity" is the product header on Alpha but the category header on Beta.
BETA_PAGE = market.render_html_table(
    ("Commodity", "Ware", "06-30"), ("Metalle", "Copper", "2"), ("Metalle", "Tin", "3")
)
EXPECTED_PRICES = [(ALPHA_COPPER, 1, "Metals"), (BETA_COPPER, 2, "Metalle")]


@pytest.fixture
def store(make_store):
    beta_settings = {
        "method": "post",
        "product_header": "Ware",
        "category_header": "Commodity",
    }
    return make_store(
        sources=[
            {
                "source_id": source_id,
                "source_name": name,
                "web_config": {"base_url": f"https://{name}/REPLACEDATEHERE"},
            }
            for source_id, name in {ALPHA: "a.example", BETA: "b.example"}.items()
        ],
        site_settings=[
            {"source_id": ALPHA, "first_date": "2025-06-29"},
            {"source_id": BETA, "first_date": "2025-06-30", **beta_settings},
        ],
        recorded_responses=[
            market.recorded(
                1, "https://a.example/2025-0630", 200, ALPHA_PAGE, try_no=2
            ),
            market.recorded(
                2, "https://b.example/2025-0630", 200, BETA_PAGE, method="POST"
            ),
            market.recorded(3, "https://b.example/2025-0630", 405),
        ],
        landed_pages=[
            market.make_price_page(1, "2025-06-30", html=ALPHA_PAGE),
            market.make_price_page(2, "2025-06-30", html=BETA_PAGE, source=BETA),
        ],
    )


def read_stored_prices(store) -> list[tuple]:
    return collect_sorted_rows(
        store.read(RAW_PRICES), "product_config_id", "price_value", "product_category"
    )


@pytest.mark.parametrize(
    "command", ["daily --mode extract --run-date 2025-06-30", "stream page-load"]
)
def test_landed_pages_are_parsed_with_site_specific_headers(store, command):
    main([store.root, *command.split(), "--site-settings"])
    assert read_stored_prices(store) == EXPECTED_PRICES


def test_scrape_records_fetch_attempts_and_reports_counts_per_site(store):
    main([store.root, "scrape", "--recorded", "--run-date", "2025-06-30"])
    assert read_stored_prices(store) == EXPECTED_PRICES
    assert collect_sorted_rows(store.read(scrape.SITE_COUNTS).drop("run")) == [
        (ALPHA, 1, 0, 1, 1),
        (BETA, 1, 1, 0, 0),
    ]
    assert collect_sorted_rows(
        store.read(extract.MISSING_DAYS), "day(request_date)", "reason"
    ) == [(29, "fetch_failed")]
    rejected_rows = collect_sorted_rows(
        store.read(extract.REJECTED_PAGE_ROWS), "product", "rejection"
    )
    assert rejected_rows == [("Tin", "unknown_product"), ("Zinc", "bad_price")]


@pytest.mark.parametrize("after", [LANDED_PAGES, RAW_PRICES], ids=["pages", "prices"])
def test_scrape_resumes_after_crash_without_duplicate_requests_or_prices(store, after):
    replay = partial(fetch.replay_pages, recordings=store.read(RECORDED_RESPONSES))
    run_scrape = partial(
        scrape.scrape_sites,
        run_date=date(2025, 6, 30),
        sites=store.read(SITE_SETTINGS),
        fetch=replay,
    )
    with pytest.raises(SimulatedCrash):
        run_scrape(CrashingStore(store, after))
    run_scrape(store)
    assert read_stored_prices(store) == EXPECTED_PRICES
    assert store.read(LANDED_PAGES).filter("page_id > 2").count() == 3 + 2 + 1
