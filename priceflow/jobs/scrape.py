"""Scrape multiple sites in one run, from extraction planning to loading the raw prices."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.intake.matching import materialize_config_map
from priceflow.jobs.extract import ExtractResult, load_pages
from priceflow.jobs.fetch import fetch_pages, build_price_page_requests
from priceflow.plans.requests import build_price_requests
from priceflow.plans.windows import plan_extraction_windows
from priceflow.sources.scratch import materialize
from priceflow.sources.store import PriceStore
from priceflow.tables import SOURCES, STANDARD_PRICES, Table

SITE_COUNTS = Table(
    "site_counts",
    "audit",
    "run string, source_id bigint, inserted bigint, skipped bigint, failed bigint, missing_days bigint",
    upsert_key=("run", "source_id"),
)


def scrape_sites(
    store: PriceStore,
    run_date: date,
    sites: DataFrame,
    fetch: Callable[..., DataFrame] = fetch_pages,
    run: str | None = None,
) -> ExtractResult:
    """Plan, fetch and load each source's price pages using its settings row in `sites`.

    Only pages from this `run` are read; its default name is derived from the run date. Rerunning with the same name
    fetches only the remaining pages and stores no duplicate prices. Per-site counts are upserted into `site_counts`.
    """
    run = run or f"scrape-{run_date}"
    windows = materialize(
        plan_extraction_windows(
            store.read(SOURCES), store.read(STANDARD_PRICES), run_date, sites=sites
        )
    )
    pages = fetch(
        store, build_price_page_requests(build_price_requests(windows), sites), run=run
    )
    extraction = load_pages(
        store, windows, pages, materialize_config_map(store), sites=sites
    )
    counts = extraction.outcome_counts().selectExpr(
        "source_id",
        "inserted",
        "unknown_product + duplicates AS skipped",
        "bad_price AS failed",
        "missing_days",
    )
    store.upsert(SITE_COUNTS, counts.withColumn("run", F.lit(run)))
    return extraction
