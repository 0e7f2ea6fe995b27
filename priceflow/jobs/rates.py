"""Load the currency and exchange-rate tables from landed pages."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.conversion.rates import alias_currencies
from priceflow.functions.dates import utc_now
from priceflow.intake.matching import with_dimension_id
from priceflow.jobs.extract import FETCH_ORDER, PAGE_ROW_KEY
from priceflow.operators.merge import last_per_key, apply_upsert, with_new_ids
from priceflow.operators.together import run_concurrently
from priceflow.pages.rates import (
    RATE_HEADERS,
    extract_currency_options,
    extract_rate_rows,
)
from priceflow.plans.requests import (
    RATE_REQUEST_KEY,
    matches_rate_request,
    with_rate_request_status,
    build_rate_requests,
)
from priceflow.sources.landing import read_pages_for_parsing
from priceflow.sources.scratch import materialize
from priceflow.sources.store import PriceStore
from priceflow.tables import CURRENCIES, EXCHANGE_RATES, LANDED_PAGES, Table

SKIPPED_RATE_ROWS = Table("skipped_rate_rows", "audit", upsert_key=PAGE_ROW_KEY)
REJECTED_RATE_PAGES = Table("refused_rate_pages", "audit", upsert_key=("page_id",))
OPEN_RATE_REQUESTS = Table("open_rate_requests", "audit")


@dataclass(frozen=True)
class RateLoadResult:
    """The rate table with the `action` taken on each row, plus skipped rows, rejected pages and open requests."""

    rates: DataFrame
    skipped_rows: DataFrame
    refused_pages: DataFrame
    open_requests: DataFrame


def overwrite_with_merged(
    store: PriceStore, table: Table, merged: DataFrame, batch: str = ""
) -> DataFrame:
    """Overwrite the table with the result of `apply_upsert`, preserving existing IDs and assigning IDs to new rows."""
    is_changed = F.col("action").isin("inserted", "updated")
    timestamped = merged.withColumn(
        "last_update", F.when(is_changed, utc_now()).otherwise(F.col("last_update"))
    )
    rows_with_ids = with_new_ids(
        timestamped, table.id, store.highest_id(table), table.unique_key
    )
    return store.replace(table, rows_with_ids, batch).rows


def load_currencies(store: PriceStore) -> DataFrame:
    """Upsert currency codes and their latest names from the currency pages. No rows are deleted."""
    latest_rows = last_per_key(
        extract_currency_options(store.read(LANDED_PAGES)),
        ["currency_code"],
        ["fetched_at", "page_id"],
    )
    need_to_scrape = F.when(F.col("action") == "inserted", False).otherwise(
        F.col("need_to_scrape")
    )
    with store.claim(CURRENCIES):
        merged = apply_upsert(
            store.read(CURRENCIES),
            latest_rows,
            CURRENCIES.unique_key,
            ["currency_name"],
        )
        return overwrite_with_merged(
            store, CURRENCIES, merged.withColumn("need_to_scrape", need_to_scrape)
        )


def get_or_seed_currencies(store: PriceStore) -> DataFrame:
    """Return the currency table, seeding it from the currency pages if it is empty."""
    if store.read(CURRENCIES).isEmpty():
        load_currencies(store)
    return store.read(CURRENCIES)


def _with_pair_ids(df: DataFrame, currencies: DataFrame) -> DataFrame:
    for side in ("from", "to"):
        df = with_dimension_id(
            df,
            alias_currencies(currencies, side),
            f"{side}_code",
            f"{side}_currency_id",
        )
    return df


def _is_known_pair() -> Column:
    return F.col("from_currency_id").isNotNull() & F.col("to_currency_id").isNotNull()


def validate_rate_rows(pages: DataFrame, currencies: DataFrame) -> DataFrame:
    """Extract rate rows, add their currency IDs, and keep those where both currencies are known."""
    return _with_pair_ids(extract_rate_rows(pages), currencies).filter(_is_known_pair())


def get_latest_rates(rate_rows: DataFrame) -> DataFrame:
    """Return the most recently fetched valid row for each currency pair and day."""
    valid_rows = rate_rows.filter(F.col("outcome") == "ok").select(
        *EXCHANGE_RATES.unique_key, *FETCH_ORDER, *RATE_HEADERS
    )
    return last_per_key(valid_rows, EXCHANGE_RATES.unique_key, FETCH_ORDER)


def merge_rates(store: PriceStore, incoming: DataFrame) -> DataFrame:
    """Return the rate table merged with the output of `get_latest_rates`, without writing it."""
    return apply_upsert(
        store.read(EXCHANGE_RATES),
        incoming,
        EXCHANGE_RATES.unique_key,
        list(RATE_HEADERS),
    )


def upsert_rates(store: PriceStore, incoming: DataFrame, batch: str = "") -> DataFrame:
    """Upsert the output of `get_latest_rates` and return the rate table with the `action` taken on each row."""
    with store.claim(EXCHANGE_RATES):
        return overwrite_with_merged(
            store, EXCHANGE_RATES, merge_rates(store, incoming), batch
        )


def log_rate_rejections(
    store: PriceStore,
    pages: DataFrame,
    rate_rows: DataFrame,
    currencies: DataFrame,
    batch: str = "",
) -> tuple[DataFrame, DataFrame]:
    """Log and return the invalid rows and the pages rejected for referencing an unknown currency."""
    rate_pages = pages.filter(F.col("page_kind") == "rate").select(
        "page_id", "url", "from_code", "to_code"
    )
    return (
        store.upsert(
            SKIPPED_RATE_ROWS, rate_rows.filter(F.col("outcome") != "ok"), batch
        ).rows,
        store.upsert(
            REJECTED_RATE_PAGES,
            _with_pair_ids(rate_pages, currencies).filter(~_is_known_pair()),
            batch,
        ).rows,
    )


def _stage_requested_rows(store: PriceStore, run_date: date) -> DataFrame:
    pages = read_pages_for_parsing(store).filter(matches_rate_request(run_date))
    return materialize(validate_rate_rows(pages, get_or_seed_currencies(store)))


def preview_rates(store: PriceStore, run_date: date) -> DataFrame:
    """Return the rate table that `load_rates` would produce. Writes to the store only to seed an empty currency table."""
    return merge_rates(store, get_latest_rates(_stage_requested_rows(store, run_date)))


def load_rates(store: PriceStore, run_date: date) -> RateLoadResult:
    """Upsert rates from the pages matching the run's requests. Later fetches overwrite earlier ones."""
    rate_rows = _stage_requested_rows(store, run_date)
    pages = store.read(LANDED_PAGES).filter(matches_rate_request(run_date))
    fulfilled = rate_rows.filter(F.col("outcome") == "ok").withColumnRenamed(
        "page_date", "window_start"
    )
    unfulfilled = with_rate_request_status(
        build_rate_requests(store.spark, run_date), pages
    ).join(
        fulfilled.select(*RATE_REQUEST_KEY).distinct(),
        list(RATE_REQUEST_KEY),
        "left_anti",
    )
    rates, (skipped_rows, rejected_pages), open_requests = run_concurrently(
        store.spark,
        lambda: upsert_rates(store, get_latest_rates(rate_rows)),
        lambda: log_rate_rejections(store, pages, rate_rows, store.read(CURRENCIES)),
        lambda: store.replace(
            OPEN_RATE_REQUESTS, unfulfilled.replace("landed", "unusable", "status")
        ).rows,
    )
    return RateLoadResult(rates, skipped_rows, rejected_pages, open_requests)
