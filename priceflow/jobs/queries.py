"""Dry runs of the jobs, exposed as named queries.

Each query runs the real job, including its writes, against a scratch store seeded from the data directory and
returns the job's results. The data directory itself is never modified.
"""

from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceflow.conversion import dollars
from priceflow.conversion.rates import monthly_summary, with_currency_codes
from priceflow.intake.sheet import parse_cells
from priceflow.jobs import (
    backfill,
    daily,
    extract,
    feed,
    publish,
    rates,
    rebuild,
    sheet,
    standardize,
    warehouse,
)
from priceflow.jobs.fetch import replay_pages
from priceflow.jobs.scrape import scrape_sites
from priceflow.pages.rates import RATE_HEADERS
from priceflow.settings import RUN_DATE
from priceflow.sources.scratch import materialize
from priceflow.sources.store import PriceStore
from priceflow.tables import (
    CONFIG_SHEET,
    CURRENCIES,
    PRICE_FEED,
    PRICE_KEY,
    RECORDED_RESPONSES,
    SERIES_KEY,
    SITE_SETTINGS,
    STANDARD_PRICES,
)


def daily_price_extract(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the raw prices inserted by the daily extract, with their source page IDs."""
    inserted = extract.extract_prices(
        PriceStore.trial(spark, data_dir), run_date
    ).load.inserted
    return inserted.select(*PRICE_KEY, "price_value", "product_category", "page_id")


def multi_site_scrape(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the raw prices inserted by scraping all sites using per-site settings and recorded responses."""
    store = PriceStore.trial(spark, data_dir)
    replay = partial(replay_pages, recordings=store.read(RECORDED_RESPONSES))
    inserted = scrape_sites(
        store, run_date, store.read(SITE_SETTINGS), replay
    ).load.inserted
    return inserted.select(*PRICE_KEY, "price_value", "product_category")


def extract_outcome_counts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return per-source counts of planned days, missing days and row outcomes for the daily extract."""
    return extract.extract_prices(
        PriceStore.trial(spark, data_dir), run_date
    ).outcome_counts()


def daily_price_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows inserted by standardizing the stored raw prices."""
    return standardize.standardize_prices(
        PriceStore.trial(spark, data_dir)
    ).inserted.select(
        "raw_data_id",
        "source_id",
        "product_id",
        "product_config_id",
        "location_id",
        "source_date",
        "quantity",
        "unit_id",
        "price_usd",
        "si_price_value",
    )


def daily_price_etl(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the standardized prices inserted by a complete daily run. Newly extracted prices have a `page_id`."""
    result = daily.run_daily(PriceStore.trial(spark, data_dir), run_date)
    lineage = result.extraction.load.inserted.select("raw_data_id", "page_id")
    return result.standardization.inserted.join(lineage, "raw_data_id", "left").select(
        *SERIES_KEY,
        "source_date",
        "product_id",
        "location_id",
        "quantity",
        "unit_id",
        "price_usd",
        "page_id"
    )


def standardize_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-source counts of the raw prices that standardization would insert or exclude, by reason."""
    return standardize.outcome_counts(PriceStore(spark, data_dir))


def other_date_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw prices backfilled from pages for neighbouring days."""
    inserted = extract.backfill_other_dates(PriceStore.trial(spark, data_dir)).inserted
    return inserted.select(*PRICE_KEY, "price_value", "page_id")


def price_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load outcome of each feed row."""
    store = PriceStore.trial(spark, data_dir)
    _, outcomes = feed.load_feed(store, store.read(PRICE_FEED))
    return outcomes


def price_correction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to the raw table from upserting the latest valid feed row per key."""
    store = PriceStore.trial(spark, data_dir)
    changes = feed.apply_corrections(store, store.read(PRICE_FEED))
    return changes.select(*PRICE_KEY, "seq", "action", "old_price", "new_price")


class _InjectedFailure(Exception):
    pass


def price_backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery by failing a backfill just before its last ledger entry and rerunning it. Return the ledger."""

    def fail_before_last_entry(quarter: date, remaining: int) -> None:
        if not remaining:
            raise _InjectedFailure(quarter)

    store = PriceStore.trial(spark, data_dir)
    with suppress(_InjectedFailure):
        backfill.backfill(store, on_written=fail_before_last_entry)
    return backfill.backfill(store)


def config_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load outcome of each spreadsheet row, with the details of inserted configs."""
    store = PriceStore.trial(spark, data_dir)
    load_result = sheet.load_sheet(store, store.read(CONFIG_SHEET))
    inserted = load_result.inserted.select(
        "sheet_row",
        F.lit("inserted").alias("outcome"),
        "source_name",
        "product_name",
        "location_id",
        "input_currency_id",
        "input_unit_id",
        "expected_unit_id",
        "input_quantity",
        "upload_on_pr",
    )
    rejected = load_result.rejected.select(
        "sheet_row", F.col("rejection").alias("outcome")
    )
    return inserted.unionByName(rejected, allowMissingColumns=True)


def dimension_get_or_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products and sources, flagging those newly added from the spreadsheet as `created`."""
    store = PriceStore.trial(spark, data_dir)
    created = sheet.create_dimension_members(
        store, parse_cells(store.read(CONFIG_SHEET))
    )
    products, sources = (
        store.read(table)
        .join(
            created[dimension].select(table.id, F.lit(True).alias("created")),
            table.id,
            "left",
        )
        .select(
            F.lit(dimension), *table.unique_key, table.id, F.col("created").isNotNull()
        )
        for dimension, table in sheet.AUTO_CREATE_DIMENSIONS.items()
    )
    return products.union(sources).toDF(
        "dimension", "member_name", "member_id", "created"
    )


def backlog_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previously rejected prices that load with the spreadsheet's new configs, with each config's `sheet_row`."""
    store = PriceStore.trial(spark, data_dir)
    config_result, price_result = sheet.replay_backlog(store, store.read(CONFIG_SHEET))
    lineage = config_result.inserted.select(
        "product_config_id", "product_key", "sheet_row"
    )
    return price_result.inserted.join(lineage, "product_config_id").select(
        "source_id", "product_key", "price_date", "seq", "price_value", "sheet_row"
    )


def currency_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currency table after a refresh from the currency pages, with the `action` taken on each code."""
    merged = rates.load_currencies(PriceStore.trial(spark, data_dir))
    return merged.select("currency_code", "currency_name", "need_to_scrape", "action")


def exchange_rate_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the rate table after loading the rate pages, with the `action` taken on each currency pair and day."""
    store = PriceStore.trial(spark, data_dir)
    merged_rates = with_currency_codes(
        rates.load_rates(store, run_date).rates, store.read(CURRENCIES)
    )
    return merged_rates.select(
        "from_code", "to_code", "rate_date", *RATE_HEADERS, "action"
    )


def monthly_rate_summary(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarize rates by currency pair and month, combining the stored history with the landed pages."""
    store = PriceStore.trial(spark, data_dir)
    merged_rates = rates.preview_rates(store, run_date)
    return monthly_summary(with_currency_codes(merged_rates, store.read(CURRENCIES)))


def rate_revision_restatement(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the USD prices that loading the rate pages would change."""
    store = PriceStore.trial(spark, data_dir)
    current_usd_prices = dollars.convert_to_usd(*map(store.read, dollars.INPUT_TABLES))
    merged_rates = materialize(rates.preview_rates(store, run_date))
    return dollars.find_restatements(
        current_usd_prices, merged_rates, store.read(CURRENCIES)
    )


def warehouse_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows imported and quarantined for each export."""
    return warehouse.import_exports(PriceStore.trial(spark, data_dir), data_dir)


def standard_price_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized table without duplicates from reruns, with the number removed for each row."""
    deduplicated = warehouse.dedupe_standard_prices(PriceStore.trial(spark, data_dir))
    return deduplicated.select(
        "standard_id",
        *STANDARD_PRICES.unique_key,
        "price_usd",
        "copies_removed",
        "conflicting"
    )


def standard_price_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates, deletes and inserts that reconcile the standardized table with the raw prices."""
    changes = rebuild.rebuild_standard_prices(PriceStore.trial(spark, data_dir))
    return changes.withColumn("old_price", F.col("was.price_usd")).drop(
        "table_version", "was"
    )


def published_price_board(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the board of latest prices for the configs flagged for publication."""
    return publish.publish_board(PriceStore.trial(spark, data_dir), run_date)


def comparable_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices normalized to USD per root unit."""
    prices, _ = publish.publish_comparable_prices(PriceStore.trial(spark, data_dir))
    return prices
