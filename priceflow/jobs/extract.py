"""Extract raw prices from landed price pages."""

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.intake.feed import validate_page_rows
from priceflow.intake.matching import select_sources, materialize_config_map
from priceflow.jobs.loads import LoadResult, StagedBatch, load_raw_prices, stage
from priceflow.jobs.logs import update_log
from priceflow.operators.together import run_concurrently
from priceflow.pages.prices import extract_other_date_rows, price_rows
from priceflow.pages.tables import PRICE_LAYOUT, TableLayout
from priceflow.plans.sites import HEADER_SETTINGS, with_site_settings
from priceflow.plans.windows import plan_extraction_windows, planned_days
from priceflow.settings import FIRST_PRICE_DATE
from priceflow.sources.landing import repartition_for_parsing
from priceflow.sources.measures import build_date_span_metrics, parse_date_span
from priceflow.sources.scratch import materialize_with_metrics
from priceflow.sources.store import PriceStore
from priceflow.tables import LANDED_PAGES, STANDARD_PRICES, Table

PAGE_ROW_KEY = ("page_id", "table_ix", "row_ix")
FETCH_ORDER = ("fetched_at", *PAGE_ROW_KEY)

REJECTED_PAGE_ROWS = Table("rejected_page_rows", "audit", upsert_key=PAGE_ROW_KEY)
REJECTED_PAGE_CELLS = Table(
    "rejected_page_cells", "audit", upsert_key=(*PAGE_ROW_KEY, "col_ix")
)
MISSING_DAYS = Table("missing_days", "audit", upsert_key=("source_id", "request_date"))

_USABLE_PAGE_FILTER = "status = 'ok'"


@dataclass(frozen=True)
class ExtractResult:
    """A run's extraction windows, parsed page rows, load result, and planned days without a usable page."""

    windows: DataFrame
    page_rows: DataFrame
    load: LoadResult
    missing_days: DataFrame

    def outcome_counts(self) -> DataFrame:
        """Count planned days, missing days, and page rows by outcome for each source."""
        count_dfs = (
            self.windows.selectExpr(
                "source_id", "'planned_days' AS counted_as", "day_count AS number"
            ),
            self.missing_days.selectExpr("source_id", "'missing_days'", "1"),
            self.page_rows.selectExpr("source_id", "coalesce(rejection, 'valid')", "1"),
            self.load.inserted.selectExpr("source_id", "'inserted'", "1"),
        )
        return (
            reduce(DataFrame.union, count_dfs)
            .groupBy("source_id")
            .pivot(
                "counted_as",
                [
                    "planned_days",
                    "missing_days",
                    "unknown_product",
                    "bad_price",
                    "inserted",
                    "valid",
                ],
            )
            .sum("number")
            .fillna(0)
            .withColumn("duplicates", F.col("valid") - F.col("inserted"))
            .drop("valid")
        )


def _prepare_for_parsing(pages: DataFrame, sites: DataFrame | None) -> DataFrame:
    return repartition_for_parsing(with_site_settings(pages, sites, *HEADER_SETTINGS))


def stage_pages(
    pages: DataFrame,
    config_map: DataFrame,
    layout: TableLayout,
    sites: DataFrame | None = None,
) -> tuple[StagedBatch, DataFrame]:
    """Return the staged rows of usable price pages, and the `status` of all pages (at least one row per page)."""
    rows = price_rows(_prepare_for_parsing(pages, sites), layout, keep_unusable=True)
    staged = stage(validate_page_rows(rows, config_map), counted=_USABLE_PAGE_FILTER)
    statuses = staged.rows.select("page_id", "source_id", "price_date", "status")
    return (
        staged._replace(rows=staged.rows.filter(_USABLE_PAGE_FILTER).drop("status")),
        statuses,
    )


def _filter_planned_pages(pages: DataFrame, windows: DataFrame) -> DataFrame:
    join_condition = (pages.source_id == windows.source_id) & F.expr(
        "page_date BETWEEN start_date AND end_date"
    )
    return pages.join(windows, join_condition, "left_semi")


def _find_missing_days(windows: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return planned days without a usable page. `reason` is the status of the day's latest page, or `not_landed`."""
    daily_statuses = (
        statuses.distinct()
        .groupBy("source_id", F.col("price_date").alias("request_date"))
        .agg(
            F.bool_or(F.expr(_USABLE_PAGE_FILTER)).alias("usable"),
            F.max_by("status", "page_id").alias("status"),
        )
    )
    return (
        planned_days(windows)
        .join(daily_statuses, ["source_id", "request_date"], "left")
        .filter("usable IS NOT TRUE")
        .selectExpr(
            "source_id", "request_date", "coalesce(status, 'not_landed') AS reason"
        )
    )


def load_pages(
    store: PriceStore,
    windows: DataFrame,
    pages: DataFrame,
    config_map: DataFrame,
    layout: TableLayout = PRICE_LAYOUT,
    sites: DataFrame | None = None,
) -> ExtractResult:
    """Insert new prices from the pages of the given windows and update the missing-days log."""
    staged, statuses = stage_pages(pages, config_map, layout, sites)
    missing_days = _find_missing_days(windows, statuses)
    load_result, _ = run_concurrently(
        store.spark,
        lambda: load_raw_prices(store, staged, FETCH_ORDER, REJECTED_PAGE_ROWS),
        lambda: update_log(store, MISSING_DAYS, missing_days, planned_days(windows)),
    )
    return ExtractResult(windows, staged.rows, load_result, missing_days)


def extract_prices(
    store: PriceStore,
    run_date: date,
    source_name: str | None = None,
    layout: TableLayout = PRICE_LAYOUT,
    first_date: date = FIRST_PRICE_DATE,
    sites: DataFrame | None = None,
) -> ExtractResult:
    """Plan an extraction window for each source, or only `source_name`, and insert new prices from its pages.

    Prices are deduplicated per config and day, keeping the earliest fetch, and existing prices are never
    updated. Invalid rows and pages are logged with a reason and do not block the load. Per-source
    settings in `sites` override `layout` and `first_date`.
    """
    sources = select_sources(store, source_name)
    planned_windows = plan_extraction_windows(
        sources, store.read(STANDARD_PRICES), run_date, first_date, sites
    )
    (windows, metrics), config_map = run_concurrently(
        store.spark,
        lambda: materialize_with_metrics(
            planned_windows, build_date_span_metrics("start_date", "end_date")
        ),
        lambda: materialize_config_map(store),
    )
    pages = _filter_planned_pages(
        store.read(LANDED_PAGES, parse_date_span(metrics)), windows
    )
    return load_pages(store, windows, pages, config_map, layout, sites)


def backfill_other_dates(
    store: PriceStore,
    layout: TableLayout = PRICE_LAYOUT,
    sites: DataFrame | None = None,
) -> LoadResult:
    """Backfill missing raw prices from page columns that list a neighbouring day's prices."""
    pages = _prepare_for_parsing(store.read(LANDED_PAGES), sites)
    cells, config_map = run_concurrently(
        store.spark,
        lambda: extract_other_date_rows(pages, layout),
        lambda: materialize_config_map(store),
    )
    staged = stage(validate_page_rows(cells, config_map))
    return load_raw_prices(store, staged, (*FETCH_ORDER, "col_ix"), REJECTED_PAGE_CELLS)
