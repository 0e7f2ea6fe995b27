"""Standardize raw prices into one row per source, product, location and day."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from priceflow.conversion.si_units import si_price, with_standard_unit
from priceflow.functions.dates import DateRanges
from priceflow.intake.feed import is_valid
from priceflow.intake.matching import select_sources
from priceflow.jobs.loads import (
    LoadResult,
    StagedBatch,
    report_counts,
    read_overlapping_prices,
)
from priceflow.jobs.logs import update_log
from priceflow.operators.columns import require_columns
from priceflow.operators.together import run_concurrently
from priceflow.sources.measures import build_month_metrics, parse_month_spans
from priceflow.sources.scratch import materialize, materialize_with_metrics
from priceflow.sources.store import PriceStore, WriteResult
from priceflow.tables import (
    PRODUCT_CONFIGS,
    RAW_PRICES,
    SERIES_KEY,
    SOURCES,
    STANDARD_PRICES,
    UNITS,
    Table,
)
from priceflow.views.lookups import with_config

SKIPPED_RAW_PRICES = Table("skipped_raw_prices", "audit", upsert_key=("raw_data_id",))
# Incremental state: each series' attributes and both price table versions as of its last standardization.
STANDARDIZED_SERIES = Table(
    "standardized_series",
    "audit",
    """source_id bigint, product_config_id bigint, product_id bigint, location_id bigint, rejection string,
    raw_version bigint, standard_version bigint""",
    upsert_key=SERIES_KEY,
)

_KEY = STANDARD_PRICES.unique_key
_SERIES_ATTRIBUTES = [*SERIES_KEY, "product_id", "location_id", "rejection"]
_REJECTION_EXPR = """CASE
    WHEN has_source IS NULL OR product_id IS NULL THEN 'no_parent'
    WHEN unit_id IS NULL THEN 'unknown_unit'
END"""


def _with_series_attributes(
    df: DataFrame, configs: DataFrame, sources: DataFrame, units: DataFrame
) -> DataFrame:
    """Add each series' config and standard unit, plus a `rejection` reason if it cannot be standardized."""
    df = df.join(
        sources.selectExpr("source_id", "true AS has_source"), "source_id", "left"
    )
    return with_standard_unit(with_config(df, configs), units).withColumn(
        "rejection", F.expr(_REJECTION_EXPR)
    )


def to_standard_rows(
    raw_prices: DataFrame, configs: DataFrame, sources: DataFrame, units: DataFrame
) -> DataFrame:
    """Map raw prices to the standardized schema, with a `rejection` reason for invalid rows.

    Despite its name, `price_usd` holds the price as quoted, as it does in all stored rows; use
    `priceflow.conversion.dollars` for USD prices.
    """
    require_columns(raw_prices, ["price_value"], "The raw prices")
    require_columns(configs, ["input_unit_id", "input_quantity"], "The configs")
    return (
        _with_series_attributes(raw_prices, configs, sources, units)
        .withColumn("si_price_value", si_price(F.col("factor")))
        .selectExpr(
            "raw_data_id",
            "source_id",
            "product_id",
            "product_config_id",
            "location_id",
            "price_date AS source_date",
            "nullifzero(input_quantity) AS quantity",
            "unit_id",
            "price_value AS price_usd",
            "si_price_value",
            "rejection",
        )
    )


def prepare_standard_rows(store: PriceStore, raw_prices: DataFrame) -> DataFrame:
    return to_standard_rows(
        raw_prices, store.read(PRODUCT_CONFIGS), store.read(SOURCES), store.read(UNITS)
    )


def _group_with_stored(validated: DataFrame, stored: DataFrame) -> GroupedData:
    """Union validated and stored rows and group by key. Stored rows are identified by a null `raw_data_id`.

    Unlike a join, grouping treats null locations as equal and partially aggregates duplicate keys before the shuffle.
    """
    return validated.unionByName(
        stored.select(*_KEY), allowMissingColumns=True
    ).groupBy(*_KEY)


def find_new_rows(validated: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the oldest valid row for each key that is not already stored."""
    valid_rows = validated.filter(is_valid()).drop("rejection")
    oldest_values = (
        F.expr(f"min_by({name}, raw_data_id) AS {name}")
        for name in valid_rows.columns
        if name not in _KEY
    )
    is_new = F.bool_and(F.isnotnull("raw_data_id")).alias("is_new")
    return (
        _group_with_stored(valid_rows, stored)
        .agg(is_new, *oldest_values)
        .filter("is_new")
        .drop("is_new")
    )


def _stage(store: PriceStore, raw_prices: DataFrame) -> StagedBatch:
    count_exprs = {
        "row_count": "count(*)",
        "failed": "count_if(rejection = 'no_parent')",
    }
    metric_exprs = {
        **count_exprs,
        **build_month_metrics("if(rejection IS NULL, source_date, NULL)"),
    }
    rows, metrics = materialize_with_metrics(
        prepare_standard_rows(store, raw_prices), metric_exprs
    )
    return StagedBatch(
        rows, metrics["row_count"], metrics["failed"], parse_month_spans(metrics)
    )


def _load(store: PriceStore, staged: StagedBatch, batch: str = "") -> LoadResult:
    skipped = staged.rows.filter(~is_valid()).select(
        "raw_data_id", *SERIES_KEY, "rejection"
    )

    def insert_new_rows() -> WriteResult:
        with store.claim(STANDARD_PRICES):
            new_rows = find_new_rows(
                staged.rows, read_overlapping_prices(store, STANDARD_PRICES, staged)
            )
            return store.insert(STANDARD_PRICES, new_rows, batch)

    log_skipped = partial(
        update_log, store, SKIPPED_RAW_PRICES, skipped, staged.rows, batch
    )
    inserted, _ = run_concurrently(store.spark, insert_new_rows, log_skipped)
    counts = report_counts(
        STANDARD_PRICES, staged.row_count, inserted.row_count, staged.failed
    )
    return LoadResult(inserted.rows, skipped, counts)


def insert_standard_prices(
    store: PriceStore, raw_prices: DataFrame, batch: str = ""
) -> LoadResult:
    """Standardize and insert raw prices, keeping the oldest row per key. The input is read only once.

    Rows without a source or config count as failed. Rows with an unconvertible unit count as skipped. Both are
    logged with their rejection reason. Duplicates also count as skipped but are not logged.
    """
    return _load(store, _stage(store, raw_prices), batch)


def _get_pending_prices(store: PriceStore, dates: DateRanges | None) -> DataFrame:
    """Return raw prices written since the last complete run, plus all prices of series whose attributes changed."""
    if not store.has(STANDARDIZED_SERIES):
        return store.read(RAW_PRICES, dates)
    saved_series = store.read(STANDARDIZED_SERIES)
    raw_version, standard_version = saved_series.agg(
        F.max("raw_version"), F.max("standard_version")
    ).first()
    if raw_version is None or store.replaced_at(STANDARD_PRICES) > standard_version:
        return store.read(RAW_PRICES, dates)
    current_series = _with_series_attributes(
        saved_series.select(*SERIES_KEY),
        *map(store.read, (PRODUCT_CONFIGS, SOURCES, UNITS)),
    )
    changed_series = materialize(
        current_series.select(_SERIES_ATTRIBUTES).subtract(
            saved_series.select(_SERIES_ATTRIBUTES)
        )
    )
    new_prices = store.read(RAW_PRICES, dates, after=raw_version)
    if changed_series.isEmpty():
        return new_prices
    history = store.read(RAW_PRICES, dates).join(
        changed_series, list(SERIES_KEY), "left_semi"
    )
    return new_prices.join(changed_series, list(SERIES_KEY), "left_anti").unionByName(
        history
    )


def standardize_prices(
    store: PriceStore,
    source_name: str | None = None,
    since: date | None = None,
    full: bool = False,
) -> LoadResult:
    """Insert missing standardized prices for all sources or only `source_name`, as `insert_standard_prices` does.

    Runs are incremental: they process and count only raw prices that are new or may need reprocessing since the last
    complete run. Set `full` after editing a table's files manually. `since` is an inclusive lower bound on price dates.
    """
    dates = (since, date.max) if since else None
    with store.claim(STANDARD_PRICES):
        versions = {
            "raw_version": store.version(RAW_PRICES),
            "standard_version": store.version(STANDARD_PRICES),
        }
        raw_prices = (
            store.read(RAW_PRICES, dates) if full else _get_pending_prices(store, dates)
        )
        if source_name is not None:
            raw_prices = raw_prices.join(
                select_sources(store, source_name), "source_id", "left_semi"
            )
        staged = _stage(store, raw_prices)
        result = _load(store, staged)
        if source_name is None and since is None:
            series = staged.rows.select(_SERIES_ATTRIBUTES).distinct()
            store.upsert(
                STANDARDIZED_SERIES,
                series.withColumns(
                    {name: F.lit(version) for name, version in versions.items()}
                ),
            )
    return result


def outcome_counts(store: PriceStore) -> DataFrame:
    """Return per-source outcome counts for a dry run of standardization."""
    count_exprs = {
        "raw_rows": "count(raw_data_id)",
        "no_parent": "count_if(rejection = 'no_parent')",
        "unknown_unit": "count_if(rejection = 'unknown_unit')",
        "inserted": "bigint(bool_and(raw_data_id IS NOT NULL) AND bool_or(rejection IS NULL))",
    }
    return (
        _group_with_stored(
            prepare_standard_rows(store, store.read(RAW_PRICES)),
            store.read(STANDARD_PRICES),
        )
        .agg(*(F.expr(expr).alias(name) for name, expr in count_exprs.items()))
        .groupBy("source_id")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
        .filter("raw_rows > 0")
        .selectExpr(
            "source_id",
            "raw_rows",
            "no_parent",
            "unknown_unit",
            "raw_rows - no_parent - unknown_unit - inserted AS duplicates",
            "inserted",
            "inserted > 0 AS succeeded",
        )
    )
