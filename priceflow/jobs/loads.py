"""Shared load helpers: result types, staging, and the first-write-wins insert into the raw price table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.functions.dates import DateRanges
from priceflow.intake.feed import is_valid
from priceflow.jobs.logs import update_log
from priceflow.operators.merge import get_rows_to_insert
from priceflow.operators.together import run_concurrently
from priceflow.sources.measures import Metrics, build_month_metrics, parse_month_spans
from priceflow.sources.scratch import materialize, materialize_with_metrics
from priceflow.sources.store import PriceStore, WriteResult
from priceflow.tables import PRICE_KEY, RAW_PRICES, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadCounts:
    """Counts of rows that were inserted, skipped (well-formed but not needed), or failed validation."""

    inserted: int
    skipped: int
    failed: int

    @property
    def succeeded(self) -> bool:
        """Whether the load inserted at least one row."""
        return self.inserted > 0


@dataclass(frozen=True)
class LoadResult:
    """The `inserted` and `rejected` rows of a load, with its row counts."""

    inserted: DataFrame
    rejected: DataFrame
    counts: LoadCounts


class StagedBatch(NamedTuple):
    """Rows materialized after validation, with total and failed counts and the date ranges of the valid rows."""

    rows: DataFrame
    row_count: int
    failed: int
    dates: DateRanges


def report_counts(
    table: Table, row_count: int, inserted: int, failed: int
) -> LoadCounts:
    counts = LoadCounts(inserted, row_count - inserted - failed, failed)
    log.info(
        "%s: %d inserted, %d skipped, %d failed",
        table.name,
        counts.inserted,
        counts.skipped,
        counts.failed,
    )
    return counts


def validation_metrics(counted: str = "true") -> Metrics:
    """Build the count and date-range metrics for validated rows. Unknown products count as skipped, not failed."""
    return {
        "row_count": f"count_if({counted})",
        "failed": f"count_if({counted} AND rejection <> 'unknown_product')",
        **build_month_metrics("if(rejection IS NULL, price_date, NULL)"),
    }


def stage(validated: DataFrame, counted: str = "true") -> StagedBatch:
    """Materialize `validate_prices` output to avoid reparsing. Only rows matching `counted` are included in the counts."""
    rows, metrics = materialize_with_metrics(validated, validation_metrics(counted))
    return StagedBatch(
        rows, metrics["row_count"], metrics["failed"], parse_month_spans(metrics)
    )


def read_overlapping_prices(
    store: PriceStore, table: Table, staged: StagedBatch
) -> DataFrame:
    """Read existing prices that may share a key with a staged row, using the batch's date range per source and month.

    Other months are pruned, and other sources and days are filtered out before any shuffle by key.
    """
    day = F.col(table.dated_by)
    month = F.trunc(day, "month")
    bounds = staged.rows.filter(is_valid()).groupBy(
        F.col("source_id").alias("source"), month.alias("month")
    )
    bounds = materialize(
        bounds.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    )
    join_conditions = [
        F.col("source_id") == bounds.source,
        month == bounds.month,
        day.between(F.col("first"), F.col("last")),
    ]
    return store.read(table, staged.dates).join(bounds, join_conditions, "left_semi")


def insert_new_prices(
    store: PriceStore,
    staged: StagedBatch,
    order_by: Sequence[str],
    batch: str = "",
    stream: str | None = None,
) -> WriteResult:
    """Insert the first valid row, sorted by `order_by`, for each key not already in the raw table.

    The `order_by` columns and the `stream` name, if given, are stored with each price for lineage.
    """
    valid_rows = staged.rows.filter(is_valid()).select(
        *PRICE_KEY, "price_value", "product_category", *order_by
    )
    with store.claim(RAW_PRICES):
        new_rows = get_rows_to_insert(
            valid_rows,
            read_overlapping_prices(store, RAW_PRICES, staged),
            PRICE_KEY,
            order_by,
        )
        return store.insert(
            RAW_PRICES,
            new_rows.withColumn("stream", F.lit(stream)) if stream else new_rows,
            batch,
        )


def load_raw_prices(
    store: PriceStore,
    staged: StagedBatch,
    order_by: Sequence[str],
    rejection_log: Table,
    batch: str = "",
    stream: str | None = None,
) -> LoadResult:
    """Run `insert_new_prices` and report counts. Add rejected rows to `rejection_log` and remove those now valid."""
    rejected = staged.rows.filter(~is_valid())
    inserted, _ = run_concurrently(
        store.spark,
        lambda: insert_new_prices(store, staged, order_by, batch, stream),
        lambda: update_log(store, rejection_log, rejected, staged.rows, batch),
    )
    return LoadResult(
        inserted.rows,
        rejected,
        report_counts(RAW_PRICES, staged.row_count, inserted.row_count, staged.failed),
    )
