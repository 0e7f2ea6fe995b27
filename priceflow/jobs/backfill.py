"""Backfill a long feed in quarterly batches, using a ledger to resume interrupted runs."""

from collections.abc import Callable
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.functions.dates import date_literal
from priceflow.intake.feed import validate_feed, deduplicate_feed, is_valid
from priceflow.intake.matching import materialize_config_map
from priceflow.jobs.feed import REJECTED_FEED_ROWS
from priceflow.jobs.loads import (
    LoadCounts,
    StagedBatch,
    validation_metrics,
    insert_new_prices,
    report_counts,
)
from priceflow.jobs.logs import update_log
from priceflow.operators.together import run_concurrently
from priceflow.sources.measures import metrics_to_columns, parse_month_spans
from priceflow.sources.scratch import materialize
from priceflow.sources.store import PriceStore
from priceflow.tables import PRICE_FEED, RAW_PRICES, Table

BACKFILL_LEDGER = Table(
    "backfill_ledger",
    "audit",
    "batch_start date, rows_read bigint, inserted bigint, skipped bigint, failed bigint, table_rows bigint",
)


def _stage_pending(store: PriceStore) -> dict[date, StagedBatch]:
    """Stage a batch for each quarter missing from the ledger, oldest first, and log the rejected rows.

    The feed is parsed once and partitioned by quarter, so each batch reads only its own files.
    """
    feed = store.read(PRICE_FEED).withColumn(
        "batch_start", F.trunc(F.to_date("scraped_at"), "quarter")
    )
    pending = feed.join(
        store.read_or_empty(BACKFILL_LEDGER), "batch_start", "left_anti"
    )
    validated = materialize(
        deduplicate_feed(validate_feed(pending, materialize_config_map(store))),
        partition_by="batch_start",
    )
    quarter_metrics, _ = run_concurrently(
        store.spark,
        validated.groupBy("batch_start")
        .agg(*metrics_to_columns(validation_metrics()))
        .collect,
        lambda: update_log(
            store,
            REJECTED_FEED_ROWS,
            validated.filter(~is_valid()).drop("batch_start"),
            validated,
        ),
    )
    return {
        metrics.batch_start: StagedBatch(
            validated.filter(
                validated.batch_start == date_literal(metrics.batch_start)
            ),
            metrics.row_count,
            metrics.failed,
            parse_month_spans(metrics),
        )
        for metrics in sorted(quarter_metrics)
    }


def _build_ledger_entry(
    store: PriceStore, quarter: date, counts: LoadCounts
) -> DataFrame:
    fields = {
        "batch_start": date_literal(quarter),
        "rows_read": sum(asdict(counts).values()),
        **asdict(counts),
    }
    row_count_df = store.read(RAW_PRICES).selectExpr("count(*) AS table_rows")
    return row_count_df.withColumns(
        {name: F.lit(value) for name, value in fields.items()}
    )


def backfill(
    store: PriceStore, on_written: Callable[[date, int], None] | None = None
) -> DataFrame:
    """Load the feed quarters missing from the ledger, oldest first, and return the ledger.

    Each quarter is written under its own batch ID. If a run stops before adding the ledger entry, the next run
    detects that write and counts its rows as inserted, not as duplicates. `on_written` is called between the
    price write and the ledger append, with the quarter and the number of quarters remaining.
    """
    pending = _stage_pending(store)
    for batch_number, (quarter, staged) in enumerate(pending.items(), start=1):
        batch = f"backfill-{quarter}"
        inserted = insert_new_prices(store, staged, ["seq"], batch)
        if on_written:
            on_written(quarter, len(pending) - batch_number)
        counts = report_counts(
            RAW_PRICES, staged.row_count, inserted.row_count, staged.failed
        )
        store.append(
            BACKFILL_LEDGER, _build_ledger_entry(store, quarter, counts), batch
        )
    return store.read_or_empty(BACKFILL_LEDGER)
