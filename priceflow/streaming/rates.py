"""Streaming upsert of exchange rates from landed rate pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from priceflow.functions.dates import in_date_ranges
from priceflow.jobs.extract import FETCH_ORDER
from priceflow.jobs.rates import (
    validate_rate_rows,
    get_latest_rates,
    log_rate_rejections,
    upsert_rates,
)
from priceflow.operators.together import run_concurrently
from priceflow.sources.landing import read_stream, repartition_for_parsing
from priceflow.sources.measures import build_month_metrics, parse_month_spans
from priceflow.sources.scratch import materialize_with_metrics
from priceflow.sources.store import PriceStore
from priceflow.streaming.runner import MicroBatch, TriggerConfig, start_stream
from priceflow.tables import CURRENCIES, EXCHANGE_RATES, LANDED_PAGES, Table

# Tracks the fetch each rate came from, so that a late-arriving older fetch does not overwrite a newer one.
RATE_FETCHES = Table(
    "rate_fetches",
    "streams",
    """rate_date date, from_currency_id bigint, to_currency_id bigint, fetched_at timestamp_ntz,
    page_id bigint, table_ix int, row_ix int""",
)

_RATE_KEY = list(EXCHANGE_RATES.unique_key)


def _get_latest_fetches(store: PriceStore) -> DataFrame:
    return (
        store.read_or_empty(RATE_FETCHES)
        .groupBy(_RATE_KEY)
        .agg(F.max(F.struct(*FETCH_ORDER)).alias("fetch"))
    )


def start_rate_upsert(
    store: PriceStore, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Upsert rates from every page with known currencies, requested or not, keeping the latest fetch per key."""

    def process_batch(pages_df: DataFrame, batch: MicroBatch) -> None:
        currencies_df = store.read(CURRENCIES)
        validated_df = validate_rate_rows(
            repartition_for_parsing(pages_df), currencies_df
        )
        rates_df, metrics = materialize_with_metrics(
            validated_df, build_month_metrics("rate_date")
        )
        latest_fetches_df = _get_latest_fetches(store).filter(
            in_date_ranges("rate_date", parse_month_spans(metrics))
        )
        is_newer = F.col("fetch").isNull() | (F.struct(*FETCH_ORDER) > F.col("fetch"))
        updates_df = (
            get_latest_rates(rates_df)
            .join(latest_fetches_df, _RATE_KEY, "left")
            .filter(is_newer)
            .drop("fetch")
        )
        append_result, _ = run_concurrently(
            store.spark,
            lambda: store.append(RATE_FETCHES, updates_df, batch.name),
            lambda: log_rate_rejections(
                store, pages_df, rates_df, currencies_df, batch.name
            ),
        )
        if append_result.row_count:
            upsert_rates(store, append_result.rows, batch.name)

    return start_stream(
        store,
        "rate-upsert",
        read_stream(store, LANDED_PAGES, pace.files_per_batch),
        process_batch,
        pace,
    )


def rates_with_origin(store: PriceStore) -> DataFrame:
    """Return exchange rates with their source `page_id`, which is null for rates not loaded by the stream."""
    return store.read(EXCHANGE_RATES).join(
        _get_latest_fetches(store).select(*_RATE_KEY, "fetch.page_id"),
        _RATE_KEY,
        "left",
    )
