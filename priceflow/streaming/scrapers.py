"""Scraper monitoring: feed data quality metrics and sessionization of scrape runs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from priceflow.functions.dates import (
    DateRanges,
    in_date_ranges,
    hour_start,
    time_bucket,
)
from priceflow.functions.text import name_key
from priceflow.intake.feed import REJECTION_RULES, validate_feed, deduplicate_feed
from priceflow.intake.matching import materialize_config_map
from priceflow.sources.landing import read_stream
from priceflow.sources.measures import (
    metrics_to_columns,
    build_date_span_metrics,
    parse_date_span,
)
from priceflow.sources.scratch import materialize, materialize_with_metrics
from priceflow.sources.store import PriceStore
from priceflow.streaming.runner import MicroBatch, TriggerConfig, start_stream
from priceflow.tables import PRICE_FEED, Table

COUNTED_ROWS = Table("counted_rows", "streams", "seq bigint")
FEED_HEALTH = Table(
    "feed_health",
    "streams",
    """source_id bigint, window_start timestamp_ntz, feed_rows bigint, valid_rows bigint, bad_date bigint,
    unknown_product bigint, bad_price bigint""",
    dated_by="window_start",
    upsert_key=("source_id", "window_start"),
)
# `scraped_on` exists because data skipping works on date columns but not on timestamp_ntz.
SCRAPED_ROWS = Table(
    "scraped_rows",
    "streams",
    "seq bigint, source_id bigint, scraped_at timestamp_ntz, scraped_on date, product_key string",
)
SCRAPE_RUNS = Table(
    "scrape_runs",
    "streams",
    "source_id bigint, run_start timestamp_ntz, run_end timestamp_ntz, feed_rows bigint, product_count bigint",
    dated_by="run_start",
    upsert_key=("source_id", "run_start"),
)

SESSION_GAP = timedelta(minutes=30)
# Nearly every source has a run within this lookback window. Older runs are read only for those that do not.
_DEFAULT_LOOKBACK = timedelta(days=31)


def _record_unseen_rows(
    store: PriceStore, seen_table: Table, df: DataFrame, batch: MicroBatch
) -> DataFrame:
    """Deduplicate rows within and across batches, append the new ones to `seen_table` and return them.

    The lookup is limited to the batch's `seq` range, so file statistics prune the scan to recent files.
    """
    df = deduplicate_feed(df)
    if not batch.is_first:
        df, metrics = materialize_with_metrics(
            df, {"lowest": "min(seq)", "highest": "max(seq)"}
        )
        seen_df = store.read(seen_table).filter(
            F.col("seq").between(metrics["lowest"], metrics["highest"])
        )
        df = df.join(seen_df, "seq", "left_anti")
    return store.append(seen_table, df, batch.name).rows


def _compute_hourly_totals(store: PriceStore, batch_counts_df: DataFrame) -> DataFrame:
    """Return the stored counts plus the batch's counts for each source and hour present in the batch."""
    key_columns = list(FEED_HEALTH.upsert_key)
    batch_counts_df, metrics = materialize_with_metrics(
        batch_counts_df, build_date_span_metrics("window_start")
    )
    existing_df = store.read(FEED_HEALTH, parse_date_span(metrics)).join(
        batch_counts_df, key_columns, "left_semi"
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in batch_counts_df.columns
        if name not in key_columns
    )
    return batch_counts_df.unionByName(existing_df).groupBy(key_columns).agg(*sum_exprs)


def start_feed_health(
    store: PriceStore, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Start a stream that counts valid and rejected rows per source and scrape hour."""
    key_columns = FEED_HEALTH.upsert_key
    count_exprs = {
        "feed_rows": "count(*)",
        "valid_rows": "count_if(rejection IS NULL)",
        **{reason: f"count_if(rejection = '{reason}')" for reason in REJECTION_RULES},
    }

    def process_batch(feed_df: DataFrame, batch: MicroBatch) -> None:
        validated_df = validate_feed(feed_df, materialize_config_map(store)).withColumn(
            "window_start", hour_start(F.col("scraped_at"))
        )
        new_rows_df = _record_unseen_rows(
            store,
            COUNTED_ROWS,
            validated_df.select("seq", *key_columns, "rejection"),
            batch,
        )
        batch_counts_df = new_rows_df.groupBy(*key_columns).agg(
            *metrics_to_columns(count_exprs)
        )
        store.upsert(
            FEED_HEALTH,
            (
                batch_counts_df
                if batch.is_first
                else _compute_hourly_totals(store, batch_counts_df)
            ),
            batch.name,
        )

    return start_stream(
        store,
        "feed-health",
        read_stream(store, PRICE_FEED, pace.files_per_batch),
        process_batch,
        pace,
    )


def scrape_runs(df: DataFrame, max_pause: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each source's rows into runs, splitting on gaps longer than `max_pause`.

    Rows in the same `max_pause`-wide time bucket always belong to the same run. Gaps are therefore detected between
    buckets, whose count is bounded by the time range, which avoids sorting all of a source's rows in one task.
    """
    bucketed_df = df.withColumn(
        "slot", time_bucket(F.col("scraped_at"), max(max_pause, timedelta.resolution))
    )
    source_window = Window.partitionBy("source_id").orderBy("slot")
    is_same_run = F.col("first") - F.lag("last").over(source_window) <= max_pause
    bucket_runs_df = (
        bucketed_df.groupBy("source_id", "slot")
        .agg(F.min("scraped_at").alias("first"), F.max("scraped_at").alias("last"))
        .withColumn("opening", F.when(is_same_run, None).otherwise(F.col("first")))
        .select(
            "source_id", "slot", F.max("opening").over(source_window).alias("run_start")
        )
    )
    return (
        bucketed_df.join(materialize(bucket_runs_df), ["slot", "source_id"])
        .groupBy("source_id", "run_start")
        .agg(
            F.max("scraped_at").alias("run_end"),
            F.count("*").alias("feed_rows"),
            F.count_distinct(F.nullif("product_key", F.lit(""))).alias("product_count"),
        )
    )


def _read_nearby_runs(store: PriceStore, spans_df: DataFrame) -> DataFrame:
    """Join each source's time span to its stored runs, looking back at least to a run starting at or before `first`."""
    spans_df, metrics = materialize_with_metrics(
        spans_df, build_date_span_metrics("first")
    )
    cutoff_date = (
        max(parse_date_span(metrics)[0], date.min + 2 * _DEFAULT_LOOKBACK)
        - _DEFAULT_LOOKBACK
    )
    recent_df = known_runs(store, (cutoff_date, date.max)).join(spans_df, "source_id")
    unmatched_df = materialize(
        spans_df.join(recent_df.filter("run_start <= first"), "source_id", "left_anti")
    )
    return recent_df.unionByName(
        known_runs(store, (date.min, cutoff_date - timedelta(days=1))).join(
            unmatched_df, "source_id"
        )
    )


def _compute_run_changes(
    store: PriceStore, new_rows_df: DataFrame, max_pause: timedelta
) -> DataFrame:
    """Return the runs that new rows create, extend or merge, plus tombstones (null counts) for superseded runs."""
    span_exprs = (F.min("run_start").alias("first"), F.max("run_end").alias("last"))
    events_df = new_rows_df.select(
        "source_id",
        F.col("scraped_at").alias("run_start"),
        F.col("scraped_at").alias("run_end"),
    )
    is_within_gap = (F.col("run_end") + max_pause >= F.col("first")) & (
        F.col("run_start") - max_pause <= F.col("last")
    )
    spans_df = events_df.groupBy("source_id").agg(*span_exprs)
    affected_runs_df = (
        _read_nearby_runs(store, spans_df)
        .filter(is_within_gap)
        .select(events_df.columns)
    )
    recompute_spans_df = (
        events_df.union(affected_runs_df).groupBy("source_id").agg(*span_exprs)
    )
    recompute_spans_df, metrics = materialize_with_metrics(
        recompute_spans_df, build_date_span_metrics("first", "last")
    )
    scraped_df = store.read(SCRAPED_ROWS).filter(
        in_date_ranges("scraped_on", parse_date_span(metrics))
    )
    scraped_df = scraped_df.join(recompute_spans_df, "source_id").filter(
        F.col("scraped_at").between(F.col("first"), F.col("last"))
    )
    runs_df = scrape_runs(scraped_df.select(SCRAPED_ROWS.columns), max_pause)
    return runs_df.join(
        affected_runs_df.drop("run_end"), list(SCRAPE_RUNS.upsert_key), "full"
    )


def start_scrape_runs(
    store: PriceStore,
    pace: TriggerConfig = TriggerConfig(),
    max_pause: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain `scrape_runs` incrementally. Each batch recomputes only runs within `max_pause` of its time span."""

    def process_batch(feed_df: DataFrame, batch: MicroBatch) -> None:
        scraped_df = feed_df.withColumns(
            {"scraped_on": F.to_date("scraped_at"), "product_key": name_key("product")}
        )
        new_rows_df = _record_unseen_rows(
            store, SCRAPED_ROWS, scraped_df.select(SCRAPED_ROWS.columns), batch
        )
        changes_df = (
            scrape_runs(new_rows_df, max_pause)
            if batch.is_first
            else _compute_run_changes(store, new_rows_df, max_pause)
        )
        store.upsert(SCRAPE_RUNS, changes_df, batch.name)

    return start_stream(
        store,
        "scrape-runs",
        read_stream(store, PRICE_FEED, pace.files_per_batch),
        process_batch,
        pace,
    )


def known_runs(store: PriceStore, dates: DateRanges | None = None) -> DataFrame:
    """Return the current runs, excluding tombstones for runs that late-arriving rows merged into others."""
    return store.read_or_empty(SCRAPE_RUNS, dates).dropna(subset=["feed_rows"])
