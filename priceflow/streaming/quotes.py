"""Streams over scraped quotes that track each series' current price and alert on large price changes."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from priceflow.analytics.series import series_window, filter_positive_prices
from priceflow.functions.dates import DateRanges
from priceflow.intake.feed import validate_feed, is_valid
from priceflow.intake.matching import materialize_config_map
from priceflow.sources.landing import read_stream
from priceflow.sources.scratch import materialize
from priceflow.sources.store import PriceStore, WriteResult
from priceflow.streaming.runner import MicroBatch, TriggerConfig, start_stream
from priceflow.tables import MONEY, PRICE_FEED, PRICE_KEY, SERIES_KEY, Table

_QUOTE_SCHEMA = f"source_id bigint, product_config_id bigint, price_date date, seq bigint, price_value {MONEY}"
CURRENT_PRICES = Table(
    "current_prices",
    "streams",
    f"{_QUOTE_SCHEMA}, last_scraped_at timestamp_ntz",
    upsert_key=SERIES_KEY,
)
ALERT_QUOTES = Table("alert_quotes", "streams", _QUOTE_SCHEMA, dated_by="price_date")
PRICE_ALERTS = Table(
    "price_alerts",
    "streams",
    f"""source_id bigint, product_config_id bigint, price_date date, price_value {MONEY}, previous_date date,
    previous_price {MONEY}, direction string""",
    dated_by="price_date",
    upsert_key=PRICE_KEY,
)

# The previous quote is almost always within this window. Older quotes are read only for series where it isn't.
_DEFAULT_LOOKBACK = timedelta(days=31)


def start_current_prices(
    store: PriceStore, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Maintain each series' last scrape time and the first price received for its latest date.

    The target table serves as the state: each batch is merged idempotently into the rows of its series.
    State is therefore limited to one row per configured series, and none for names that match no config.
    """
    latest_quote = F.max_by(
        F.struct("price_date", "seq", "price_value"),
        F.struct("price_date", F.bitwise_not("seq")),
    )

    def get_latest_quotes(quotes: DataFrame) -> DataFrame:
        latest_df = quotes.groupBy(*SERIES_KEY).agg(
            latest_quote.alias("quote"),
            F.max("last_scraped_at").alias("last_scraped_at"),
        )
        return latest_df.select(*SERIES_KEY, "quote.*", "last_scraped_at")

    def process_batch(feed: DataFrame, batch: MicroBatch) -> None:
        valid_df = validate_feed(feed, materialize_config_map(store)).filter(is_valid())
        incoming_df = materialize(
            get_latest_quotes(
                valid_df.withColumnRenamed("scraped_at", "last_scraped_at")
            )
        )
        existing_df = store.read_or_empty(CURRENT_PRICES).join(
            incoming_df, list(SERIES_KEY), "left_semi"
        )
        store.upsert(
            CURRENT_PRICES,
            get_latest_quotes(incoming_df.unionByName(existing_df)),
            batch.name,
        )

    return start_stream(
        store,
        "current-prices",
        read_stream(store, PRICE_FEED, pace.files_per_batch),
        process_batch,
        pace,
    )


def detect_large_price_changes(quotes: DataFrame, min_percent: Decimal) -> DataFrame:
    """Return the quotes that changed by at least `min_percent` percent from the previous quote in their series."""
    window = series_window()
    price = F.col("price_value")
    previous_price = F.col("previous_price")
    return (
        quotes.select(
            *PRICE_KEY,
            price,
            F.lag("price_date").over(window).alias("previous_date"),
            F.lag(price).over(window).alias("previous_price"),
        )
        .filter(
            F.abs(price - previous_price) * 100 >= previous_price * F.lit(min_percent)
        )
        .withColumn("direction", F.when(price > previous_price, "up").otherwise("down"))
    )


def _deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    first_price = F.min_by("price_value", "seq").alias("price_value")
    return quotes.groupBy(*PRICE_KEY).agg(F.min("seq").alias("seq"), first_price)


def _compute_alert_changes(
    store: PriceStore, new_quotes: WriteResult, min_percent: Decimal
) -> DataFrame:
    """Return the alerts to upsert for the new quotes. A null `direction` marks an alert as retracted."""
    series_key = list(SERIES_KEY)

    def filter_from_first_change(df: DataFrame, lookback_days: int = 0) -> DataFrame:
        is_in_range = F.date_add("price_date", lookback_days) >= F.col("first_change")
        return (
            df.join(affected_series, series_key)
            .filter(is_in_range)
            .drop("first_change")
        )

    first_date, _ = new_quotes.dates
    lookback_start = max(first_date, date.min + _DEFAULT_LOOKBACK) - _DEFAULT_LOOKBACK
    affected_series = new_quotes.rows.groupBy(series_key).agg(
        F.min("price_date").alias("first_change")
    )
    recent_quotes = filter_from_first_change(
        store.read(ALERT_QUOTES, (lookback_start, date.max)), _DEFAULT_LOOKBACK.days
    )
    recent_quotes = materialize(
        filter_positive_prices(_deduplicate_quotes(recent_quotes))
    )
    prior_quotes = recent_quotes.join(affected_series, series_key).filter(
        "price_date < first_change"
    )
    series_without_prior = materialize(
        affected_series.join(prior_quotes, series_key, "left_anti")
    )
    older_quotes = (
        store.read(ALERT_QUOTES)
        .join(series_without_prior, series_key)
        .filter("price_date < first_change")
    )
    expected_alerts = filter_from_first_change(
        detect_large_price_changes(
            recent_quotes.unionByName(
                filter_positive_prices(_deduplicate_quotes(older_quotes))
            ),
            min_percent,
        )
    )
    active_alerts = filter_from_first_change(
        standing_alerts(store, (first_date, date.max))
    )
    value_columns = [name for name in PRICE_ALERTS.columns if name not in PRICE_KEY]
    return (
        expected_alerts.join(
            active_alerts.select(
                *PRICE_KEY, F.struct(*value_columns).alias("standing")
            ),
            list(PRICE_KEY),
            "full",
        )
        .filter(~F.col("standing").eqNullSafe(F.struct(*value_columns)))
        .drop("standing")
    )


def start_price_alerts(
    store: PriceStore,
    pace: TriggerConfig = TriggerConfig(),
    min_percent: Decimal = Decimal(10),
) -> StreamingQuery:
    """Maintain alerts from `detect_large_price_changes`. Late quotes are ordered by date and may add or retract alerts."""

    def process_batch(feed: DataFrame, batch: MicroBatch) -> None:
        quotes = _deduplicate_quotes(
            validate_feed(feed, materialize_config_map(store)).filter(is_valid())
        )
        new_quotes = store.append(ALERT_QUOTES, quotes, batch.name)
        if batch.is_first:
            changes = detect_large_price_changes(
                filter_positive_prices(new_quotes.rows), min_percent
            )
        else:
            changes = _compute_alert_changes(store, new_quotes, min_percent)
        store.upsert(PRICE_ALERTS, changes, batch.name)

    return start_stream(
        store,
        "price-alerts",
        read_stream(store, PRICE_FEED, pace.files_per_batch),
        process_batch,
        pace,
    )


def standing_alerts(store: PriceStore, dates: DateRanges | None = None) -> DataFrame:
    """Return the alerts that have not been retracted."""
    return store.read_or_empty(PRICE_ALERTS, dates).dropna(subset=["direction"])
