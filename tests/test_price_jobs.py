"""Tests for the price loading jobs: stored rows, reported counts, crash recovery and idempotency."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from priceflow.jobs import backfill, daily, extract, feed, rebuild, standardize
from priceflow.jobs.loads import LoadCounts
from priceflow.tables import (
    LANDED_PAGES,
    PRICE_FEED,
    PRICE_KEY,
    PRODUCT_CONFIGS,
    RAW_PRICES,
    SOURCES,
    STANDARD_PRICES,
    UNITS,
)
from tests.market import (
    ALPHA,
    ALPHA_COPPER,
    ALPHA_POWER,
    ALPHA_ZINC,
    BETA,
    BETA_COPPER,
    COPPER,
    KG,
    PORT,
    ZINC,
    june,
    make_price_page,
    make_raw_price,
    make_feed_row,
    make_standard_price,
    render_html_table,
)
from tests.support import (
    SimulatedCrash,
    CrashingStore,
    make_dataframe,
    collect_sorted_rows,
)

RUN_DATE = date(2025, 6, 30)


@pytest.fixture
def make_daily_store(make_store):
    """Return a store factory with both sources standardized through 28 June and landed pages awaiting extraction."""
    return lambda: make_store(
        raw_prices=[
            make_raw_price(1, ALPHA_COPPER, "2025-06-28", 100),
            make_raw_price(2, 19, "2025-06-28", 5),
        ],
        standard_prices=[
            make_standard_price(
                1, ALPHA, COPPER, "2025-06-28", 100, location_id=PORT, raw_data_id=1
            ),
            make_standard_price(2, BETA, COPPER, "2025-06-28", 1),
        ],
        landed_pages=[
            make_price_page(1, "2025-06-27", ("Copper", "99")),
            make_price_page(
                2, "2025-06-28", ("Copper", "555"), ("Zinc", "n/a"), ("Tin", "7")
            ),
            make_price_page(
                3, "2025-06-30", (" COPPER ", "1,020"), ("Zinc", "30"), ("Power", "4")
            ),
            make_price_page(
                4, "2025-06-30", ("Copper", "1,010"), fetched_at="2025-06-30 05:00:00"
            ),
            make_price_page(5, "2025-06-29", html=None),
            make_price_page(6, "2025-06-29", ("Copper", "2"), source=BETA),
        ],
    )


def read_linked_price_tables(store):
    """Return both price tables without row ids or timestamps, joining each standardized row to its raw price."""
    raw_prices = store.read(RAW_PRICES)
    joined_df = store.read(STANDARD_PRICES).join(
        raw_prices.select("raw_data_id", "price_value"), "raw_data_id", "left"
    )
    return (
        collect_sorted_rows(raw_prices, *PRICE_KEY, "price_value"),
        collect_sorted_rows(
            joined_df, *STANDARD_PRICES.unique_key, "price_usd", "price_value"
        ),
    )


def test_extract_reports_row_outcomes_and_missing_days(make_daily_store):
    extraction = extract.extract_prices(make_daily_store(), RUN_DATE)
    assert collect_sorted_rows(
        extraction.load.inserted, "product_config_id", "price_value", "page_id"
    ) == [
        (ALPHA_COPPER, 1010, 4),
        (ALPHA_ZINC, 30, 3),
        (ALPHA_POWER, 4, 3),
        (BETA_COPPER, 2, 6),
    ]
    assert collect_sorted_rows(
        extraction.load.rejected, "product", "price_text", "rejection"
    ) == [
        ("Tin", "7", "unknown_product"),
        ("Zinc", "n/a", "bad_price"),
    ]
    assert collect_sorted_rows(
        extraction.missing_days, "source_id", "day(request_date)", "reason"
    ) == [
        (ALPHA, 29, "fetch_failed"),
        (BETA, 28, "not_landed"),
        (BETA, 30, "not_landed"),
    ]
    assert extraction.load.counts == LoadCounts(inserted=4, skipped=3, failed=1)


def test_daily_run_reports_stage_counts_and_is_idempotent(make_daily_store):
    store = make_daily_store()
    result = daily.run_daily(store, RUN_DATE)
    assert result.counts["standardize"] == LoadCounts(inserted=3, skipped=2, failed=1)
    assert collect_sorted_rows(
        result.standardization.rejected, "product_config_id", "rejection"
    ) == [
        (ALPHA_POWER, "unknown_unit"),
        (19, "no_parent"),
    ]
    tables = read_linked_price_tables(store)
    assert not any(
        counts.succeeded for counts in daily.run_daily(store, RUN_DATE).counts.values()
    )
    assert read_linked_price_tables(store) == tables
    assert store.read(standardize.SKIPPED_RAW_PRICES).count() == 2


def test_incremental_standardize_processes_only_new_prices_and_changed_configs(
    spark, make_store
):
    store = make_store(raw_prices=june(ALPHA_ZINC, 1, 2) + june(ALPHA_POWER, 3, 4, 5))

    def run_job(**options) -> LoadCounts:
        return standardize.standardize_prices(store, **options).counts

    assert [run_job(), run_job()] == [LoadCounts(2, 3, 0), LoadCounts(0, 0, 0)]
    assert spark.read.parquet(store.path("audit", "skipped_raw_prices")).count() == 3
    store.insert(
        RAW_PRICES,
        make_dataframe(
            spark, RAW_PRICES, [make_raw_price(None, ALPHA_ZINC, "2020-01-01", 6)]
        ),
    )
    assert run_job() == LoadCounts(1, 0, 0)
    power_config_df = store.read(PRODUCT_CONFIGS).filter(
        F.col("product_config_id") == ALPHA_POWER
    )
    store.upsert(
        PRODUCT_CONFIGS, power_config_df.withColumn("input_unit_id", F.lit(KG))
    )
    assert [run_job(), run_job(full=True)] == [LoadCounts(3, 0, 0), LoadCounts(0, 6, 0)]
    assert store.read(standardize.SKIPPED_RAW_PRICES).isEmpty()


def test_late_arriving_page_clears_missing_day(spark, make_daily_store):
    store = make_daily_store()
    extract.extract_prices(store, RUN_DATE)
    late_page = make_price_page(0, "2025-06-30", ("Copper", "3"), source=BETA)
    store.insert(LANDED_PAGES, make_dataframe(spark, LANDED_PAGES, [late_page]))
    extract.extract_prices(store, RUN_DATE, "beta")
    assert collect_sorted_rows(
        store.read(extract.MISSING_DAYS), "source_id", "day(request_date)"
    ) == [(ALPHA, 29), (BETA, 28)]


def test_rebuild_recovers_from_crash_preserves_ids_and_logs_previous_values(make_store):
    valid_row = make_standard_price(
        1, ALPHA, ZINC, "2025-06-01", 1, quantity=1, unit_id=KG, raw_data_id=1200
    )
    stale_rows = [
        make_standard_price(standard_id, ALPHA, ZINC, f"2025-06-0{day}", 9)
        for standard_id, day in {2: 1, 3: 2, 4: 9}.items()
    ]
    store = make_store(
        raw_prices=june(ALPHA_ZINC, 1, 2, 3), standard_prices=[valid_row, *stale_rows]
    )
    original_rows = collect_sorted_rows(store.read(STANDARD_PRICES))
    with pytest.raises(SimulatedCrash):
        rebuild.rebuild_standard_prices(
            CrashingStore(store, after=rebuild.STANDARD_CHANGES)
        )
    assert collect_sorted_rows(store.read(STANDARD_PRICES)) == original_rows
    assert [rebuild.rebuild_standard_prices(store).count() for _ in range(2)] == [4, 0]
    assert collect_sorted_rows(
        store.read(STANDARD_PRICES), "least(standard_id, 5)", "price_usd"
    ) == [(1, 1), (3, 2), (5, 3)]
    assert collect_sorted_rows(
        store.read(rebuild.STANDARD_CHANGES),
        "action",
        "row_id",
        "price_usd",
        "was.price_usd",
    ) == [
        ("deleted", 2, None, 9),
        ("deleted", 4, None, 9),
        ("inserted", 1202, 3, None),
        ("updated", 3, 2, 9),
    ]


def test_rerun_after_crash_between_stages_matches_uninterrupted_run(make_daily_store):
    baseline_store = make_daily_store()
    crashed_store = make_daily_store()
    daily.run_daily(baseline_store, RUN_DATE)
    with pytest.raises(SimulatedCrash):
        daily.run_daily(CrashingStore(crashed_store, after=RAW_PRICES), RUN_DATE)
    assert crashed_store.read(STANDARD_PRICES).count() == 2
    daily.run_daily(crashed_store, RUN_DATE)
    assert read_linked_price_tables(crashed_store) == read_linked_price_tables(
        baseline_store
    )


def test_daily_run_can_be_limited_to_one_stage_and_source(make_daily_store):
    store = make_daily_store()
    assert daily.run_daily(store, RUN_DATE, "extract", "BETA").counts == {
        "extract": LoadCounts(1, 0, 0)
    }
    assert daily.run_daily(store, RUN_DATE, "standardize", "Beta").counts == {
        "standardize": LoadCounts(1, 0, 0)
    }


@pytest.mark.parametrize(
    ("mode", "source"), [("extract", "Gamma"), ("standardize", "Gamma"), ("all", None)]
)
def test_daily_run_raises_on_unknown_source_or_mode(make_store, mode, source):
    with pytest.raises(ValueError, match=source or mode):
        daily.run_daily(make_store(), RUN_DATE, mode, source)


def test_standardize_ignores_prices_before_since_date(make_store):
    store = make_store(
        raw_prices=[
            make_raw_price(1, ALPHA_ZINC, "2025-05-31", 1),
            make_raw_price(2, ALPHA_ZINC, "2025-06-01", 1000),
        ]
    )
    load = standardize.standardize_prices(store, since=date(2025, 6, 1))
    assert collect_sorted_rows(
        load.inserted, "raw_data_id", "unit_id", "price_usd", "si_price_value"
    ) == [(2, KG, 1000, 1e6)]


def test_standardize_raises_on_missing_required_column(make_store):
    raw_prices, configs, sources, units = map(
        make_store().read, (RAW_PRICES, PRODUCT_CONFIGS, SOURCES, UNITS)
    )
    with pytest.raises(ValueError, match="input_quantity"):
        standardize.to_standard_rows(
            raw_prices, configs.drop("input_quantity"), sources, units
        )


def test_backfill_from_adjacent_date_columns_fills_gaps_idempotently(make_store):
    html = render_html_table(
        ("Commodity", "Sectors", "12-30", "12-31", "01-01"),
        ("Zinc", "Metals", "1", "2", "3"),
    )
    store = make_store(
        landed_pages=[make_price_page(1, "2025-01-01", html=html)],
        raw_prices=[make_raw_price(1, ALPHA_ZINC, "2024-12-30", 9)],
    )
    assert [extract.backfill_other_dates(store).counts.inserted for _ in range(2)] == [
        1,
        0,
    ]
    stored_prices = collect_sorted_rows(
        store.read(RAW_PRICES), "string(price_date)", "price_value"
    )
    assert stored_prices == [("2024-12-30", 9), ("2024-12-31", 2)]


@pytest.fixture
def make_feed_store(make_store):
    return lambda: make_store(
        raw_prices=[
            make_raw_price(1, ALPHA_COPPER, "2025-03-01", 100, category="Stored")
        ],
        price_feed=[
            make_feed_row(1, "Zinc", "31", "2025-03-02", at="2025-04-01 00:00:00"),
            *[make_feed_row(2, "Zinc", "30", "2025-03-02", at="2025-03-31 23:59:59")]
            * 2,
            make_feed_row(3, "Copper", "101", "2025-03-01", at="2025-03-01 08:00:00"),
            make_feed_row(4, "Copper", "ask", "2025-03-01"),
            make_feed_row(5, "Tin", "7", "soon"),
            make_feed_row(6, "Copper", "102", "2025-06-01"),
        ],
    )


def test_feed_load_preserves_rejected_text_and_is_idempotent(make_feed_store):
    store = make_feed_store()
    counts = [feed.load_feed(store, store.read(PRICE_FEED))[0].counts for _ in range(2)]
    assert counts == [LoadCounts(2, 2, 2), LoadCounts(0, 4, 2)]
    assert collect_sorted_rows(store.read(RAW_PRICES), "price_value") == [
        (31,),
        (100,),
        (102,),
    ]
    assert collect_sorted_rows(
        store.read(feed.REJECTED_FEED_ROWS),
        "seq",
        "product",
        "price_text",
        "date_text",
        "rejection",
    ) == [
        (4, "Copper", "ask", "2025-03-01", "bad_price"),
        (5, "Tin", "7", "soon", "bad_date"),
    ]


def test_feed_load_falls_back_to_page_columns_for_missing_null_or_empty_values(
    make_store,
):
    store = make_store(
        price_feed=[
            make_feed_row(day, "Zinc", text, None)
            for day, text in [(1, "1"), (2, ""), (3, None)]
        ]
    )
    feed_df = (
        store.read(PRICE_FEED)
        .drop("price_date")
        .selectExpr("*", "'7' AS Price", "'2025-06-0' || seq AS Date")
    )
    load, _ = feed.load_feed(store, feed_df)
    assert collect_sorted_rows(load.inserted, "day(price_date)", "price_value") == [
        (1, 1),
        (2, 7),
        (3, 7),
    ]


def test_corrections_recover_from_crash_and_preserve_id_and_category(make_feed_store):
    store = make_feed_store()
    with pytest.raises(SimulatedCrash):
        feed.apply_corrections(
            CrashingStore(store, after=feed.PRICE_CORRECTIONS), store.read(PRICE_FEED)
        )
    assert collect_sorted_rows(store.read(RAW_PRICES), "price_value") == [(100,)]
    assert [
        feed.apply_corrections(store, store.read(PRICE_FEED)).count() for _ in range(2)
    ] == [3, 0]
    assert collect_sorted_rows(
        store.read(RAW_PRICES), "price_value", "raw_data_id = 1", "product_category"
    ) == [
        (30, False, "Metals"),
        (101, True, "Stored"),
        (102, False, "Metals"),
    ]
    assert collect_sorted_rows(
        store.read(feed.PRICE_CORRECTIONS), "seq", "old_price"
    ) == [(2, None), (3, 100), (6, None)]
    assert store.read(RAW_PRICES).select("raw_data_id").distinct().count() == 3


@pytest.mark.parametrize(
    ("after", "nth"), [(RAW_PRICES, 1), (backfill.BACKFILL_LEDGER, 1), (RAW_PRICES, 2)]
)
def test_backfill_resumes_after_crash(make_feed_store, after, nth):
    store = make_feed_store()
    with pytest.raises(SimulatedCrash):
        backfill.backfill(CrashingStore(store, after, nth))
    assert collect_sorted_rows(backfill.backfill(store)) == [
        (date(2025, 1, 1), 2, 1, 1, 0, 2),
        (date(2025, 4, 1), 4, 1, 1, 2, 3),
    ]
    assert collect_sorted_rows(store.read(RAW_PRICES), "price_value") == [
        (30,),
        (100,),
        (102,),
    ]
    assert store.read(feed.REJECTED_FEED_ROWS).count() == 2
