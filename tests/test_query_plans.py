"""Tests for the physical plan properties that queries need to scale to large tables."""

import re
from datetime import date
from pathlib import Path

import pytest

from priceflow.catalog import discover_queries
from priceflow.jobs.feed import stage_feed
from priceflow.jobs.loads import read_overlapping_prices
from priceflow.operators.joins import join_lookup
from priceflow.operators.merge import get_rows_to_insert
from priceflow.pages.prices import price_rows
from priceflow.sources.store import PriceStore
from priceflow.tables import LANDED_PAGES, PRICE_FEED, PRICE_KEY, RAW_PRICES
from tests import market
from tests.support import make_dataframe, collect_sorted_rows, get_sample_dir

SERIES_QUERIES = (
    "price_changes",
    "daily_price_calendar",
    "stale_price_runs",
    "rolling_price_stats",
    "price_outliers",
    "price_trend_fit",
)


def get_executed_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange\b", get_executed_plan(df)))


def get_shuffled_columns(df, capsys) -> list[set[str]]:
    """Return the input column names of each shuffle in the plan."""
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


@pytest.fixture
def large(spark):
    """Return a session that simulates large tables by disabling auto-broadcast and lowering the AQE size thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.mark.parametrize("name", SERIES_QUERIES)
def test_series_queries_shuffle_once_and_prune_columns(large, name):
    df = discover_queries()[name](large, get_sample_dir("sf0.001"))
    assert count_shuffles(df) == 1
    assert "SinglePartition" not in get_executed_plan(
        df
    ) and "last_update" not in get_executed_plan(df)


def test_top_movers_apply_window_group_limit_before_shuffle(large):
    movers_df = discover_queries()["weekly_top_movers"](
        large, get_sample_dir("sf0.001")
    )
    assert re.search(r"WindowGroupLimit .* Partial", get_executed_plan(movers_df))


def test_pages_are_parsed_once_and_never_shuffled(make_store):
    df = price_rows(make_store().read(LANDED_PAGES))
    assert count_shuffles(df) == 0 and get_executed_plan(df).count("MapInArrow") == 1


def test_insert_shuffles_each_join_side_once(large):
    prices_df = large.read.parquet(f"{get_sample_dir('sf0.001')}/raw_prices.parquet")
    assert (
        count_shuffles(
            get_rows_to_insert(
                prices_df,
                prices_df.filter("price_value > 0"),
                PRICE_KEY,
                ["raw_data_id"],
            )
        )
        == 2
    )


def test_reconciliation_shuffles_price_and_date_columns_once(large, capsys):
    findings_df = discover_queries()["standard_price_reconciliation"](
        large, get_sample_dir("sf0.001")
    )
    shuffled_columns = get_shuffled_columns(findings_df, capsys)
    for column in ("price_usd", "source_date", "price_value", "price_date"):
        assert sum(column in columns for columns in shuffled_columns) == 1, column
    assert "Broadcast" not in get_executed_plan(findings_df)


def test_cleaning_shuffles_only_required_columns(large, capsys):
    cleaned_df = discover_queries()["rule_based_cleaning"](
        large, get_sample_dir("sf0.001")
    )
    assert get_shuffled_columns(cleaned_df, capsys) == [
        {"seq", "product", "product_category", "price_date", "price_value"}
    ]
    assert "scraped_at" not in get_executed_plan(
        cleaned_df
    ) and "Broadcast" not in get_executed_plan(cleaned_df)


def test_date_range_read_prunes_month_partitions(make_store):
    store = make_store(
        raw_prices=[
            market.make_raw_price(month, market.ALPHA_ZINC, f"2025-0{month}-15", 1)
            for month in (1, 2, 3)
        ]
    )
    store.compact(RAW_PRICES)
    february_df = store.read(RAW_PRICES, (date(2025, 2, 10), date(2025, 2, 20)))
    assert february_df.count() == 1
    assert re.search(
        r"PartitionFilters: \[[^\]]*month#\d+ >= 2025-02-01",
        get_executed_plan(february_df),
    )


def test_load_reads_only_one_extra_partition_for_late_arriving_row(make_store):
    quotes = {
        f"0{month}-{day}": month * 100 + day
        for month in range(1, 7)
        for day in (10, 15, 20)
    }
    store = make_store(
        raw_prices=market.make_price_series(market.ALPHA_ZINC, quotes)
        + market.make_price_series(market.BETA_COPPER, quotes),
        price_feed=[
            market.make_feed_row(month, "Zinc", "1", f"2025-0{month}-15")
            for month in (1, 6)
        ],
    )
    store.compact(RAW_PRICES)
    # Corrupt the February to May partitions so that any attempt to read them fails.
    for path in Path(store.root).glob("raw_data/**/month=2025-0[2-5]-01/*.parquet"):
        path.write_bytes(b"unreadable")
    overlapping_df = read_overlapping_prices(
        store, RAW_PRICES, stage_feed(store, store.read(PRICE_FEED))
    )
    assert collect_sorted_rows(overlapping_df, "price_value") == [(115,), (615,)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.read(RAW_PRICES).collect()


def test_failed_fetches_are_detected_without_reading_html_column(spark, tmp_path):
    store = PriceStore(spark, tmp_path)
    pages = [
        market.make_price_page(1, "2025-06-01"),
        market.make_price_page(2, "2025-06-02", html=None),
    ]
    store.insert(LANDED_PAGES, make_dataframe(spark, LANDED_PAGES, pages))
    fetch_status_df = store.read(LANDED_PAGES).select("page_date", "has_html")
    assert collect_sorted_rows(fetch_status_df, "day(page_date)", "has_html") == [
        (1, True),
        (2, False),
    ]
    assert "ReadSchema: struct<page_date:date,has_html:boolean>" in get_executed_plan(
        fetch_status_df
    )


def test_lookup_join_allows_skew_join_optimization(large):
    skewed_df = large.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.toArrow()) == 90_000
    assert "skew=true" in get_executed_plan(joined_df)
