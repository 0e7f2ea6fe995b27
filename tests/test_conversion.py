"""Tests for unit conversion, currency conversion and cleaning cases not covered by the sample data."""

from datetime import date

import pytest

from priceflow.conversion import queries
from priceflow.conversion.si_units import convert_prices
from priceflow.intake.cleaning import NumberRule, TextRule, clean_fields
from tests.market import (
    ALPHA_COPPER,
    ALPHA_ZINC,
    EUR,
    USD,
    currency,
    rate,
    make_raw_price,
    unit,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_reference_sql


@pytest.fixture
def offers(spark):
    rows = [(1000, "TONNE", 1), (3, "Dozen", 2), (5, "MWh", 1), (7, None, 1)]
    return spark.createDataFrame(rows, ["price_value", "unit_code", "input_quantity"])


def test_prices_in_unmapped_units_are_not_converted(offers):
    converted_rows = collect_sorted_rows(
        convert_prices(offers), "price_value", "final_unit_code", "si_price_value"
    )
    assert converted_rows == [
        (3, "Dozen", 6),
        (5, None, None),
        (7, None, None),
        (1000, "kg", 1e6),
    ]


def test_mixed_case_units_convert_with_ignore_case(offers):
    converted_df = convert_prices(offers.filter("unit_code = 'MWh'"), ignore_case=True)
    assert collect_sorted_rows(converted_df, "final_unit_code", "si_price_value") == [
        ("kWh", 5000)
    ]


def test_convert_prices_is_noop_without_rates_and_raises_on_missing_columns(offers):
    assert convert_prices(offers, rates=None) is offers
    with pytest.raises(ValueError, match="unit_code, input_quantity"):
        convert_prices(offers.select("price_value"))


@pytest.mark.parametrize("length", [8, 9, 70])
def test_unit_closure_distinguishes_long_chains_from_cycles(spark, make_store, length):
    def make_unit_chain(start_id, last_base_id, last_factor=2.0):
        units = [
            unit(start_id + i, f"u{start_id + i}", start_id + i + 1, 2.0)
            for i in range(length - 1)
        ]
        return [
            *units,
            unit(start_id + length - 1, f"end{start_id}", last_base_id, last_factor),
        ]

    data_dir = make_store(
        units=[
            *make_unit_chain(100, None),
            *make_unit_chain(200, 203),
            *make_unit_chain(300, 999),
            *make_unit_chain(400, 400, 0.0),
        ]
    ).root
    closure_df = queries.unit_conversion_closure(spark, data_dir)
    assert collect_sorted_rows(
        closure_df.filter("unit_id % 100 = 0"), "unit_id", "status", "per_root"
    ) == [
        (100, "ok", 2.0 ** (length - 1)),
        (200, "cycle", None),
        (300, "broken", None),
        (400, "broken", None),
    ]
    assert_same_rows(
        closure_df.toArrow(), run_reference_sql("unit_conversion_closure", data_dir)
    )


def test_usd_prices_use_latest_valid_rate_as_of_price_date_regardless_of_age(
    spark, make_store
):
    days = ["2019-12-31", "2020-01-01", "2020-01-09", "2020-01-10", "2030-01-01"]
    store = make_store(
        exchange_rates=[
            rate(1, "2020-01-01", USD, EUR, 0.5),
            rate(2, "2020-01-05", USD, EUR, 0.0),
            rate(3, "2020-01-06", EUR, USD, 9.0),
            rate(4, "2020-01-10", USD, EUR, 0.25),
        ],
        raw_prices=[
            *(make_raw_price(i, ALPHA_ZINC, day, 10) for i, day in enumerate(days)),
            make_raw_price(9, ALPHA_COPPER, days[0], 10),
        ],
    )
    assert collect_sorted_rows(
        queries.usd_prices(spark, store.root), "raw_data_id", "rate_date", "usd_price"
    ) == [
        (0, None, None),
        (1, date(2020, 1, 1), 20),
        (2, date(2020, 1, 1), 20),
        (3, date(2020, 1, 10), 40),
        (4, date(2020, 1, 10), 40),
        (9, date(2019, 12, 31), 10),
    ]


def test_usd_rate_paths_have_no_hop_limit(spark, make_store):
    edges = [(i, i + 1, 2.0) if i % 2 else (i + 1, i, 0.5) for i in range(1, 31)]
    store = make_store(
        currencies=[currency(USD, "USD")],
        exchange_rates=[rate(i, "2025-01-01", *edge) for i, edge in enumerate(edges)],
    )
    longest_path = collect_sorted_rows(
        queries.usd_rate_paths(spark, store.root), "hops", "currency_path", "rate"
    )[-1]
    assert longest_path == (30, list(range(1, 32)), 2.0**30)


def test_cleaning_rules_apply_per_field(spark):
    df = spark.createDataFrame(
        [(" A ", " B ", "0.25"), (None, None, "ask")], ["lowered", "untouched", "size"]
    )
    rules = {
        "lowered": TextRule(lowercase=True),
        "size": NumberRule("number", "text", decimal_places=1),
    }
    assert collect_sorted_rows(clean_fields(df, rules)) == [
        (" a ", " B ", 0.2, None),
        (None, None, None, "ask"),
    ]
