"""Edge case tests for the time series metrics against hand-computed results."""

from decimal import Decimal

from pytest import approx

from priceflow.analytics import queries
from tests.market import (
    ALPHA,
    ALPHA_COPPER,
    ALPHA_POWER,
    ALPHA_ZINC,
    BETA_COPPER,
    june,
    make_price_series,
)


def test_price_change_uses_previous_quote_even_if_old_or_non_positive(ask):
    prices = make_price_series(
        ALPHA_COPPER, {"2024-01-01": 100, "06-01": 0, "06-02": -5, "06-03": 5}
    ) + june(ALPHA_ZINC, 7)
    columns = ("raw_data_id", "previous_price", "price_change", "change_pct")
    assert ask(queries.price_changes, *columns, raw_prices=prices) == [
        (1100, None, None, None),
        (1101, 100, -100, -100),
        (1102, 0, -5, None),
        (1103, -5, 10, -200),
        (1200, None, None, None),
    ]


def test_monthly_bars_compare_only_with_previous_calendar_month_and_year(ask):
    quotes = {
        "2024-05-31": 10,
        "03-31": 8,
        "05-01": 20,
        "05-10": 40,
        "05-30": 30,
        "05-31": 0,
        "06-01": 15,
    }
    bars = ask(
        queries.monthly_price_bars, raw_prices=make_price_series(ALPHA_COPPER, quotes)
    )
    assert [(str(month), *values) for _, _, month, *values in bars] == [
        ("2024-05-01", 1, 10, 10, 10, 10, 10, None, None),
        ("2025-03-01", 1, 8, 8, 8, 8, 8, None, None),
        ("2025-05-01", 3, 20, 40, 20, 30, 30, None, 3),
        ("2025-06-01", 1, 15, 15, 15, 15, 15, 0.5, None),
    ]


def test_calendar_forward_fills_over_leap_day_and_stops_at_last_quote(ask):
    prices = make_price_series(ALPHA_COPPER, {"2024-02-28": -5, "2024-03-02": 1})
    days = ask(
        queries.daily_price_calendar,
        "dayofyear(calendar_date)",
        "price_value",
        "age_days",
        raw_prices=prices,
    )
    assert days == [(59, -5, 0), (60, -5, 1), (61, -5, 2), (62, 1, 0)]


def test_gaps_count_only_publication_days_of_same_source(ask):
    days_by_config = {
        ALPHA_COPPER: (1, 6, 9),
        ALPHA_ZINC: (2, 4, 10),
        BETA_COPPER: (3, 7),
    }
    prices = [
        row
        for config_id, days in days_by_config.items()
        for row in make_price_series(config_id, {f"06-{day:02}": 0 for day in days})
    ]
    columns = (
        "product_config_id",
        "day(first_missing)",
        "day(last_missing)",
        "missing_days",
    )
    assert ask(queries.price_gaps, *columns, raw_prices=prices) == [
        (ALPHA_COPPER, 2, 4, 2),
        (ALPHA_ZINC, 6, 9, 2),
    ]


def test_stale_run_requires_five_consecutive_equal_quotes(ask):
    prices = june(ALPHA_COPPER, *[0] * 5, *[7] * 4, *[0] * 6)
    del prices[11]
    columns = (
        "day(first_date)",
        "day(last_date)",
        "price_value",
        "run_length",
        "ongoing",
    )
    assert ask(queries.stale_price_runs, *columns, raw_prices=prices) == [
        (1, 5, 0, 5, False),
        (10, 15, 0, 5, True),
    ]


def test_rolling_window_looks_back_exactly_29_days(ask):
    prices = make_price_series(
        ALPHA_COPPER, {"06-01": 10, "06-15": -1, "06-30": 20, "07-01": 20}
    )
    assert ask(queries.rolling_price_stats, raw_prices=prices) == [
        (1100, 1, 10, 10, 10, None),
        (1102, 2, 15, 10, 20, approx(50**0.5)),
        (1103, 2, 20, 20, 20, 0),
    ]


def test_outliers_exclude_prices_at_exactly_triple_or_one_third_of_median(ask):
    prices = june(ALPHA_COPPER, 30, 90, 10, 30, 30) + june(
        ALPHA_ZINC, 20, "90.0001", 40, 20
    )
    prices += june(ALPHA_POWER, 30, 0, "9.9999", 30)
    assert ask(
        queries.price_outliers,
        "raw_data_id",
        "local_median",
        "reason",
        raw_prices=prices,
    ) == [
        (1201, 30, "spike"),
        (1301, None, "not_positive"),
        (1302, 30, "dip"),
    ]


def test_trend_fit_requires_ten_positive_prices_and_uses_calendar_days(ask):
    doubling_quotes = {f"06-{2 * step + 1:02}": 2**step for step in range(10)} | {
        "06-30": 0
    }
    prices = make_price_series(ALPHA_COPPER, doubling_quotes) + june(
        ALPHA_ZINC, *[5] * 9, -5
    )
    columns = (
        "product_config_id",
        "price_count",
        "day(last_date)",
        "daily_factor",
        "trend_price",
    )
    trends = ask(queries.price_trend_fit, *columns, raw_prices=prices)
    assert trends == [(ALPHA_COPPER, 10, 19, approx(2**0.5), approx(512))]


def test_top_movers_start_weeks_on_monday_and_round_half_away_from_zero(ask):
    closing_prices = dict.fromkeys(range(100, 111), 1100) | {
        111: "999.95",
        112: "999.96",
    }
    prices = make_price_series(
        ALPHA_ZINC, {"05-25": 9, "06-02": 1}
    ) + make_price_series(ALPHA_POWER, {"06-01": 9, "06-02": 1}, category=" ")
    for config_id, closing_price in closing_prices.items():
        prices += make_price_series(
            config_id, {"06-01": 1000, "06-02": closing_price}, source=ALPHA
        )
    columns = ("sector", "direction", "place", "product_config_id", "change_pct")
    assert ask(queries.weekly_top_movers, *columns, raw_prices=prices) == [
        ("metals", "down", 1, 111, Decimal("-0.01")),
        *(("metals", "up", rank, 99 + rank, 10) for rank in range(1, 11)),
    ]


def test_sector_index_excludes_new_series_and_carries_forward_over_missing_month(ask):
    prices = make_price_series(
        ALPHA_COPPER, {"01-05": 10, "02-05": 30, "02-06": 50, "04-05": 1}
    )
    prices += make_price_series(
        ALPHA_ZINC, {"01-31": 7, "02-01": 7}, category=" METALS"
    ) + make_price_series(ALPHA_POWER, {"02-05": 999})
    columns = ("month(price_month)", "matched_series", "link", "index_value")
    index = ask(queries.sector_price_index, *columns, raw_prices=prices)
    assert index == [
        (1, 0, 1, 100),
        (2, 2, approx(2), approx(200)),
        (4, 0, 1, approx(200)),
    ]


def test_regional_rollup_weights_prices_equally_at_each_level(ask):
    columns = (
        "level",
        "region",
        "location_name",
        "price_count",
        "mean_usd",
        "low_usd",
        "high_usd",
    )
    prices = june(ALPHA_COPPER, 2000, 4000, 0) + june(BETA_COPPER, 9)
    assert ask(queries.regional_price_rollup, *columns, raw_prices=prices) == [
        ("all", "(all)", "(all)", 3, 5, 2, 9),
        ("location", "(unknown)", "(unknown)", 1, 9, 9, 9),
        ("location", "North", "Port", 2, 3, 2, 4),
        ("region", "(unknown)", "(all)", 1, 9, 9, 9),
        ("region", "North", "(all)", 2, 3, 2, 4),
    ]
