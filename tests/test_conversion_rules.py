"""Edge-case tests for the currency and unit queries, with hand-calculated expected results."""

from priceflow.conversion import queries
from priceflow.jobs import queries as jobs
from priceflow.quality import queries as quality
from tests.market import (
    ALPHA,
    ALPHA_COPPER,
    ALPHA_ZINC,
    COPPER,
    EUR,
    GBP,
    KG,
    KWH,
    TONNE,
    USD,
    config,
    june,
    rate,
    make_rate_page,
    make_price_series,
    unit,
)


def make_euro_rates(rates: dict[str, float]) -> list[dict]:
    return [
        rate(rate_id, f"2025-{day}", USD, EUR, value)
        for rate_id, (day, value) in enumerate(rates.items(), start=1)
    ]


def make_euro_rate_pages(rates: dict[str, str]) -> list[dict]:
    return [
        make_rate_page(
            1,
            "EUR",
            *((f"Day {day} 2025", value, value, value) for day, value in rates.items()),
        )
    ]


def test_cross_rates_require_valid_same_day_usd_rates(ask):
    rates = make_euro_rates({"06-01": 0.5, "06-02": 0.0})
    rates += [
        rate(3, "2025-06-01", USD, GBP, 0.25),
        rate(4, "2025-06-01", EUR, GBP, -1.0),
    ]
    assert [row[1:] for row in ask(queries.cross_rates, exchange_rates=rates)] == [
        ("EUR", "GBP", 0.5, -1),
        ("EUR", "USD", 2, None),
        ("GBP", "EUR", 2, None),
        ("GBP", "USD", 4, None),
        ("USD", "EUR", 0.5, 0.5),
        ("USD", "GBP", 0.25, 0.25),
    ]


def test_rates_are_forward_filled_over_invalid_rates_but_not_backfilled(ask):
    prices = make_price_series(
        ALPHA_ZINC, dict.fromkeys(["05-31", "06-01", "06-02", "06-05"], 1)
    ) + june(ALPHA_COPPER, 1)
    gaps = ask(
        queries.rate_coverage_gaps,
        raw_prices=prices,
        exchange_rates=make_euro_rates({"06-02": 0.5, "06-04": 0.0}),
    )
    assert [(code, month.month, *counts) for code, month, *counts in gaps] == [
        ("EUR", 5, 1, 0, 0, 1, None),
        ("EUR", 6, 3, 1, 1, 1, 3),
    ]


def test_month_over_month_usd_change_splits_into_price_and_currency_factors(ask):
    prices = make_price_series(
        ALPHA_ZINC, {"03-31": 1, "04-30": 10, "05-30": 30, "05-31": 0, "07-01": 5}
    )
    rates = make_euro_rates({"04-01": 0.5, "05-30": 1.0, "05-31": 7.0})
    columns = ("month(price_month)", "local_factor", "currency_factor", "usd_factor")
    assert ask(
        queries.usd_change_attribution,
        *columns,
        raw_prices=prices,
        exchange_rates=rates,
    ) == [(5, 3, 0.5, 1.5)]


def test_converts_to_price_per_expected_unit(ask):
    inputs_by_config = {11: (TONNE, 2), 12: (KG, 0), 13: (KWH, 1), 14: (KG, 4)}
    configs = [
        config(config_id, ALPHA, COPPER, unit_id, quantity=quantity)
        for config_id, (unit_id, quantity) in inputs_by_config.items()
    ]
    prices = [
        row for config_id in (*inputs_by_config, 19) for row in june(config_id, 2000)
    ]
    columns = ("raw_data_id", "status", "unit_price")
    assert ask(
        queries.expected_unit_prices,
        *columns,
        product_configs=configs,
        raw_prices=prices,
    ) == [
        (1100, "converted", 1),
        (1200, "bad_quantity", None),
        (1300, "no_conversion", None),
        (1400, "same_unit", 500),
    ]


def test_monthly_rate_summary_applies_landed_revisions_and_separates_inverse_pairs(ask):
    rates = [
        *make_euro_rates({"05-01": 0.5, "05-02": 9.0, "05-31": 0.0}),
        rate(4, "2025-05-01", EUR, USD, 2.0),
    ]
    pages = make_euro_rate_pages({"2 May": "0.75", "1 June": "1"})
    summary = ask(jobs.monthly_rate_summary, exchange_rates=rates, landed_pages=pages)
    assert [
        (from_code, to_code, month.month, *values)
        for from_code, to_code, month, *values in summary
    ] == [
        ("EUR", "USD", 5, 1, 2, 2, 2, 2, 2),
        ("USD", "EUR", 5, 2, 0.5, 0.75, 0.625, 0.5, 0.75),
        ("USD", "EUR", 6, 1, 1, 1, 1, 1, 1),
    ]


def test_rate_revision_restates_prices_until_next_rate(ask):
    tables = {
        "exchange_rates": make_euro_rates({"05-02": 0.5, "05-10": 0.8}),
        "landed_pages": make_euro_rate_pages(
            {"1 May": "0.25", "2 May": "0.4", "12 May": "0.8"}
        ),
        "raw_prices": make_price_series(
            ALPHA_ZINC, dict.fromkeys(["04-30", "05-01", "05-09", "05-10", "05-12"], 2)
        ),
    }
    columns = (
        "day(price_date)",
        "old_rate",
        "new_rate",
        "old_usd_price",
        "new_usd_price",
    )
    assert ask(jobs.rate_revision_restatement, *columns, **tables) == [
        (1, None, 0.25, None, 8),
        (9, 0.5, 0.4, 4, 5),
    ]


def test_exchange_rate_audit_reports_anomalies_with_affected_price_counts(ask):
    rates = make_euro_rates(
        {"06-01": 1.0, "06-02": 3.0, "06-03": 1.0, "06-04": 3.5, "06-05": 0.0}
    )
    rates += [
        rate(6, "2025-06-06", USD, EUR, 1.0, 1.5, 0.5),
        rate(7, "2025-06-07", USD, EUR, 1.0, 1.5, 2.0),
    ]
    tables = {"exchange_rates": rates, "raw_prices": june(ALPHA_ZINC, *[1] * 6)}
    assert ask(
        quality.exchange_rate_audit, "rate_id", "finding", "price_count", **tables
    ) == [
        (4, "spike", 2),
        (5, "unusable", 0),
        (6, "swapped_bounds", 1),
        (7, "outside_bounds", 0),
    ]


def test_unit_factor_audit_compares_conversion_rates_with_unit_table(ask):
    units = [
        unit(KG, "kg"),
        unit(TONNE, "tonne", KG, 0.001),
        unit(3, "g", KG, 0.001),
        unit(4, "lb", KG, 2.0),
    ]
    tables = {
        "units": [*units, unit(5, "candy"), unit(6, "stone", KG, 0.16)],
        "raw_prices": june(ALPHA_COPPER, 1, 2),
    }
    assert ask(
        quality.unit_factor_audit, "unit_code", "verdict", "price_count", **tables
    ) == [
        ("candy", "no_chain", 0),
        ("g", "inverted", 0),
        ("kg", "agrees", 0),
        ("lb", "differs", 0),
        ("tonne", "agrees", 2),
    ]
