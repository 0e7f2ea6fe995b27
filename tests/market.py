"""Synthetic market data for tests: a small catalogue and row builders for the other tables."""

import json
from collections.abc import Mapping, Sequence

ALPHA, BETA = 1, 2
COPPER, ZINC, POWER = 1, 2, 3
USD, EUR, GBP = 1, 2, 3
KG, TONNE, KWH = 1, 2, 3
PORT = 1
ALPHA_COPPER = 11
ALPHA_ZINC = 12
ALPHA_POWER = 13
BETA_COPPER = 21


def config(
    config_id,
    source,
    product,
    unit=TONNE,
    currency=USD,
    quantity=1,
    location=None,
    **overrides,
) -> dict:
    return {
        "product_config_id": config_id,
        "source_id": source,
        "product_id": product,
        "input_currency_id": currency,
        "input_unit_id": unit,
        "expected_unit_id": KG,
        "input_quantity": quantity,
        "location_id": location,
        **overrides,
    }


def unit(unit_id, code, base_unit_id=None, factor=None) -> dict:
    return {
        "unit_id": unit_id,
        "unit_code": code,
        "base_unit_id": base_unit_id,
        "conversion_factor": factor,
    }


def currency(currency_id, code, name=None) -> dict:
    return {
        "currency_id": currency_id,
        "currency_code": code,
        "currency_name": name or code,
    }


def product(product_id, name) -> dict:
    return {"product_id": product_id, "product_name": name}


CATALOGUE = {
    "sources": [
        {"source_id": ALPHA, "source_name": "Alpha Board"},
        {"source_id": BETA, "source_name": " beta "},
    ],
    "products": [
        product(COPPER, "Copper"),
        product(ZINC, "Zinc"),
        product(POWER, "Power"),
    ],
    "locations": [{"location_id": PORT, "location_name": "Port", "region": "North"}],
    "currencies": [
        currency(USD, "USD", "Dollar"),
        currency(EUR, "EUR", "Euro"),
        currency(GBP, "GBP", "Pound"),
    ],
    "units": [unit(KG, "kg"), unit(TONNE, "tonne", KG, 0.001), unit(KWH, "kWh")],
    "product_configs": [
        config(ALPHA_COPPER, ALPHA, COPPER, location=PORT, upload_on_pr=True),
        config(ALPHA_ZINC, ALPHA, ZINC, currency=EUR),
        config(ALPHA_POWER, ALPHA, POWER, unit=KWH),
        config(BETA_COPPER, BETA, COPPER, unit=KG),
    ],
}


def make_raw_price(
    raw_id, config_id, day, price, category="Metals", source=None
) -> dict:
    """Build a raw price row. Config IDs encode their source ID, so `source` defaults to `config_id // 10`."""
    return {
        "raw_data_id": raw_id,
        "source_id": source or config_id // 10,
        "product_config_id": config_id,
        "price_date": day,
        "price_value": price,
        "product_category": category,
    }


def make_price_series(config_id, prices: Mapping[str, object], **kwargs) -> list[dict]:
    """Build raw price rows from a date-to-price mapping. IDs start at `config_id * 100`; the year defaults to 2025."""
    days = (day if len(day) > 5 else f"2025-{day}" for day in prices)
    return [
        make_raw_price(config_id * 100 + i, config_id, *quote, **kwargs)
        for i, quote in enumerate(zip(days, prices.values()))
    ]


def june(config_id, *prices) -> list[dict]:
    """Build daily raw price rows for a config, starting on 1 June 2025."""
    return make_price_series(
        config_id, {f"06-{day:02}": price for day, price in enumerate(prices, start=1)}
    )


def make_standard_price(
    standard_id, source, product_id, day, price, **overrides
) -> dict:
    key = {"source_id": source, "product_id": product_id, "source_date": day}
    return {"standard_id": standard_id, **key, "price_usd": price, **overrides}


def rate(
    rate_id, day, from_id, to_id, average_rate, min_rate=None, max_rate=None
) -> dict:
    pair = {"from_currency_id": from_id, "to_currency_id": to_id}
    return {
        "rate_id": rate_id,
        "rate_date": day,
        **pair,
        "average_rate": average_rate,
        "min_rate": min_rate,
        "max_rate": max_rate,
    }


def make_feed_row(
    seq, name, price, day, source=ALPHA, at="2025-06-01 08:00:00", category="Metals"
) -> dict:
    text_fields = {
        "product": name,
        "product_category": category,
        "price_value": price,
        "price_date": day,
    }
    return {"seq": seq, "source_id": source, "scraped_at": at, **text_fields}


def sheet_row(
    row_number, name, source="Alpha Board", unit_code="kg", quantity="1", **overrides
) -> dict:
    return {
        "sheet_row": row_number,
        "uploaded_at": "2025-05-01 09:00:00",
        "product_name": name,
        "location_name": "Port",
        "source_name": source,
        "current_currency": "USD",
        "current_unit": unit_code,
        "current_quantity": quantity,
        **overrides,
    }


def render_html_table(*rows: Sequence[str]) -> str:
    rendered_rows = ("".join(f"<td>{cell}</td>" for cell in row) for row in rows)
    return "<table>" + "".join(f"<tr>{row}</tr>" for row in rendered_rows) + "</table>"


def page(page_id, kind, html, **overrides) -> dict:
    fetch_metadata = {
        "url": f"https://site.example/{page_id}",
        "fetched_at": "2025-06-30 06:00:00",
    }
    return {
        "page_id": page_id,
        "page_kind": kind,
        "html": html,
        **fetch_metadata,
        **overrides,
    }


def make_price_page(
    page_id, day, *quotes: tuple[str, str], source=ALPHA, **overrides
) -> dict:
    """Build a valid price page with one table row per (name, price) pair."""
    html = render_html_table(
        ("Commodity", "Sectors", day[5:]),
        *((name, "Metals", price) for name, price in quotes),
    )
    return page(page_id, "price", html, source_id=source, page_date=day) | overrides


def make_rate_page(
    page_id, to_code, *rows: Sequence[str], window_start="2025-05-01", **overrides
) -> dict:
    """Build a USD-to-`to_code` exchange rate page from (date, average, min, max) rows."""
    html = render_html_table(("Date", "Average", "Min", "Max"), *rows)
    return (
        page(
            page_id,
            "rate",
            html,
            from_code="USD",
            to_code=to_code,
            page_date=window_start,
        )
        | overrides
    )


def make_currency_page(page_id, **names_by_code: str) -> dict:
    options = "".join(
        f'<option value="{code}">{name}</option>'
        for code, name in names_by_code.items()
    )
    return page(page_id, "currency", f'<select name="C1">{options}</select>')


def reply(default: tuple[str, str], **commodities: tuple[str, str]) -> str:
    """Build a JSON model response from default and per-commodity (unit, currency) pairs."""
    units = {
        name: {"weight": unit_code, "price": currency_code}
        for name, (unit_code, currency_code) in commodities.items()
    }
    return json.dumps(
        {"default": {"weight": default[0], "price": default[1]}, "commodities": units}
    )


def recorded(response_id, url, status, body=None, try_no=1, method="GET") -> dict:
    request = {"method": method, "url": url, "try_no": try_no}
    return {"response_id": response_id, **request, "http_status": status, "body": body}
