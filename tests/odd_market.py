"""The test market extended with edge-case rows. The malformed text and model responses are synthetic."""

from datetime import date, datetime, timedelta

from tests.market import (
    ALPHA,
    ALPHA_COPPER,
    ALPHA_POWER,
    ALPHA_ZINC,
    BETA,
    BETA_COPPER,
    CATALOGUE,
    COPPER,
    EUR,
    GBP,
    KG,
    PORT,
    TONNE,
    USD,
    ZINC,
    config,
    currency,
    make_currency_page,
    page,
    make_price_page,
    product,
    rate,
    make_rate_page,
    make_raw_price,
    recorded,
    reply,
    make_feed_row,
    sheet_row,
    make_standard_price,
    render_html_table,
    unit,
)

MISSING_ID = 99
MAX_PRICE = "99999999999999.9999"


def _make_source(source_id, name, start=None, end=None, url=None) -> dict:
    web_config = {"start_date": start, "end_date": end, "base_url": url}
    return {"source_id": source_id, "source_name": name, "web_config": web_config}


def _make_price_series(
    start_id, config_id, start_date, step_days, prices, **kwargs
) -> list[dict]:
    days = (
        date.fromisoformat(start_date) + timedelta(step_days * i)
        for i in range(len(prices))
    )
    return [
        make_raw_price(start_id + i, config_id, day, price, **kwargs)
        for i, (day, price) in enumerate(zip(days, prices))
    ]


def _make_alpha_page(page_id, day, html, **kwargs) -> dict:
    return page(page_id, "price", html, source_id=ALPHA, page_date=day, **kwargs)


def _make_alpha_response(
    response_id,
    day,
    status,
    price,
    headers=("Öl & Ware", "Commodity"),
    method="POST",
    **kwargs,
) -> dict:
    body = render_html_table(
        (*headers, f"06-{day}"),
        ("Zinc", "", "n/a"),
        ("ZINC", "", price),
        ("Zinc", "Metals", "0"),
    )
    return recorded(
        response_id,
        f"https://a.example/2025-06{day}.html",
        status,
        body,
        method=method,
        **kwargs,
    )


_PRICE_TEXTS = [
    "1,234.5",
    "1 234",
    "\xa07\t",
    "-3",
    "0",
    ".5",
    "2.",
    "1e3",
    "1.00005",
    "2.675",
    "0.125",
    "-0.005",
]
_BAD_PRICE_TEXTS = [
    None,
    "",
    "nan",
    "inf",
    "1_000",
    "1.5d",
    "10-12",
    "１２",
    "1e15",
    "1e999",
    "100000000000000",
]
_BAD_DATE_TEXTS = [
    None,
    "",
    "2025-02-30",
    "2025-6-1",
    "2025-06-01T08:00:00",
    "2025-06-01 25:00:00",
    "01/06/2025",
]
_REPLIES = [
    '{"default": {"weight": "kg", "price": "USD"}, "commodities": {" COPPER": {"weight": "Tonne", "price": "EUR"}}}',
    '{"default": {"weight": "", "price": "", "extra": 1}, "commodities": {}}',
    '{"default": {"weight": 1000, "price": "USD"}, "commodities": {}}',
    '{"default": {"weight": "kg", "price": "USD"}, "commodities": {"Zinc": {"weight": "kg"}}}',
    '{"default": {"weight": "kg", "price": "USD"}, "commodities": []}',
    '{"default": {"weight": "kg", "price": "USD"}, "commodities": {}} Hope that helps!',
    '{"default": {"weight": "kg", "pri',
    "[]",
    "",
]

TABLES = {
    "sources": [
        _make_source(
            ALPHA,
            "Alpha Board",
            datetime(2024, 12, 30, 23, 30),
            url="https://a.example/REPLACEDATEHERE.html",
        ),
        {"source_id": BETA, "source_name": " beta "},
        _make_source(
            3, "\tQuorvath BOARD\xa0", datetime(2025, 7, 1), datetime(2025, 6, 1)
        ),
        _make_source(4, "Beta", end=datetime(2025, 2, 1)),
    ],
    "site_settings": [
        {
            "source_id": ALPHA,
            "method": "Post",
            "product_header": "Öl & Ware",
            "category_header": "Commodity",
        },
        {"source_id": 4, "method": "", "first_date": "2025-07-01", "form_fields": []},
        {
            "source_id": MISSING_ID,
            "request_headers": [None, {"name": None, "value": None}],
        },
    ],
    "recorded_responses": [
        _make_alpha_response(1, 10, 200, "1"),
        _make_alpha_response(2, 10, 999, "2"),
        _make_alpha_response(3, 10, 200, "3", try_no=2),
        _make_alpha_response(4, 11, 503, "4"),
        _make_alpha_response(5, 11, 304, "5", try_no=3),
        _make_alpha_response(6, 12, None, "6"),
        _make_alpha_response(7, 12, 200, "7", try_no=4),
        _make_alpha_response(8, 13, 200, "8", method="GET"),
        _make_alpha_response(9, 14, 200, "9", headers=("Commodity", "Sectors")),
        _make_alpha_response(10, 15, 204, "10") | {"body": None},
        _make_alpha_response(11, 15, 200, "11", try_no=2),
    ],
    "products": [
        *CATALOGUE["products"],
        product(4, " copper"),
        product(5, "Öl & <Gas>"),
        product(6, " "),
    ],
    "locations": [
        *CATALOGUE["locations"],
        {"location_id": 2, "location_name": "Inland"},
    ],
    "currencies": [
        *CATALOGUE["currencies"],
        currency(4, "usd"),
        currency(5, "CHF"),
        currency(6, "XAA"),
    ],
    "units": [
        *CATALOGUE["units"],
        unit(4, "KG", KG, 1.0),
        unit(5, "Dozen"),
        unit(6, " lb", 7, 2.0),
        unit(7, "loop", 6, 0.5),
        unit(8, "orphan", MISSING_ID, 1.0),
        unit(9, "nothing", KG, 0.0),
        unit(10, "g", TONNE, 1e6),
        unit(11, "unset", 9, None),
    ],
    "product_configs": [
        *CATALOGUE["product_configs"],
        config(10, ALPHA, 4, unit=5, quantity=0, source_url=""),
        config(14, ALPHA, 5, unit=6, currency=GBP, location=2, upload_on_pr=True),
        config(
            15,
            ALPHA,
            MISSING_ID,
            unit=MISSING_ID,
            currency=MISSING_ID,
            location=MISSING_ID,
            upload_on_pr=True,
        ),
        config(22, BETA, ZINC, unit=10, quantity="0.5", location=2, upload_on_pr=False),
        config(
            23,
            BETA,
            COPPER,
            unit=4,
            quantity=-2,
            last_update="2025-04-06 02:30:00.000001",
        ),
        config(31, 3, COPPER, currency=5),
        config(2**40, MISSING_ID, ZINC),
    ],
    "raw_prices": [
        *_make_price_series(
            100,
            ALPHA_COPPER,
            "2025-05-20",
            1,
            [100, 100, 100, 100, 100, 110, 1100, 111, 0, -5, 30, 112, 113, 9],
        ),
        *_make_price_series(
            200,
            ALPHA_ZINC,
            "2024-05-28",
            31,
            [50, 51, 52, 53, 54, 55, 56, 57, 58, 59, 60, 61, 62, 63],
        ),
        *_make_price_series(
            300,
            BETA_COPPER,
            "2025-05-20",
            7,
            ["0.0001", "0.2", "0.2001", MAX_PRICE],
            category=" METALS",
        ),
        *_make_price_series(400, 23, "2025-05-20", 7, [1, 2, 3], category=None),
        *_make_price_series(500, 14, "2025-05-19", 5, [8, 9, 7, 7], category=""),
        *_make_price_series(600, 22, "2025-05-05", 30, [3, 4]),
        make_raw_price(1, ALPHA_POWER, "2025-05-20", 1),
        make_raw_price(2, 10, "2025-05-20", 3),
        make_raw_price(3, 15, "2025-05-20", 4),
        make_raw_price(4, MISSING_ID, "2025-05-20", 5, source=ALPHA),
        make_raw_price(5, ALPHA_COPPER, "2025-05-20", 6, source=MISSING_ID),
        make_raw_price(6, 31, "2025-05-20", 7),
    ],
    "standard_prices": [
        make_standard_price(
            1,
            ALPHA,
            COPPER,
            "2025-05-20",
            100,
            location_id=PORT,
            raw_data_id=100,
            quantity=1,
            unit_id=KG,
        ),
        make_standard_price(2, ALPHA, ZINC, "2024-05-28", 50, raw_data_id=200),
        make_standard_price(3, ALPHA, ZINC, "2024-05-28", 50, raw_data_id=200),
        make_standard_price(4, ALPHA, ZINC, "2024-05-28", 51),
        make_standard_price(
            5, BETA, MISSING_ID, "2025-06-20", 1, raw_data_id=9999, unit_id=MISSING_ID
        ),
        make_standard_price(6, MISSING_ID, COPPER, "2025-06-01", 1, raw_data_id=4),
        make_standard_price(7, BETA, ZINC, "2025-06-01", 1, raw_data_id=3),
    ],
    "exchange_rates": [
        rate(1, "2025-03-01", USD, EUR, 0.9, 0.95, 0.85),
        rate(2, "2025-05-02", USD, EUR, 9.0, 0.8, 1.0),
        rate(3, "2025-05-05", USD, EUR, 0.0),
        rate(4, "2025-05-06", USD, EUR, 0.8, 0.7, 0.9),
        rate(5, "2025-05-06", EUR, 6, 4.0),
        rate(6, "2025-05-06", 5, 6, 2.0),
        rate(7, "2025-05-06", USD, GBP, 0.75),
        rate(8, "2025-05-06", GBP, 6, 5.0),
        rate(9, "2025-05-06", EUR, USD, 1.3),
        rate(10, "2025-05-07", USD, GBP, float("inf")),
        rate(11, "2025-05-08", USD, GBP, float("nan")),
        rate(12, "2025-05-06", USD, MISSING_ID, 2.0),
        rate(13, "2025-05-06", USD, USD, 3.0),
        rate(14, "2025-05-06", 4, 5, 3.0),
    ],
    "price_feed": [
        *(
            make_feed_row(100 + i, "Copper", text, f"2025-03-{i + 1:02}")
            for i, text in enumerate(_PRICE_TEXTS)
        ),
        *(
            make_feed_row(200 + i, "Zinc", text, "2025-03-01")
            for i, text in enumerate(_BAD_PRICE_TEXTS)
        ),
        *(
            make_feed_row(300 + i, "Tin", "5", text)
            for i, text in enumerate(_BAD_DATE_TEXTS)
        ),
        *[
            make_feed_row(
                1,
                " COPPER\n",
                "10",
                " 2025-06-05 23:59:59 ",
                at="2025-04-06 02:30:00",
                category=None,
            )
        ]
        * 3,
        make_feed_row(2, "copper", "11", "2025-06-05", at="2024-09-29 02:15:00"),
        make_feed_row(3, "Copper", "11", "2025-06-06", at="2024-09-29 02:45:00"),
        make_feed_row(
            4, "Copper", "101", "2025-05-20", at="2024-09-29 03:15:00.000001"
        ),
        make_feed_row(5, "Copper", "100", "2025-05-21", at="2024-12-31 23:59:59"),
        make_feed_row(6, "Coper", "1", "2025-06-01"),
        make_feed_row(7, "ol & <gas", "1", "2025-06-01"),
        make_feed_row(8, None, "1", "2025-06-01"),
        make_feed_row(9, " ", "1", "2025-06-01"),
        make_feed_row(10, "x" * 300, "1", "2025-06-01"),
        make_feed_row(11, "Copper", "1", "2025-06-01", source=MISSING_ID),
        make_feed_row(12, "Tin", "n/a", "2025-06-01"),
        *[make_feed_row(13, "tin ", "20", "2025-06-01")] * 2,
        make_feed_row(14, "TIN", "21", "2025-06-01"),
        make_feed_row(15, "Zinc", MAX_PRICE, "0025-06-01"),
    ],
    "config_sheet": [
        sheet_row(1, " Tin ", upload_on_pr=" TRUE"),
        sheet_row(2, "Tin", quantity="1.0", upload_on_pr="true"),
        sheet_row(3, "Tin", quantity="2", upload_on_pr="yes"),
        sheet_row(4, "Tin", quantity="3", uploaded_at="2025-04-01 09:00:00"),
        sheet_row(5, "TIN", unit_code="tonne"),
        sheet_row(6, "Copper", unit_code="tonne"),
        sheet_row(7, "Lead", source="Gamma", quantity="1,000"),
        sheet_row(8, "Nickel", source="beta", unit_code="stone"),
        sheet_row(9, None, source="Delta"),
        sheet_row(10, "Tin", location_name="port"),
        sheet_row(11, "Tin", current_currency="Usd"),
        sheet_row(12, 'A "long",\ncell', source="Epsilon"),
        {"sheet_row": 13, "uploaded_at": "2025-05-01 09:00:00"},
    ],
    "landed_pages": [
        make_price_page(
            1,
            "2025-06-10",
            ("Copper", "n/a"),
            ("COPPER", "1,200"),
            ("Copper", "7"),
            ("Tin", "5"),
        ),
        make_price_page(
            2,
            "2025-06-10",
            ("Copper", "8"),
            ("Zinc", "9"),
            fetched_at="2025-06-30 07:00:00",
        ),
        make_price_page(
            3,
            "2025-06-10",
            ("Zinc", "10"),
            ("Power", "2"),
            fetched_at="2025-06-10 07:00:00",
        ),
        make_price_page(
            4, "2025-05-20", ("Copper", "1"), url="https://a.example/2025-0520.html"
        ),
        make_price_page(5, "2025-06-19", ("Copper", "1"), source=BETA),
        make_price_page(6, "2025-06-20", ("Copper", "2"), source=BETA),
        make_price_page(7, "2025-06-20", ("Copper", "3"), source=None),
        make_price_page(8, "2025-06-21", ("Copper", "4"), page_date=None),
        _make_alpha_page(9, "2025-06-11", None, url="https://a.example/2025-0611.html"),
        _make_alpha_page(10, "2025-06-12", ""),
        _make_alpha_page(
            11,
            "2025-06-13",
            render_html_table(
                ("Commodity", "Sectors", "06-13"), ("Zinc", "", "1", "2")
            ),
        ),
        _make_alpha_page(
            12,
            "2025-06-14",
            render_html_table(("COMMODITY", "Sectors", "06-14"), ("Zinc", "", "1")),
        ),
        _make_alpha_page(
            13,
            "2025-06-15",
            render_html_table(("Commodity", "Sectors", "02-30"), ("Zinc", "", "1")),
        ),
        _make_alpha_page(
            14,
            "2025-01-01",
            render_html_table(
                ("Spot list",),
                ("Sectors", "Commodity", "(12-31)", "1-1", "01-01"),
                ("", "Zinc", "4", "5", "6"),
            )
            + render_html_table(
                ("Commodity", "1-1", "1-1", "02-29"),
                ("", "", "", ""),
                (),
                ("Copper", "7", "8", "9"),
                ("x",),
            ),
        ),
        _make_alpha_page(
            15,
            "2025-06-16",
            "<!-- <table><tr><td>Commodity --><script>'<table>'</script><TABLE><TR><TD>Menu <table><tr>"
            '<th title="a > b">Commodity<th>Sectors<th>6-16<tr><td>&#214;l &amp; &lt;Gas&gt;<td><b>Fuels</b> &nbsp;raw'
            "<td>1<!-- -->2</table> end</TABLE>",
        ),
        make_rate_page(
            20,
            "EUR",
            ("Friday 2 May 2025", "0.91", "0.9", "0.92"),
            ("Tuesday 6 May 2025", "0.8", "0.7", "0.9"),
        ),
        make_rate_page(
            21,
            "EUR",
            ("x 02 MAY 2025", "0.5", "0.4", "0.6"),
            fetched_at="2025-05-03 00:00:00",
        ),
        make_rate_page(
            22,
            "GBP",
            ("Monday 19 May 2025", "0.7"),
            ("Tuesday 20 May 2025",),
            ("Wednesday 21 May 2025", "1,5", "1", "2"),
            ("Thursday 22 May 2025", "0.7", "", "0.8"),
            ("Friday 31 June 2025", "0.7", "0.6", "0.8"),
            ("23 May 2025", "0.7", "0.6", "0.8"),
            ("", "", "", ""),
        ),
        make_rate_page(23, "JPY", ("Friday 2 May 2025", "150", "149", "151")),
        make_rate_page(
            24,
            "XAA",
            ("Friday 2 May 2025", "-1", "0", "1e999"),
            ("Saturday 3 May 2025", "-1", "0", "1"),
        ),
        make_rate_page(25, "CHF", html=None),
        make_currency_page(30, USD="US dollar", EUR="Euro", JPY=" Yen&nbsp;"),
        page(
            31,
            "currency",
            "<SELECT NAME=C1><option value=''>Pick<option value=JPY>Yen (new)<option>None</select>",
        ),
        page(
            32,
            "currency",
            '<select name="C2"><option value="ZZZ">Other</option></select>',
        ),
        page(33, "other", render_html_table(("Date",), ("1",))),
        *(
            _make_alpha_page(
                40 + i,
                None,
                None,
                remarks=f" {{{{input}}}} $1 \\n per kg {i}\n",
                unit_reply=reply,
            )
            for i, reply in enumerate(_REPLIES)
        ),
        _make_alpha_page(60, None, None, remarks=" "),
        make_price_page(
            61,
            "2025-06-22",
            ("Copper", "8"),
            ("Zinc", "-1"),
            ("", "2"),
            unit_reply=_REPLIES[0],
        ),
        make_price_page(
            62,
            "2025-06-23",
            ("Tin", "8"),
            ("Lead", "1"),
            unit_reply=reply(("LB", "chf"), tin=("g", "?")),
        ),
    ],
}
