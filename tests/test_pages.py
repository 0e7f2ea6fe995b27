"""Test row extraction from landed pages. The pages are synthetic."""

from datetime import date

from priceflow.pages import layout, prices, rates, tables
from priceflow.tables import LANDED_PAGES
from tests.market import page, make_price_page, make_rate_page, render_html_table
from tests.support import collect_sorted_rows


def landed(make_store, *pages):
    return make_store(landed_pages=pages).read(LANDED_PAGES)


def make_march_page(page_id, *page_tables):
    return make_price_page(
        page_id,
        "2025-03-28",
        html="".join(render_html_table(*rows) for rows in page_tables),
    )


def test_reads_price_from_column_matching_page_date(make_store):
    price_table = [
        ("Spot list",),
        ("Commodity", "Sectors", "03-27", "03-28", "Change"),
        ("Zinc", "Metals", "1", "2", "9%"),
    ]
    prices_df = prices.price_rows(
        landed(make_store, make_march_page(1, [("Home", "News")], price_table))
    )
    assert collect_sorted_rows(
        prices_df,
        "table_ix",
        "row_ix",
        "product",
        "product_category",
        "price_value",
        "price_date",
    ) == [(1, 2, "Zinc", "Metals", "2", date(2025, 3, 28))]


def test_page_status_reports_failure_reason(make_store):
    pages_df = landed(
        make_store,
        make_price_page(1, "2025-03-28", html=None),
        make_march_page(2, [("Commodity", "Sectors", "03-28"), ("", "", "")]),
        make_march_page(3, [("Commodity", "Sectors", "03-28"), ("Zinc", "Metals")]),
        make_march_page(
            4, [("Commodity", "Sectors", "03-27"), ("Zinc", "Metals", "1")]
        ),
        make_march_page(5, [("Commodity", "SECTORS", "3-28"), ("Zinc", "Metals", "1")]),
        make_march_page(
            6, [("Commodity", "Sectors", "(3-28)"), ("Zinc", "Metals", "1"), ("Tin",)]
        ),
    )
    assert collect_sorted_rows(
        prices.get_page_status(pages_df),
        "page_id",
        "status",
        "price_label",
        "price_rows",
    ) == [
        (1, "fetch_failed", None, 0),
        (2, "no_table", None, 0),
        (3, "ragged", None, 0),
        (4, "no_date_column", None, 0),
        (5, "missing_column", "3-28", 0),
        (6, "ok", "(3-28)", 2),
    ]


def test_tables_are_unioned_by_header_name(make_store):
    pages_df = landed(
        make_store,
        make_march_page(
            1, [("Commodity", "A"), ("x", "1")], [("B", "Commodity"), ("2", "y")]
        ),
    )
    assert collect_sorted_rows(
        tables.extract_table_cells(pages_df),
        "table_ix",
        "col_ix",
        "header",
        "cell_text",
    ) == [
        (0, 0, "Commodity", "x"),
        (0, 1, "A", "1"),
        (0, 2, "B", None),
        (1, 0, "Commodity", "y"),
        (1, 1, "A", None),
        (1, 2, "B", "2"),
    ]


def test_extracts_prices_with_custom_table_layout(make_store):
    html = render_html_table(("Gruppe", "Ware", "3-28"), ("Metalle", "Zink", "7"))
    pages_df = landed(
        make_store,
        page(1, "liste", html, page_date="2025-03-28"),
        make_price_page(2, "2025-03-28", ("a", "1")),
    )
    prices_df = prices.price_rows(
        pages_df, tables.TableLayout("liste", ("Ware", "Gruppe"))
    )
    assert collect_sorted_rows(
        prices_df, "product", "product_category", "price_value"
    ) == [("Zink", "Metalle", "7")]


def test_every_rate_row_gets_an_outcome(make_store):
    day = "Friday 2 May 2025"
    pages_df = landed(
        make_store,
        make_rate_page(
            1, "EUR", (day, "2", "1", "3"), (day, "2"), (day,), (day, "2", ""), ("", "")
        ),
    )
    assert collect_sorted_rows(
        rates.extract_rate_rows(pages_df),
        "row_ix",
        "average_rate",
        "min_rate",
        "outcome",
    ) == [
        (1, 2.0, 1.0, "ok"),
        (2, 2.0, None, "ok"),
        (3, None, None, "no_average"),
        (4, None, None, "bad_number"),
        (5, None, None, "bad_date"),
    ]


def test_header_catalog_applies_first_matching_rename_rule(make_store):
    pages_df = landed(
        make_store, make_march_page(1, [("Commodity", "Price date"), ("x", "y")])
    )
    catalog_df = layout.build_header_catalog(
        pages_df, [("DATE", "day"), ("price", "amount")]
    )
    assert collect_sorted_rows(catalog_df, "header", "renamed") == [
        ("Commodity", "Commodity"),
        ("Price date", "day"),
    ]
