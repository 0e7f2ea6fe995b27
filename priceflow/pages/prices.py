"""Parsing daily price pages, whose price columns have a month and day as their header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.functions.dates import resolve_month_day, label_month_day, month_day
from priceflow.pages.tables import (
    PRICE_LAYOUT,
    TableLayout,
    get_cell_by_header,
    data_rows,
    with_data_tables,
)
from priceflow.plans.sites import HEADER_SETTINGS

MAX_DAYS_TO_OTHER_DATE = 31

_PAGE_COLUMNS = ("page_id", "source_id", "fetched_at")
_STATUS_EXPR = """CASE
    WHEN tables IS NULL THEN 'fetch_failed'
    WHEN size(tables) = 0 THEN 'no_table'
    WHEN ragged THEN 'ragged'
    WHEN price_label IS NULL THEN 'no_date_column'
    WHEN size(lacking_headers) > 0 THEN 'missing_column'
    ELSE 'ok'
END"""


def _required_headers(pages: DataFrame, layout: TableLayout) -> Column:
    """Return the layout's required headers, applying any site-specific overrides present on the page."""
    headers = [F.lit(header) for header in layout.required_headers]
    for header_ix, override_col in enumerate(HEADER_SETTINGS):
        if override_col in pages.columns:
            headers[header_ix] = F.coalesce(override_col, headers[header_ix])
    return F.array(*headers).alias("required_headers")


def _parse_price_pages(pages: DataFrame, layout: TableLayout) -> DataFrame:
    """Parse price pages, adding their tables, `price_label` (the header matching the page date) and `status`."""
    page_date_headers = F.filter(
        "page_headers",
        lambda header: label_month_day(header) == month_day(F.col("page_date")),
    )
    projected_df = pages.select(
        *_PAGE_COLUMNS,
        "page_date",
        "page_kind",
        "html",
        _required_headers(pages, layout)
    )
    return (
        with_data_tables(projected_df, layout)
        .withColumn(
            "price_label", F.when(~F.col("ragged"), F.get(page_date_headers, 0))
        )
        .withColumn(
            "lacking_headers", F.array_except("required_headers", "page_headers")
        )
        .withColumn("status", F.expr(_STATUS_EXPR))
    )


def _scraped_fields() -> list[Column]:
    product_header, category_header = (
        F.col("required_headers")[header_ix] for header_ix in (0, 1)
    )
    return [
        get_cell_by_header(product_header).alias("product"),
        get_cell_by_header(category_header).alias("product_category"),
        get_cell_by_header(F.col("price_label")).alias("price_value"),
    ]


def get_page_status(pages: DataFrame, layout: TableLayout = PRICE_LAYOUT) -> DataFrame:
    """Return each price page's parse status, the price header for its date, and its price row count."""
    return _parse_price_pages(pages, layout).selectExpr(
        "page_id",
        "source_id",
        "page_date",
        "status",
        "price_label",
        "if(status = 'ok', aggregate(tables, 0L, (total, t) -> total + size(t.rows)), 0) AS price_rows",
    )


def price_rows(
    pages: DataFrame, layout: TableLayout = PRICE_LAYOUT, keep_unusable: bool = False
) -> DataFrame:
    """Extract the product, category and price for the page date from every usable page, as raw strings.

    With `keep_unusable`, each unusable page yields one row with null cell values and the failure reason in `status`.
    """
    passthrough_cols = (
        *_PAGE_COLUMNS,
        "page_date",
        "price_label",
        "status",
        "required_headers",
    )
    rows = data_rows(
        _parse_price_pages(pages, layout),
        "status = 'ok'",
        *passthrough_cols,
        keep_unusable=keep_unusable
    )
    return rows.select(
        *_PAGE_COLUMNS,
        "status",
        "table_ix",
        "row_ix",
        *_scraped_fields(),
        F.col("page_date").alias("price_date")
    )


def extract_other_date_rows(
    pages: DataFrame, layout: TableLayout = PRICE_LAYOUT
) -> DataFrame:
    """Extract prices for nearby dates other than the page date from usable pages, one row per cell."""
    page_date = F.col("page_date")

    def parse_date_header(header: Column, col_ix: Column) -> Column:
        price_date = resolve_month_day(
            label_month_day(header), page_date, MAX_DAYS_TO_OTHER_DATE
        )
        return F.struct(
            col_ix.alias("col_ix"),
            header.alias("price_label"),
            price_date.alias("price_date"),
        )

    other_days = F.filter(
        F.transform("page_headers", parse_date_header),
        lambda column: column.price_date != page_date,
    )
    parsed_df = _parse_price_pages(pages, layout).withColumn("other_days", other_days)
    return (
        data_rows(
            parsed_df,
            "status = 'ok' AND size(other_days) > 0",
            *_PAGE_COLUMNS,
            "other_days",
            "required_headers"
        )
        .select("*", F.inline_outer("other_days"))
        .select(
            *_PAGE_COLUMNS,
            "table_ix",
            "row_ix",
            "col_ix",
            *_scraped_fields(),
            "price_date"
        )
    )
