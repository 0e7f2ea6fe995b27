"""Detecting header drift in scraped tables, since a changed header silently stops price extraction for a source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.functions.dates import label_month_day
from priceflow.operators.columns import RenameRules, renamed
from priceflow.operators.ordering import with_adjacent_rows
from priceflow.pages.tables import PRICE_LAYOUT, RATE_LAYOUT, with_data_tables
from priceflow.sources.scratch import materialize

# Maps a substring of a scraped header to the store's standard column name.
STANDARD_NAMES: RenameRules = (
    ("commodity", "product"),
    ("sectors", "product_category"),
    ("price", "price_value"),
    ("date", "price_date"),
)


def build_header_catalog(
    pages: DataFrame, rules: RenameRules = STANDARD_NAMES
) -> DataFrame:
    """Return one row per page kind and header, with its standard name, parsed month and day, and page count."""
    header = F.col("header")
    return (
        with_data_tables(pages.select("page_kind", "html"), PRICE_LAYOUT, RATE_LAYOUT)
        .select(
            "page_kind",
            F.explode(F.coalesce("page_headers", F.array())).alias("header"),
        )
        .groupBy("page_kind", "header")
        .count()
        .select(
            "page_kind",
            header,
            renamed(header, rules).alias("renamed"),
            label_month_day(header).alias("month_day"),
            F.col("count").alias("page_count"),
        )
    )


def _layout_signature(table: Column) -> Column:
    masked_headers = F.transform(
        table.headers,
        lambda h: F.when(label_month_day(h).isNull(), h).otherwise("<date>"),
    )
    return F.array_join(masked_headers, "|")


def detect_layout_changes(pages: DataFrame) -> DataFrame:
    """Return price pages whose first table's headers differ from the source's previous page, ignoring date values."""
    order_cols = ["page_date", "fetched_at", "page_id"]
    valid_pages = pages.dropna(subset=["source_id", "page_date"]).select(
        "source_id", *order_cols, "page_kind", "html"
    )
    layouts = with_data_tables(valid_pages, PRICE_LAYOUT).select(
        "source_id",
        *order_cols,
        F.explode(F.transform(F.slice("tables", 1, 1), _layout_signature)).alias(
            "layout"
        )
    )
    return (
        with_adjacent_rows(
            materialize(layouts), ["source_id"], order_cols, carry=["page_id", "layout"]
        )
        .filter(F.col("layout") != F.col("previous.layout"))
        .select(
            "page_id",
            "source_id",
            "page_date",
            F.col("previous.page_id").alias("previous_page_id"),
            F.col("previous.layout").alias("old_layout"),
            F.col("layout").alias("new_layout"),
        )
    )
