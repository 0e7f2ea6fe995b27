"""Detecting the data tables on a page and mapping their cells to headers."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.operators.batches import split_batches
from priceflow.pages.markup import scan_tables

_PAGES_IN_MEMORY = 200


@dataclass(frozen=True)
class TableLayout:
    """Rules for detecting the data tables on one kind of page.

    The header row is the first row with a cell that equals any of `required_headers`, ignoring case.
    """

    page_kind: str
    required_headers: tuple[str, ...]
    keep_blank_rows: bool = False


# Headers as they appear on the sites. Order matters for price pages: product, then category.
PRICE_LAYOUT = TableLayout("price", ("Commodity", "Sectors"))
RATE_LAYOUT = TableLayout(
    "rate",
    ("Date", "%", "Min", "Average", "Max", "First", "Last"),
    keep_blank_rows=True,
)


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grids_type = pa.list_(pa.list_(pa.list_(pa.string())))
    for batch in split_batches(batches, _PAGES_IN_MEMORY):
        grids = [
            None if html is None else scan_tables(html)
            for html in batch["html"].to_pylist()
        ]
        yield batch.drop_columns(["html"]).append_column(
            "grids", pa.array(grids, grids_type)
        )


def with_grids(pages: DataFrame) -> DataFrame:
    """Replace `html` with `grids`: cell text nested by table and row, or null for a failed fetch.

    Spark cannot push filters or column pruning through `mapInArrow`, so filter and select beforehand.
    """
    schema_df = pages.drop("html").withColumn(
        "grids", F.lit(None).cast("array<array<array<string>>>")
    )
    return pages.mapInArrow(_scan_batches, schema_df.schema)


def table_rows(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per HTML table row, with its cell text."""
    return (
        with_grids(pages.filter(F.col("html").isNotNull()).select("page_id", "html"))
        .select("page_id", F.posexplode("grids").alias("table_ix", "grid"))
        .select("page_id", "table_ix", F.posexplode("grid").alias("row_ix", "cells"))
    )


# SQL expressions that convert a page's grids into data tables. Each step overwrites the `tables` array.
_TABLE_STEPS = (
    # Index the tables and find the first row in each that contains one of the `required` headers.
    """transform(tables, (grid, table_ix) -> named_struct(
        'table_ix', table_ix,
        'header_row_ix', int(array_position(
            transform(grid, cells -> exists(cells, cell -> array_contains(required, lower(cell)))), true
        )) - 1,
        'grid', grid
    ))""",
    "filter(tables, t -> t.header_row_ix >= 0)",
    # Split each table into its header and the data rows below it.
    """transform(tables, t -> named_struct(
        'table_ix', t.table_ix,
        'header_row_ix', t.header_row_ix,
        'headers', t.grid[t.header_row_ix],
        'rows', filter(
            transform(t.grid, (cells, row_ix) -> named_struct('row_ix', row_ix, 'cells', cells)),
            r -> r.row_ix > t.header_row_ix AND exists(r.cells, cell -> keep_blank_rows OR cell <> '')
        )
    ))""",
    "filter(tables, t -> size(t.rows) > 0)",
    """transform(tables, t -> struct(
        t.table_ix, t.header_row_ix, t.headers, t.rows, array_max(transform(t.rows, r -> size(r.cells))) AS widest
    ))""",
)


def with_data_tables(pages: DataFrame, *layouts: TableLayout) -> DataFrame:
    """Filter to the page kinds in `layouts` and replace `html` with three parsed columns.

    `tables` lists the tables that have a header and data rows: table_ix, header_row_ix, headers,
    rows (row_ix, cells) and widest, the maximum cell count of a data row.
    `ragged` is true if any table's widest row and header differ in width, in which case cells may be
    misaligned with their headers.
    `page_headers` lists the distinct headers of all tables in order of first appearance.

    If `pages` has a `required_headers` column, it overrides the layouts' required headers.
    """
    page_kind = F.col("page_kind")
    layout_headers = (
        F.when(
            page_kind == layout.page_kind,
            F.lit([header.lower() for header in layout.required_headers]),
        )
        for layout in layouts
    )
    header_overrides = F.transform("required_headers", lambda header: F.lower(header))
    config_cols = {
        "required": (
            header_overrides
            if "required_headers" in pages.columns
            else F.coalesce(*layout_headers)
        ),
        "keep_blank_rows": page_kind.isin(
            [layout.page_kind for layout in layouts if layout.keep_blank_rows]
        ),
    }
    parsed_df = with_grids(
        pages.filter(page_kind.isin([layout.page_kind for layout in layouts]))
    )
    parsed_df = parsed_df.withColumnRenamed("grids", "tables").withColumns(config_cols)
    for step in _TABLE_STEPS:
        parsed_df = parsed_df.withColumn("tables", F.expr(step))
    return parsed_df.drop(*config_cols).selectExpr(
        "*",
        "exists(tables, t -> t.widest <> size(t.headers)) AS ragged",
        "array_distinct(flatten(tables.headers)) AS page_headers",
    )


def data_rows(
    pages: DataFrame,
    predicate: str,
    *passthrough_cols: str,
    keep_unusable: bool = False,
) -> DataFrame:
    """Explode pages matching `predicate` into data rows: `passthrough_cols`, table_ix, headers, row_ix, cells.

    With `keep_unusable`, each non-matching page yields one row with the last four columns null. The predicate is
    applied inside the generator because a filter would be pushed down and compute the tables a second time.
    """
    generator_func = "inline_outer" if keep_unusable else "inline"
    tables = pages.selectExpr(
        *passthrough_cols, f"{generator_func}(CASE WHEN {predicate} THEN tables END)"
    )
    return tables.selectExpr(
        *passthrough_cols, "table_ix", "headers", "inline_outer(rows)"
    )


def get_cell_by_header(header: Column | str) -> Column:
    """Return a data row's cell for the first exact match of `header`, or null if the header or cell is missing."""
    return F.get("cells", (F.array_position("headers", header) - 1).cast("int"))


def extract_table_headers(pages: DataFrame) -> DataFrame:
    """Return one row per data table on the price and rate pages, with its headers and size."""
    parsed_df = with_data_tables(
        pages.select("page_id", "page_kind", "html"), PRICE_LAYOUT, RATE_LAYOUT
    )
    return parsed_df.select(
        "page_id", F.inline(F.coalesce("tables", F.array()))
    ).selectExpr(
        "page_id",
        "table_ix",
        "header_row_ix",
        "headers",
        "bigint(size(rows)) AS data_rows",
        "widest",
        "widest <> size(headers) AS ragged",
    )


def extract_table_cells(pages: DataFrame) -> DataFrame:
    """Union each page's tables by header and unpivot to one row per cell, so header changes don't alter the schema."""
    parsed_df = with_data_tables(
        pages.select("page_id", "page_kind", "html"), PRICE_LAYOUT, RATE_LAYOUT
    )
    return (
        data_rows(parsed_df, "NOT ragged", "page_id", "page_headers")
        .select("*", F.posexplode_outer("page_headers").alias("col_ix", "header"))
        .select(
            "page_id",
            "table_ix",
            "row_ix",
            "col_ix",
            "header",
            get_cell_by_header(F.col("header")).alias("cell_text"),
        )
    )
