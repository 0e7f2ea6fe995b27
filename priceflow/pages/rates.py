"""Parsing exchange-rate history pages and the currency list in their search form."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.functions.dates import spelled_date
from priceflow.functions.numbers import finite_double
from priceflow.functions.text import trim_whitespace
from priceflow.operators.columns import with_columns_evaluated_once
from priceflow.operators.merge import first_per_key
from priceflow.pages.markup import scan_options
from priceflow.pages.tables import (
    RATE_LAYOUT,
    get_cell_by_header,
    data_rows,
    with_data_tables,
)

# Maps each stored rate column to its header on the page.
RATE_HEADERS = {"average_rate": "Average", "min_rate": "Min", "max_rate": "Max"}

CURRENCY_SELECT = "C1"


def extract_rate_rows(pages: DataFrame) -> DataFrame:
    """Extract every data row from the rate pages, with its date, rates and validation `outcome`.

    The outcome is bad_date, bad_number (a rate is present but cannot be parsed), no_average or ok. Invalid rows
    have null rates and retain their raw `cells`.
    """
    page_cols = ("page_id", "fetched_at", "page_date", "from_code", "to_code")
    parsed_df = with_data_tables(
        pages.select(*page_cols, "page_kind", "html"), RATE_LAYOUT
    )
    text_cols = {
        f"{name}_text": get_cell_by_header(header)
        for name, header in {"date": "Date", **RATE_HEADERS}.items()
    }
    typed_cols = {
        "rate_date": spelled_date("date_text"),
        **{name: finite_double(f"{name}_text") for name in RATE_HEADERS},
    }
    has_invalid_rate = " OR ".join(
        f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in RATE_HEADERS
    )
    outcome_expr = f"""CASE
        WHEN rate_date IS NULL THEN 'bad_date'
        WHEN {has_invalid_rate} THEN 'bad_number'
        WHEN average_rate IS NULL THEN 'no_average'
        ELSE 'ok'
    END"""
    valid_rate_exprs = (
        f"if(outcome = 'ok', {name}, NULL) AS {name}" for name in RATE_HEADERS
    )
    return (
        with_columns_evaluated_once(
            data_rows(parsed_df, "NOT ragged", *page_cols).withColumns(text_cols),
            typed_cols,
        )
        .withColumn("outcome", F.expr(outcome_expr))
        .withColumn("cells", F.expr("if(outcome = 'ok', NULL, cells)"))
        .selectExpr(
            *page_cols,
            "table_ix",
            "row_ix",
            "cells",
            "rate_date",
            *valid_rate_exprs,
            "outcome",
        )
    )


def extract_currency_options(
    pages: DataFrame, select_name: str = CURRENCY_SELECT
) -> DataFrame:
    """Extract the codes and names from each currency page, keeping the first occurrence of duplicate codes."""
    options_type = pa.list_(pa.struct([("value", pa.string()), ("text", pa.string())]))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            options = [
                scan_options(html, select_name) for html in batch["html"].to_pylist()
            ]
            yield batch.drop_columns(["html"]).append_column(
                "options", pa.array(options, options_type)
            )

    currencies = (
        pages.filter((F.col("page_kind") == "currency") & F.col("html").isNotNull())
        .select("page_id", "fetched_at", "html")
        .mapInArrow(
            scan_batches,
            "page_id bigint, fetched_at timestamp_ntz, options array<struct<value string, text string>>",
        )
        .select(
            "page_id",
            "fetched_at",
            F.posexplode("options").alias("option_ix", "option"),
        )
        .filter(F.col("option.value") != "")
        .select(
            "page_id",
            "fetched_at",
            "option_ix",
            F.col("option.value").alias("currency_code"),
            trim_whitespace("option.text").alias("currency_name"),
        )
    )
    return first_per_key(currencies, ["page_id", "currency_code"], ["option_ix"]).drop(
        "option_ix"
    )
