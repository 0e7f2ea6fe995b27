"""Validate the product spreadsheet and build config history from its uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.functions.numbers import amount
from priceflow.functions.text import says_true, trim_whitespace
from priceflow.intake.feed import is_valid
from priceflow.intake.matching import with_dimension_id
from priceflow.operators.ordering import with_adjacent_rows
from priceflow.sources.scratch import materialize

# Maps each stored column to the required spreadsheet column it is matched against.
_NAME_COLUMNS = {
    "source_name": "source_name",
    "product_name": "product_name",
    "unit_code": "current_unit",
    "location_name": "location_name",
    "currency_code": "current_currency",
}


def parse_cells(sheet: DataFrame) -> DataFrame:
    """Trim names (null if blank) and parse the quantity and publish flag. `cells` preserves the raw values."""
    return sheet.select(
        "sheet_row",
        "uploaded_at",
        *(
            F.nullif(trim_whitespace(column), F.lit("")).alias(name)
            for name, column in _NAME_COLUMNS.items()
        ),
        amount("current_quantity").alias("input_quantity"),
        says_true("upload_on_pr").alias("upload_on_pr"),
        F.struct(*_NAME_COLUMNS.values(), "current_quantity", "upload_on_pr").alias(
            "cells"
        ),
    )


def validate_sheet(
    sheet: DataFrame, locations: DataFrame, currencies: DataFrame, units: DataFrame
) -> DataFrame:
    """Parse the sheet, resolve dimension IDs and add a `rejection` reason, which is null for valid rows.

    Locations, currencies and units must already exist, as the sheet cannot create them.
    """
    df = with_dimension_id(
        parse_cells(sheet), locations, "location_name", "location_id"
    )
    df = with_dimension_id(df, currencies, "currency_code", "currency_id")
    df = with_dimension_id(df, units, "unit_code", "unit_id")
    rejection = (
        F.when(F.col("input_quantity").isNull(), "bad_quantity")
        .when(
            F.greatest(*(F.col(name).isNull() for name in _NAME_COLUMNS)), "blank_field"
        )
        .when(F.col("location_id").isNull(), "unknown_location")
        .when(F.col("currency_id").isNull(), "unknown_currency")
        .when(F.col("unit_id").isNull(), "unknown_unit")
    )
    return df.withColumn("rejection", rejection).withColumnsRenamed(
        {"currency_id": "input_currency_id", "unit_id": "input_unit_id"}
    )


def build_config_history(validated_sheet: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a config's currency, quantity and publish flag."""
    key_columns = ["source_name", "product_name", "unit_code", "location_name"]
    tracked_columns = ["currency_code", "input_quantity", "upload_on_pr"]
    order_columns = ["uploaded_at", "sheet_row"]
    uploads = materialize(
        validated_sheet.filter(is_valid()).select(
            *key_columns, *tracked_columns, *order_columns
        )
    )
    changes = (
        with_adjacent_rows(uploads, key_columns, order_columns, carry=tracked_columns)
        .filter(~F.col("previous").eqNullSafe(F.struct(*tracked_columns)))
        .select(uploads.columns)
    )
    return with_adjacent_rows(
        changes, key_columns, order_columns, carry=["uploaded_at"]
    ).select(
        "sheet_row",
        *key_columns,
        *tracked_columns,
        F.col("position").cast("int").alias("version_no"),
        F.col("uploaded_at").alias("valid_from"),
        F.col("next.uploaded_at").alias("valid_to"),
    )
