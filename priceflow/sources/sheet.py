"""Read the manually maintained product spreadsheet from a delimited file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceflow.functions.dates import utc_now
from priceflow.operators.columns import require_columns
from priceflow.sources.scratch import materialize

# Maps spreadsheet headers to table column names.
SHEET_HEADERS = {
    "Product": "product_name",
    "Location": "location_name",
    "Source": "source_name",
    "Current Currency": "current_currency",
    "Current Unit": "current_unit",
    "Current Quantity": "current_quantity",
    "Upload on PR": "upload_on_pr",
}


def read_sheet_file(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """Read the file into the `config_sheet` schema, with `sheet_row` increasing in file order.

    Columns are matched by header, in any order, and all cells are read as strings. Quoted cells may contain
    delimiters, doubled quotes and line breaks, as exported by spreadsheet programs.
    """
    raw_df = spark.read.csv(
        path,
        sep=delimiter,
        header=True,
        multiLine=True,
        escape='"',
        enforceSchema=False,
    )
    require_columns(raw_df, SHEET_HEADERS, f"The sheet {path}")
    return materialize(
        raw_df.select(
            (F.monotonically_increasing_id() + 1).alias("sheet_row"),
            utc_now().alias("uploaded_at"),
            *(raw_df[header].alias(name) for header, name in SHEET_HEADERS.items()),
        )
    )
