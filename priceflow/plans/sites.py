"""Per-site settings: collection start date, request options and column headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.tables import SITE_SETTINGS

REQUEST_SETTINGS = ("method", "request_headers", "form_fields")
HEADER_SETTINGS = ("product_header", "category_header")


def with_site_settings(
    df: DataFrame, sites: DataFrame | None, *settings: str
) -> DataFrame:
    """Join the given settings on `source_id` from a table with the `site_settings` schema. Null means the default."""
    if sites is None:
        return df.withColumns(
            {
                name: F.lit(None).cast(SITE_SETTINGS.schema[name].dataType)
                for name in settings
            }
        )
    return df.join(sites.select("source_id", *settings), "source_id", "left")
