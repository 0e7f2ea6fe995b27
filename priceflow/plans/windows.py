"""Plan the next date range to extract from each source."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.functions.dates import date_sequence
from priceflow.plans.sites import with_site_settings
from priceflow.settings import FIRST_PRICE_DATE


def plan_extraction_windows(
    sources: DataFrame,
    standard_prices: DataFrame,
    run_date: date,
    first_date: date = FIRST_PRICE_DATE,
    sites: DataFrame | None = None,
) -> DataFrame:
    """Return each source's inclusive extraction window, its `base_url` and the `basis` for its start date.

    A configured start date takes precedence. Otherwise extraction resumes at the high-water mark (the last
    standardized date), which is re-read in case it was incomplete. A source with neither starts at its first
    date in `sites`, falling back to `first_date`.
    """
    high_water_marks = standard_prices.groupBy("source_id").agg(
        F.max("source_date").alias("high_water")
    )
    configured_start = F.col("web_config.start_date").cast("date")
    configured_end = F.when(
        configured_start.isNotNull(), F.col("web_config.end_date").cast("date")
    )
    start = F.coalesce(configured_start, "high_water", "first_date", F.lit(first_date))
    end = F.coalesce(configured_end, F.lit(run_date))
    basis = (
        F.when(configured_start.isNotNull(), "web_config")
        .when(F.col("high_water").isNotNull(), "high_water")
        .otherwise("default")
    )
    return (
        with_site_settings(sources, sites, "first_date")
        .join(high_water_marks, "source_id", "left")
        .select(
            "source_id",
            basis.alias("basis"),
            "high_water",
            start.alias("start_date"),
            end.alias("end_date"),
            F.greatest(F.datediff(end, start) + 1, F.lit(0)).alias("day_count"),
            "web_config.base_url",
        )
    )


def planned_days(windows: DataFrame) -> DataFrame:
    """Explode the windows into one row per source and `request_date`."""
    request_dates = date_sequence(F.col("start_date"), F.col("end_date"))
    return windows.select(
        "source_id", "base_url", F.explode(request_dates).alias("request_date")
    )
