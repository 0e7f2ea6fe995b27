"""Lineage, freshness and reconciliation checks across the page, raw and standardized stages."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.conversion.si_units import with_standard_unit
from priceflow.operators.joins import join_lookup, refers_to


def trace_raw_to_standard(
    raw_prices: DataFrame, standard_prices: DataFrame
) -> DataFrame:
    """Classify each raw price by its standardized row count: pending (0), standardized (1) or repeated (2+)."""
    link_stats = (
        standard_prices.filter(F.col("raw_data_id").isNotNull())
        .groupBy("raw_data_id")
        .agg(F.min("standard_id").alias("standard_id"), F.count("*").alias("links"))
    )
    link_count = F.zeroifnull("links")
    status = (
        F.when(link_count == 0, "pending")
        .when(link_count == 1, "standardized")
        .otherwise("repeated")
    )
    return raw_prices.join(link_stats, "raw_data_id", "left").select(
        "raw_data_id",
        "source_id",
        "price_date",
        "standard_id",
        link_count.alias("links"),
        status.alias("status"),
    )


def compute_source_freshness(
    sources: DataFrame,
    pages: DataFrame,
    raw_prices: DataFrame,
    standard_prices: DataFrame,
    run_date: date,
) -> DataFrame:
    """Return each source's latest date per stage, with counts of pending raw rows and failed fetches."""
    is_fetched = F.col("has_html")
    page_stats = (
        pages.filter(F.col("page_kind") == "price")
        .groupBy("source_id")
        .agg(
            F.max(F.when(is_fetched, F.col("page_date"))).alias("last_page_date"),
            F.count_if(~is_fetched).alias("failed_fetches"),
        )
    )
    standard_stats = standard_prices.groupBy("source_id").agg(
        F.max("source_date").alias("last_standard_date")
    )
    is_pending = F.coalesce(
        F.col("price_date") > F.col("last_standard_date"), F.lit(True)
    )
    raw_stats = (
        join_lookup(
            raw_prices.groupBy("source_id", "price_date").count(),
            standard_stats,
            ["source_id"],
        )
        .groupBy("source_id")
        .agg(
            F.max("price_date").alias("last_raw_date"),
            F.sum(F.when(is_pending, F.col("count"))).alias("pending_rows"),
        )
    )
    return (
        sources.join(page_stats, "source_id", "left")
        .join(raw_stats, "source_id", "left")
        .join(standard_stats, "source_id", "left")
        .select(
            "source_id",
            "last_page_date",
            "last_raw_date",
            "last_standard_date",
            F.datediff(F.lit(run_date), "last_standard_date").alias("days_behind"),
            F.zeroifnull("pending_rows").alias("pending_rows"),
            F.zeroifnull("failed_fetches").alias("failed_fetches"),
        )
    )


def _list_mismatched_columns(**pairs: tuple[str, str]) -> Column:
    """Return the space-separated names of the column pairs that differ under null-safe comparison."""
    return F.concat_ws(
        " ",
        *(
            F.when(~F.equal_null(actual, expected), name)
            for name, (actual, expected) in pairs.items()
        )
    )


def reconcile_standard_prices(
    standard_prices: DataFrame,
    raw_prices: DataFrame,
    configs: DataFrame,
    units: DataFrame,
) -> DataFrame:
    """Compare standardized prices with their current raw rows and configs, returning one `finding` per discrepancy."""
    raw_values = raw_prices.selectExpr(
        "raw_data_id AS raw_id",
        "price_date",
        "product_config_id",
        "source_id AS raw_source_id",
        "price_value",
    )
    config_values = with_standard_unit(configs, units).selectExpr(
        "product_config_id AS config_id",
        "product_id AS config_product_id",
        "location_id AS config_location_id",
        "nullifzero(input_quantity) AS config_quantity",
        "unit_id AS config_unit_id",
    )
    raw_mismatches = _list_mismatched_columns(
        source=("source_id", "raw_source_id"),
        date=("source_date", "price_date"),
        price=("price_usd", "price_value"),
    )
    config_mismatches = _list_mismatched_columns(
        product=("product_id", "config_product_id"),
        location=("location_id", "config_location_id"),
        quantity=("quantity", "config_quantity"),
        unit=("unit_id", "config_unit_id"),
    )
    findings = (
        F.when(F.isnull("raw_data_id"), "no_lineage")
        .when(F.isnull("raw_findings"), "raw_missing")
        .when(F.isnull("config_id"), "config_missing")
        .otherwise(F.concat_ws(" ", "raw_findings", config_mismatches))
    )
    # Compare with the raw row before the config join, so the shuffle carries only the result, not the compared columns.
    return (
        standard_prices.join(
            raw_values, refers_to("raw_data_id", "raw_id", "standard_id"), "left"
        )
        .withColumn("raw_findings", F.when(F.isnotnull("raw_id"), raw_mismatches))
        .join(
            config_values,
            refers_to("product_config_id", "config_id", "standard_id"),
            "left",
        )
        .select(
            "standard_id",
            F.explode(F.split(findings, " ")).alias("finding"),
            "raw_data_id",
        )
        .filter(F.col("finding") != "")
    )
