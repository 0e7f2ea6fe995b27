"""Report scraped product names with no matching config and suggest likely matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.functions.text import name_key
from priceflow.intake.feed import parse_feed_rows
from priceflow.intake.matching import LISTING_KEY
from priceflow.operators.edit_distance import find_fuzzy_matches
from priceflow.operators.joins import join_lookup


def unmatched_rows(feed: DataFrame, config_map: DataFrame) -> DataFrame:
    """Return `parse_feed_rows` output for rows with a valid date but no matching config, including duplicates."""
    unmatched = feed.withColumn("product_key", name_key("product")).join(
        config_map, list(LISTING_KEY), "left_anti"
    )
    return parse_feed_rows(unmatched.drop("product_key")).filter(
        "price_date IS NOT NULL"
    )


def unknown_products(
    feed: DataFrame, config_map: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the row count and date range for each source's unmatched product names.

    `in_catalogue` is true when the product exists and only its config is missing.
    """
    catalogue = products.select(
        name_key("product_name").alias("product_key"), F.lit(True).alias("in_catalogue")
    )
    unmatched_stats = (
        unmatched_rows(feed, config_map)
        .filter(F.col("product_key") != "")
        .groupBy(*LISTING_KEY)
        .agg(
            F.count_distinct("seq").alias("feed_rows"),
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
        )
    )
    return join_lookup(unmatched_stats, catalogue.distinct(), ["product_key"]).fillna(
        {"in_catalogue": False}
    )


def suggest_spellings(
    feed: DataFrame, config_map: DataFrame, max_distance: int = 2
) -> DataFrame:
    """For each unmatched name, suggest the closest configured name from the same source within `max_distance` edits.

    Ties go to the newest config. `candidates` counts all names within the threshold, so 1 means an unambiguous match.
    """
    unmatched = (
        unmatched_rows(feed, config_map)
        .filter(F.col("product_key") != "")
        .select(*LISTING_KEY)
        .distinct()
    )
    fuzzy_matches = find_fuzzy_matches(
        unmatched, config_map.select(*LISTING_KEY), max_distance
    )
    config_lookup = config_map.withColumnRenamed("product_key", "suggested_key")
    best_match = F.max_by(
        F.struct("suggested_key", "product_config_id", "distance"),
        F.struct(-F.col("distance"), "product_config_id"),
    )
    return (
        fuzzy_matches.toDF(*LISTING_KEY, "suggested_key", "distance")
        .join(config_lookup, ["source_id", "suggested_key"])
        .groupBy(*LISTING_KEY)
        .agg(best_match.alias("nearest"), F.count("*").alias("candidates"))
        .select(*LISTING_KEY, "nearest.*", "candidates")
    )
