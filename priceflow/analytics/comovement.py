"""Find products with similar price movements, to use as proxies when a product is no longer quoted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.analytics.series import weekly_closes
from priceflow.operators.neighbours import find_nearest_neighbours


def build_return_vectors(
    prices: DataFrame, configs: DataFrame, min_weeks: int
) -> DataFrame:
    """Build a sparse, L2-normalized vector of each product's weekly log returns, averaged across its series."""
    log_return = F.log(
        F.col("close").cast("double") / F.col("previous_close").cast("double")
    )
    mean_return = F.col("move")
    return (
        weekly_closes(prices)
        .join(configs.select("product_config_id", "product_id"), "product_config_id")
        .groupBy("product_id", F.unix_date("week_start").alias("week"))
        .agg(F.avg(log_return).alias("move"))
        .groupBy("product_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("week", mean_return))).alias("weeks"),
            F.bool_or(mean_return != 0).alias("moved"),
        )
        .filter(F.col("moved") & (F.size("weeks") >= min_weeks))
        .withColumn(
            "length",
            F.sqrt(F.aggregate("weeks.move", F.lit(0.0), lambda acc, x: acc + x * x)),
        )
        .select(
            F.col("product_id").alias("id"),
            F.col("weeks.week").alias("axes"),
            F.transform("weeks.move", lambda x: x / F.col("length")).alias("weights"),
        )
    )


def find_comoving_products(
    prices: DataFrame, configs: DataFrame, top_k: int = 5, min_weeks: int = 8
) -> DataFrame:
    """Find the `top_k` nearest neighbours by weekly returns for each product with at least `min_weeks` returns."""
    neighbours = find_nearest_neighbours(
        build_return_vectors(prices, configs, min_weeks), top_k
    )
    return neighbours.select(
        F.col("id").alias("product_id"), "place", "neighbour_id", "similarity"
    )
