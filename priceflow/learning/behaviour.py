"""Cluster series by price behaviour. List prices rarely change and can be scraped less often than spot prices."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.analytics.series import series_window, filter_positive_prices
from priceflow.sources.scratch import materialize
from priceflow.sources.store import PriceStore
from priceflow.tables import RAW_PRICES, SERIES_KEY, Table

BEHAVIOUR_CENTRES = Table("behaviour_centres", "models")

_FEATURE_COLUMNS = ("flat_share", "typical_move")


def compute_series_features(prices: DataFrame, min_prices: int) -> DataFrame:
    """Compute the fraction of unchanged quotes and the median absolute log return for each series."""
    price = F.col("price_value")
    previous = F.col("previous_price")
    return (
        filter_positive_prices(prices)
        .withColumn("previous_price", F.lag(price).over(series_window()))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("prices"),
            F.avg((price == previous).cast("int")).alias("flat_share"),
            F.median(
                F.abs(F.log(price.cast("double") / previous.cast("double")))
            ).alias("typical_move"),
        )
        .filter(F.col("prices") >= min_prices)
        .drop("prices")
    )


def _assign_clusters(features: DataFrame, groups: int) -> DataFrame:
    stats = features.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in _FEATURE_COLUMNS)
    ).first()
    standardized = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURE_COLUMNS, stats)
        if stddev
    ]
    if not standardized:
        return features.withColumn("cluster_no", F.lit(0))
    vectorized = features.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )
    model = KMeans(
        k=groups, predictionCol="cluster_no", maxIter=100, tol=1e-3, seed=1
    ).fit(vectorized)
    return model.transform(vectorized).drop("features")


def cluster_series(
    store: PriceStore, groups: int = 4, min_prices: int = 20
) -> DataFrame:
    """Cluster series with k-means on standardized features and write the cluster centroids."""
    clustered = _assign_clusters(
        materialize(compute_series_features(store.read(RAW_PRICES), min_prices)), groups
    )
    means = (F.avg(name).alias(name) for name in _FEATURE_COLUMNS)
    centroids = clustered.groupBy("cluster_no").agg(
        *means, F.count("*").alias("series_count")
    )
    store.replace(BEHAVIOUR_CENTRES, centroids)
    return clustered
