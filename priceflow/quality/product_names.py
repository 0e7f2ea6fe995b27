"""Detect near-duplicate product names in the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.functions.text import compact_name
from priceflow.operators.components import connected_components
from priceflow.operators.edit_distance import find_single_edit_edges
from priceflow.operators.joins import join_lookup
from priceflow.sources.scratch import materialize


def cluster_product_names(products: DataFrame) -> DataFrame:
    """Cluster products into connected components of names one edit apart, ignoring case and whitespace.

    Each cluster takes its id and canonical name from its oldest product. Compact names are deduplicated
    before matching, so heavily duplicated names add no search cost.
    """
    normalized = products.select(
        "product_id", "product_name", compact_name("product_name").alias("text")
    )
    distinct_names = materialize(
        normalized.groupBy("text").agg(
            F.min("product_id").alias("id"),
            F.min_by("product_name", "product_id").alias("first_name"),
            F.count("*").alias("products"),
        )
    )
    components = connected_components(find_single_edit_edges(distinct_names)).toDF(
        "id", "component"
    )
    clustered = distinct_names.join(components, "id", "left").withColumn(
        "cluster_id", F.coalesce("component", "id")
    )
    cluster_stats = clustered.groupBy("cluster_id").agg(
        F.min_by("first_name", "id").alias("canonical_name"),
        F.sum("products").alias("cluster_size"),
    )
    return normalized.join(
        join_lookup(clustered, cluster_stats, ["cluster_id"]), "text"
    ).select("product_id", "cluster_id", "canonical_name", "cluster_size")
