"""Connected components of a graph given as an edge list.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). The edge count never grows, and long chains converge in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.operators.joins import join_lookup
from priceflow.sources.scratch import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the low endpoint of each edge with that endpoint's minimum neighbour, if lower."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return join_lookup(edges, min_neighbours, ["low"]).select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_lookup(edges, min_neighbours, ["high"], "inner")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that is the high endpoint of an edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges as two id columns, return each `node` and its `component`, identified by its minimum node id.

    The minimum node of each component is omitted from the output.
    """
    endpoint_columns = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoint_columns).alias("high"),
        F.least(*endpoint_columns).alias("low"),
    )
    oriented_edges = materialize(
        oriented_edges.filter(F.col("high") > F.col("low")).distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    return oriented_edges.toDF("node", "component")
