"""Approximate nearest-neighbour search by inner product, using a locality-sensitive hashing (LSH) forest.

Based on Bawa, Condie and Ganesan, "LSH Forest" (2005). Each tree is a sorted array of the vectors' random-hyperplane
hash codes. A query starts at its longest matching prefix, then shortens the prefix in all trees in lockstep and
collects the matching vectors as candidates. Candidates are scored exactly.

The number of candidates is not fixed. As in Aumüller et al., "PUFFINN" (2019), the search stops once a vector
scoring as high as the current k-th result would have been retrieved with the target probability, regardless of the
data distribution. The cost is therefore low when neighbours are well separated, and approaches a full scan otherwise.

The sorted arrays are sharded by their leading bits. A *grove* is a group of trees that share those bits, and therefore
one copy of the vectors. A query probes its home shard in each grove, and other shards only if it needs a prefix shorter
than the shard prefix.

A high-norm vector can score highest even at a wide angle, so a few of them would force a full scan for every query.
Vectors are therefore partitioned into *bands* of similar norm (Yan et al., "Norm-Ranging LSH", 2018). Bands are
searched in descending norm order, and a query skips those that cannot improve its current results.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from priceflow.llm.hash_trees import HashLayout, ShardSearch, as_matrix
from priceflow.operators.tiles import cogroup_in_tiles
from priceflow.sources.scratch import materialize, materialize_with_metrics

# Floating-point error can make an inner product exceed the product of the two norms.
_TOLERANCE_FACTOR = 1 + 1e-9
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "scored": pa.int64(),
    }
)


@dataclass(frozen=True)
class NormBand:
    """Indexed `rows` of similar norm, with their hash `layout` and their minimum and maximum norm (`extremes`)."""

    rows: DataFrame
    layout: HashLayout
    extremes: tuple[float, float]


@dataclass(frozen=True)
class Forest:
    """An LSH forest index, with `bands` in descending norm order."""

    dimensions: int
    bands: tuple[NormBand, ...]


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).alias("vector"),
    )
    # Floats are half the size of doubles to sort, store and shuffle. `as_matrix` upcasts them losslessly.
    if dict(df.dtypes)["vector"] != "array<float>":
        df = df.withColumn("vector", F.col("vector").cast("array<double>"))
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    return df.where(f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")


def _deduplicate_vectors(valid_vectors: DataFrame, dimensions: int) -> DataFrame:
    """Keep one vector of the expected dimension per id and add its `norm`."""

    def compute_norms(vectors: pa.Array) -> pa.Array:
        return pa.array(np.hypot.reduce(as_matrix(vectors), axis=1, initial=0))

    deduped = (
        valid_vectors.where(F.size("vector") == dimensions)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    return deduped.withColumn("norm", F.arrow_udf(compute_norms, "double")("vector"))


def _assign_shards(df: DataFrame, layout: HashLayout) -> DataFrame:
    """Add a `homes` column with each vector's home shard in each grove."""

    def compute_home_shards(vectors: pa.Array) -> pa.Array:
        return pa.array(list(layout.homes(as_matrix(vectors))), pa.list_(pa.int64()))

    return df.withColumn(
        "homes", F.arrow_udf(compute_home_shards, "array<bigint>")("vector")
    )


def build_forest(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    trees: int = 128,
    shard_rows: int = 1 << 16,
    max_groves: int = 64,
    norm_ratio: float = 1.5,
    seed: int = 0,
) -> Forest:
    """Index all valid vectors in shards averaging at most `shard_rows` rows. No training is required.

    With more shards, more groves are needed for neighbours to share a shard. A search shuffles each vector once per
    grove. Norms within a band differ by a factor of at most `norm_ratio`.

    Rows with a null id are excluded, as are vectors that are null, all zero, not of the most common dimension, or
    contain a null or non-finite component. Duplicate ids keep the lexicographically largest vector. Other columns are
    ignored.
    """
    if min(trees, shard_rows, max_groves) < 1:
        raise ValueError("trees, shard_rows and max_groves must be positive.")
    if norm_ratio <= 1:
        raise ValueError("norm_ratio must exceed 1.")
    valid_vectors = _filter_valid_vectors(vectors, id_column, vector_column)
    dimensions = (
        valid_vectors.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 1
    )
    df, metrics = materialize_with_metrics(
        _deduplicate_vectors(valid_vectors, dimensions), {"greatest": "max(norm)"}
    )
    log_norm_gap = F.log(F.lit(metrics["greatest"] or 1.0)) - F.log("norm")
    df = df.withColumn("band", F.floor(log_norm_gap / math.log(norm_ratio)))
    # Safe to collect: the range of a double bounds the number of bands.
    band_stats = (
        df.groupBy("band").agg(F.count("*"), F.min("norm"), F.max("norm")).collect()
    )
    bands = []
    for band_id, row_count, *norm_range in sorted(band_stats):
        shard_bits = (row_count // shard_rows).bit_length()
        groves = min(4**shard_bits, max_groves, trees)
        layout = HashLayout(dimensions, shard_bits, groves, trees // groves, seed)
        bands.append(
            NormBand(
                df.where(F.col("band") == band_id).select("id", "vector"),
                layout,
                tuple(norm_range),
            )
        )
    return Forest(dimensions, tuple(bands))


def _plan_extra_probes(band: NormBand, queries: DataFrame, recall: float) -> DataFrame:
    """Return extra shard probes for queries that cannot reach the target `recall` in their home shards.

    Each such query probes all other shards under the longest prefix that meets the target at its threshold (`bar`).
    """
    layout, norm_range = band.layout, band.extremes

    def compute_safe_depths(thresholds: pa.Array, norms: pa.Array) -> pa.Array:
        return pa.array(
            layout.safe_depths(
                thresholds.to_numpy(), norms.to_numpy(), norm_range, recall
            )
        )

    with_depth = queries.withColumn(
        "depth", F.arrow_udf(compute_safe_depths, "bigint")("bar", "norm")
    )
    # If probing every grove would return more candidates than there are vectors, scan one full grove instead.
    is_full_scan = f"shiftleft(1L, int(depth)) <= {layout.groves}"
    home_shards = with_depth.where(F.col("depth") < layout.shard_bits).selectExpr(
        "*",
        f"shiftleft(1L, {layout.shard_bits} - if({is_full_scan}, 0, int(depth))) - 1 AS free",
        f"explode(if({is_full_scan}, slice(homes, 1, 1), homes)) AS home",
    )
    probes = home_shards.selectExpr(
        "id",
        "vector",
        "bar",
        "home",
        "explode(sequence(home & ~free, home | free)) AS shard",
    )
    return probes.where("shard != home").drop("home")


def _top_k(pairs: DataFrame, k: int) -> DataFrame:
    deduped = pairs.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score"), F.max("scored").alias("scored")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduped.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "scored"
    ).where(F.col("rank") <= k)


def _with_score_thresholds(queries: DataFrame, results: DataFrame, k: int) -> DataFrame:
    """Set each query's score threshold (`bar`) to its k-th best score, or -inf if it has fewer than `k` results."""
    thresholds = results.where(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS bar"
    )
    return queries.drop("bar").join(thresholds, "id", "left").fillna({"bar": -np.inf})


def _get_shard_vectors(band: NormBand, k: int) -> DataFrame:
    """Return one row per vector and `shard` in the band.

    Identical vectors are limited to the `k + 1` lowest ids, since the others can never appear in the results.
    """
    duplicate_rank = F.row_number().over(
        Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    )
    eligible = band.rows.withColumn("copy_no", duplicate_rank).where(
        F.col("copy_no") <= k + 1
    )
    return materialize(_assign_shards(eligible, band.layout)).selectExpr(
        "id", "vector", "explode(homes) AS shard"
    )


def nearest_neighbours(
    forest: Forest,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = 0.92,
    exclude_self: bool = True,
    tile_queries: int = 1 << 12,
    tile_vectors: int = 1 << 15,
) -> DataFrame:
    """Find each query's top `k` indexed vectors by inner product, each with probability at least `recall`.

    Returns `query_id`, a 1-based `rank`, `vec_id`, the exact double-precision `score`, and the number of vectors
    `scored` in that neighbour's tile. Ties go to the smaller id. With `exclude_self`, the vector with the query's own
    id is excluded. If there are fewer than `k` candidates, all are returned. A `recall` of 1 compares all pairs, which
    gives the ground truth for evaluation. Each task holds one byte per query-vector pair in its tile.

    Queries are validated by the same rules as indexed vectors. An empty index or query table returns no rows.
    """

    def search_and_merge(
        results: DataFrame,
        probes: DataFrame,
        vectors: DataFrame,
        home_layout: HashLayout | None,
    ) -> DataFrame:
        def search_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
            if not len(query_table) or not len(vector_table):
                return _RESULT_SCHEMA.empty_table()
            search = ShardSearch(query_table, vector_table, k, exclude_self)
            if home_layout:
                search.ascend(home_layout, vector_table["shard"][0].as_py(), recall)
            else:
                search.meet_everything(np.arange(len(query_table)))
            return search.results()

        tiles = cogroup_in_tiles(probes, vectors, "shard", tile_queries, tile_vectors)
        return materialize(
            _top_k(
                results.drop("rank").union(tiles.applyInArrow(search_tile, schema)), k
            )
        )

    schema = from_arrow_schema(_RESULT_SCHEMA)
    active_queries = materialize(
        _deduplicate_vectors(
            _filter_valid_vectors(queries, id_column, vector_column), forest.dimensions
        )
    )
    results = _top_k(queries.sparkSession.createDataFrame([], schema).limit(0), k)
    for band in forest.bands:
        eligible = _with_score_thresholds(active_queries, results, k).where(
            F.col("bar") <= F.col("norm") * band.extremes[1] * _TOLERANCE_FACTOR
        )
        active_queries = materialize(_assign_shards(eligible, band.layout))
        if active_queries.isEmpty():
            break
        vectors = _get_shard_vectors(band, k)
        results = search_and_merge(
            results,
            active_queries.selectExpr("id", "vector", "bar", "explode(homes) AS shard"),
            vectors,
            band.layout,
        )
        if band.layout.shard_bits:
            probes = materialize(
                _plan_extra_probes(
                    band, _with_score_thresholds(active_queries, results, k), recall
                )
            )
            results = (
                results
                if probes.isEmpty()
                else search_and_merge(results, probes, vectors, None)
            )
    return results
