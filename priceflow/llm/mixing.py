"""Mix sources to target weights by upsampling and downsampling their documents.

Sizes are aggregated per source and converted to a repetition rate. The per-source table is never collected to the
driver, so the source can be a high-cardinality key such as web domain. Documents are never grouped by source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.operators.ordering import with_adjacent_rows
from priceflow.sources.scratch import materialize


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("bigint")


def source_sizes(
    docs: DataFrame, size: Column, source_column: str = "source"
) -> DataFrame:
    """Sum `size` into `source_size` for each `source`, including the null source. Null sizes count as 0."""
    total_size = F.coalesce(F.sum(size), F.lit(0)).alias("source_size")
    return materialize(
        docs.groupBy(F.col(source_column).alias("source")).agg(total_size)
    )


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a `weight` column by assigning `weights` round-robin to sources in code point order, nulls last."""
    keyed = sources.withColumns({"everything": F.lit(0), "is_null": F.isnull("source")})
    ranked = with_adjacent_rows(
        keyed, ["everything"], ["is_null", "source"], ["source"]
    )
    index = ((F.col("position") - 1) % len(weights)).cast("int")
    return ranked.select(
        *sources.columns,
        F.get(F.lit([float(weight) for weight in weights]), index).alias("weight"),
    )


def plan_mix(sources: DataFrame, budget_ratio: float, max_rate: float) -> DataFrame:
    """Add the `target` size and repetition `rate` to rows of `source`, `source_size` and `weight`.

    A budget of `budget_ratio` times the total size is allocated in proportion to weight. Each target is capped at
    `max_rate` times its source's size, and the excess is redistributed until no target exceeds its cap or all sources
    are capped. Sources with zero size or without a positive weight get a target and rate of 0.
    """
    sources = materialize(
        sources.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    )
    weight = F.col("weight")
    max_target = F.col("source_size") * float(max_rate)
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight >= max_target
        total, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size"))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        candidate = (
            (budget_ratio * total - max_rate * (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if candidate <= size_per_weight * (1 + 1e-12):
            break
        size_per_weight = candidate
    plan = sources.withColumn("target", F.least(weight * size_per_weight, max_target))
    return plan.withColumn(
        "rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    )


def repeat_documents(
    docs: DataFrame,
    plan: DataFrame,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    copy_column: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Emit each row floor(rate) times, plus once more with probability equal to the rate's fractional part.

    Sampling uses a hash of the ID and seed, so it is deterministic across reruns, retries and partitionings. All input
    columns are preserved regardless of name. If given, `copy_column` is set to the zero-based copy index.

    The join on source is null-safe. Duplicate rows share one sampling value, as do rows with a null ID. Rows whose
    source is missing from the plan are dropped, and empty input produces empty output.
    """
    uniform = F.shiftrightunsigned(F.xxhash64(id_column, F.lit(seed)), 11) / float(
        1 << 53
    )
    rows = docs.select(
        F.col(source_column).alias("own_source"),
        uniform.alias("draw"),
        F.struct("*").alias("row"),
    )
    joined = rows.join(
        plan.select("source", "rate"), F.col("own_source").eqNullSafe(F.col("source"))
    )
    num_copies = F.expr("int(floor(rate)) + int(draw < rate - floor(rate))")
    exploded = joined.select(
        "row", F.posexplode(F.array_repeat(F.lit(True), num_copies))
    )
    row = (
        F.col("row").withField(copy_column, F.col("pos"))
        if copy_column
        else F.col("row")
    )
    return exploded.select(row.alias("row")).select("row.*")
