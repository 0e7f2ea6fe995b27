"""Estimate each source's price premium or discount relative to the market.

The model is log quote = market-day level + source premium, fitted by least squares with an L2 penalty on the
premiums. Given the premiums, each level is a simple mean; substituting it leaves a linear system A x = b with
one unknown per source. A would have an entry for every pair of sources that share a market, so it is never
materialized: the conjugate gradient method only needs matrix-vector products, computed as Spark aggregations.

The rows of A sum to one and only its diagonal is positive, so each premium's error is bounded by the maximum
absolute residual. The premiums sum to zero, so every step is centred, removing the slowest-converging direction.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.analytics.markets import MARKET_DAY_KEY
from priceflow.sources.scratch import materialize, materialize_with_metrics

MAX_ITERATIONS = 1000

# Metrics collected from the solver state on each iteration. The last two are dot products of centred vectors.
_ITERATION_METRICS = {
    "worst": "max(abs(residual))",
    "centre": "avg(scaled)",
    "norm": "covar_pop(scaled, residual) * count(*)",
    "curvature": "covar_pop(scaled, product) * count(*)",
}

_MARKET_MONTH_KEY = ("product_id", "root_unit_id", "month")
_MARKET_MONTH_WINDOW = f"OVER (PARTITION BY {', '.join(_MARKET_MONTH_KEY)})"
_DAYS = range(1, 32)


def _sum_over_days(template: str) -> str:
    """Build SQL that sums `template` over the days of a month, replacing `#` with the day. Nulls count as zero."""
    return " + ".join(
        f"coalesce({template.replace('#', str(day))}, 0)" for day in _DAYS
    )


def _aggregate_monthly_quotes(quotes: DataFrame) -> DataFrame:
    """Aggregate quotes to one row per source, market and month in which the source overlaps with other sources.

    The solver shuffles these rows instead of the daily quotes, even if the overlapping sources vary by day. `days`
    is a bitmask of the days on which another source also quoted. Over those days, `weight` sums the other sources'
    share of the quotes, and `excess` sums the source's log quote minus the daily mean log quote.
    """
    key = [*_MARKET_MONTH_KEY, "source_id"]
    valid_quotes = quotes.dropna(subset=list(MARKET_DAY_KEY)).withColumn(
        "month", F.trunc("price_date", "month")
    )
    # A key has at most a month of quotes. Repartition first, as partial aggregates would make the shuffle larger.
    monthly_quotes = (
        valid_quotes.selectExpr(
            *key, "day(price_date) AS day", "ln(quote) AS log_quote"
        )
        .repartition(*key)
        .groupBy(*key)
        .agg(
            F.expr("bit_or(shiftleft(1L, day)) AS quoted"),
            *(
                F.expr(f"max(if(day = {day}, log_quote, NULL)) AS log_{day}")
                for day in _DAYS
            ),
        )
    )
    with_market_stats = monthly_quotes.selectExpr(
        "*",
        *(
            f"sum(getbit(quoted, {day})) {_MARKET_MONTH_WINDOW} AS members_{day}"
            for day in _DAYS
        ),
        *(f"avg(log_{day}) {_MARKET_MONTH_WINDOW} AS mean_{day}" for day in _DAYS),
    )
    terms = {
        "days": "shiftleft(1L, #)",
        "weight": "1 - 1 / members_#",
        "excess": "log_# - mean_#",
    }
    has_overlap = "getbit(quoted, #) = 1 AND members_# >= 2"
    sum_exprs = (
        _sum_over_days(f"if({has_overlap}, {term}, NULL)") + f" AS {name}"
        for name, term in terms.items()
    )
    return materialize(with_market_stats.selectExpr(*key, *sum_exprs)).filter(
        "days != 0"
    )


def _with_matrix_vector_product(state: DataFrame, listings: DataFrame) -> DataFrame:
    """Add `scaled`, the Jacobi-preconditioned residual, and `product`, which is A times `scaled`."""
    state = state.selectExpr("*", "residual / diagonal AS scaled")
    means_expr = _sum_over_days(
        f"getbit(days, #) * avg(if(getbit(days, #) = 1, scaled, NULL)) {_MARKET_MONTH_WINDOW}"
    )
    by_listing = listings.join(state, "source_id").selectExpr(
        "source_id", f"{means_expr} AS means"
    )
    totals = by_listing.groupBy("source_id").agg(F.sum("means").alias("shared"))
    return state.join(totals, "source_id").selectExpr(
        *state.columns, "(quote_count + 1) * scaled - shared AS product"
    )


def _solve(system: DataFrame, listings: DataFrame, tolerance: float) -> DataFrame:
    """Solve the system by distributed conjugate gradients, joining the vector columns to `listings` on each iteration.

    Uses the Chronopoulos and Gear (1989) recurrence, which needs one pass over the state per iteration.
    """
    state = system.withColumns(
        dict.fromkeys(["premium", "direction", "pull"], F.lit(0.0))
    )
    previous_norm = alpha = float("inf")
    for _ in range(MAX_ITERATIONS):
        state, metrics = materialize_with_metrics(
            _with_matrix_vector_product(state, listings), _ITERATION_METRICS
        )
        max_residual, scaled_mean, norm, curvature = (
            metrics[name] for name in _ITERATION_METRICS
        )
        if max_residual is None or max_residual <= tolerance:
            return state
        beta = norm / previous_norm
        alpha = norm / (curvature - beta * norm / alpha)
        previous_norm = norm
        direction = F.col("scaled") - scaled_mean + beta * F.col("direction")
        matvec = F.col("product") - scaled_mean + beta * F.col("pull")
        updates = {
            "premium": F.col("premium") + alpha * direction,
            "residual": F.col("residual") - alpha * matvec,
        }
        state = state.withColumns(
            {"direction": direction, "pull": matvec, **updates}
        ).drop("scaled", "product")
    raise RuntimeError(f"The premiums did not converge in {MAX_ITERATIONS} iterations")


def estimate_source_premiums(quotes: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """Estimate each source's `premium_factor` from `source_quotes`, accurate to within `tolerance` on a log scale."""
    listings = _aggregate_monthly_quotes(quotes)
    system = listings.groupBy("source_id").agg(
        F.sum(F.bit_count("days")).alias("quote_count"),
        (1 + F.sum("weight")).alias("diagonal"),
        F.sum("excess").alias("residual"),
    )
    solution = _solve(materialize(system), listings, tolerance)
    return solution.selectExpr(
        "source_id", "quote_count", "exp(premium) AS premium_factor"
    )
