"""Forecast the next quote of each series.

The last quote is a strong baseline unless it is a scraping error. A linear model therefore predicts the log
return from the last quote, mainly using that quote's deviation from the rolling median.
"""

import math
from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.analytics.series import (
    series_window,
    sorted_array_median,
    filter_positive_prices,
)
from priceflow.learning.registry import load_model, save_model
from priceflow.sources.measures import Metrics
from priceflow.sources.scratch import materialize_with_metrics
from priceflow.sources.store import PriceStore
from priceflow.tables import PRICE_KEY, RAW_PRICES, SERIES_KEY

MODEL_NAME = "next_quote"
MIN_HISTORY = 10

_MEDIAN_WINDOW_SIZE = 5
_OUTLIER_THRESHOLD = math.log(2)
_SMALL_MOVE_THRESHOLD = 0.01
_MAX_LOG_MOVE = math.log(1e18)
_RIDGE_PENALTY = 1e-6

# `deviation` is the rolling median log price minus the last log price; `step` is the last log return.
_FEATURES = {
    "slip": f"if(abs(deviation) > {_OUTLIER_THRESHOLD}, deviation, 0)",
    "drift": f"if(abs(deviation) <= {_OUTLIER_THRESHOLD}, deviation, 0)",
    "last_move": f"if(abs(step) <= {_OUTLIER_THRESHOLD}, step, 0)",
}
_TREND_FEATURES = ("drift", "last_move")


def with_features(prices: DataFrame) -> DataFrame:
    """Build lag features and the target log return (`move`) for each positive price that has a predecessor."""
    window = series_window()
    return (
        filter_positive_prices(prices)
        .withColumn("level", F.log(F.col("price_value").cast("double")))
        .withColumns(
            {
                "history": F.row_number().over(window) - 1,
                "naive_price": F.lag("price_value").over(window),
                "earlier": F.array(
                    *(
                        F.lag("level", offset).over(window)
                        for offset in range(1, _MEDIAN_WINDOW_SIZE + 1)
                    )
                ),
            }
        )
        .filter("history > 0")
        .withColumn("known", F.sort_array(F.slice("earlier", 1, "history")))
        .withColumns(
            {
                "deviation": sorted_array_median(F.col("known")) - F.get("earlier", 0),
                "step": F.expr("earlier[0] - earlier[1]"),
            }
        )
        .selectExpr(
            *PRICE_KEY,
            "history",
            "price_value AS actual_price",
            "naive_price",
            "level - earlier[0] AS move",
            *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
        )
    )


def _training_aggregates(is_training: str) -> Metrics:
    """Return the aggregate expressions needed for an approximate least absolute error fit on the training rows.

    The coefficient of `slip` is the median fraction of an outlier deviation that the next quote reverts. The other
    coefficients come from weighted cross-product sums over non-outlier rows, with large returns downweighted.
    """
    is_inlier = f"{is_training} AND slip = 0"
    scale = f"greatest(abs(move), {_SMALL_MOVE_THRESHOLD})"
    return {
        "slip_undone": f"approx_percentile(if({is_training}, try_divide(move, slip), NULL), 0.5)"
    } | {
        f"{row}_by_{column}": f"sum(if({is_inlier}, {row} * {column} / {scale}, 0))"
        for row in _TREND_FEATURES
        for column in (*_TREND_FEATURES, "move")
    }


def _solve(aggregates: Mapping[str, float | None]) -> PipelineModel:
    """Fit a model that adds `forecast_price` to the output of `with_features`.

    If the training data has no price changes, the model predicts the last quote.
    """
    system = np.array(
        [
            [
                aggregates[f"{row}_by_{column}"] or 0.0
                for column in (*_TREND_FEATURES, "move")
            ]
            for row in _TREND_FEATURES
        ]
    )
    solution = np.linalg.solve(
        system[:, :-1] + _RIDGE_PENALTY * np.eye(len(_TREND_FEATURES)), system[:, -1]
    )
    weights = {
        "slip": aggregates["slip_undone"] or 0.0,
        **dict(zip(_TREND_FEATURES, solution)),
    }
    log_return = " + ".join(
        f"{weight:.9e} * {name}" for name, weight in weights.items()
    )
    forecast = f"double(naive_price) * exp(greatest(least({log_return}, {_MAX_LOG_MOVE}), -{_MAX_LOG_MOVE}))"
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, {forecast} AS forecast_price FROM __THIS__"
            )
        ]
    )


def backtest(store: PriceStore, first_test_date: date) -> DataFrame:
    """Train on prices before `first_test_date` and forecast the rest. Save the model with its and the baseline's error.

    A single pass over the prices computes the training aggregates and materializes the test set.
    """
    is_training = f"price_date < DATE '{first_test_date}'"
    test_set, aggregates = materialize_with_metrics(
        with_features(store.read(RAW_PRICES)),
        _training_aggregates(is_training),
        keep=f"NOT {is_training} AND history >= {MIN_HISTORY}",
    )
    model = _solve(aggregates)
    forecasts = model.transform(test_set).select(
        *PRICE_KEY, "actual_price", "naive_price", "forecast_price"
    )
    scores = forecasts.selectExpr(
        "count(*) AS test_rows",
        "avg(abs(ln(forecast_price / actual_price))) AS model_score",
        "avg(abs(ln(double(naive_price) / actual_price))) AS baseline_score",
    )
    save_model(store, MODEL_NAME, model, "mean absolute log error", scores)
    return forecasts


def next_quotes(store: PriceStore) -> DataFrame:
    """Return each series' `last_price` and the saved model's `forecast_price` for its next quote."""
    prices = filter_positive_prices(store.read(RAW_PRICES)).select(
        *PRICE_KEY, "price_value"
    )
    # Features depend only on earlier rows, so any price works as a placeholder for the next quote.
    placeholders = prices.groupBy(*SERIES_KEY).agg(
        F.date_add(F.max("price_date"), 1), F.max("price_value")
    )
    examples = with_features(prices.union(placeholders)).join(
        placeholders.toDF(*prices.columns), list(PRICE_KEY), "left_semi"
    )
    return (
        load_model(store, MODEL_NAME)
        .transform(examples)
        .selectExpr(*SERIES_KEY, "naive_price AS last_price", "forecast_price")
    )
