"""Price analytics by sector, the product category assigned by each source."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priceflow.analytics.series import filter_positive_prices, weekly_closes
from priceflow.functions.numbers import exact_change_percent
from priceflow.functions.text import name_key
from priceflow.tables import SERIES_KEY


def top_movers(prices: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the top gainers and losers per week and sector, ranked by percentage change in weekly close.

    Spark applies the rank limit on `place` within each task before the shuffle, so large sectors don't cause skew.
    """
    change = F.col("change_pct")
    partition_cols = ("week_start", "sector", "direction")
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        F.abs(change).desc(), *SERIES_KEY
    )
    return (
        weekly_closes(prices, "product_category")
        .filter(
            F.abs(F.col("close") - F.col("previous_close")) * 20000
            >= F.col("previous_close")
        )
        .withColumns(
            {
                "sector": name_key("product_category"),
                "direction": F.when(
                    F.col("close") > F.col("previous_close"), "up"
                ).otherwise("down"),
                "change_pct": exact_change_percent(
                    F.col("close"), F.col("previous_close")
                ),
            }
        )
        .filter(F.col("sector") != "")
        .select(
            *partition_cols,
            F.row_number().over(rank_window).alias("place"),
            *SERIES_KEY,
            change
        )
        .filter(F.col("place") <= top_k)
    )


def chained_index(prices: DataFrame) -> DataFrame:
    """Compute a chained monthly price index per sector, starting at 100.

    Each month's `link` is the geometric mean of the month-over-month ratios of the series priced in both months,
    so the index is unaffected by absolute price levels or by series entering and leaving the sample.
    """
    month_window = Window.partitionBy("sector", *SERIES_KEY).orderBy("price_month")
    is_consecutive = F.add_months(F.lag("price_month").over(month_window), 1) == F.col(
        "price_month"
    )
    log_ratio = F.when(
        is_consecutive,
        F.log(F.col("mean_price") / F.lag("mean_price").over(month_window)),
    )
    cumulative_window = Window.partitionBy("sector").orderBy("price_month")
    return (
        filter_positive_prices(prices)
        .withColumns(
            {
                "sector": name_key("product_category"),
                "price_month": F.trunc("price_date", "month"),
            }
        )
        .groupBy("sector", *SERIES_KEY, "price_month")
        .agg(F.avg(F.col("price_value").cast("double")).alias("mean_price"))
        .filter(F.col("sector") != "")
        .withColumn("log_ratio", log_ratio)
        .groupBy("sector", "price_month")
        .agg(
            F.count("log_ratio").alias("matched_series"),
            F.zeroifnull(F.avg("log_ratio")).alias("log_link"),
        )
        .select(
            "sector",
            "price_month",
            "matched_series",
            F.exp("log_link").alias("link"),
            (100 * F.exp(F.sum("log_link").over(cumulative_window))).alias(
                "index_value"
            ),
        )
    )
