"""Time-series metrics for each price series.

A series has at most one price per day, so its window partition stays small regardless of the source's size.
Each function takes raw prices and shuffles them at most once, by series.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from priceflow.operators.columns import with_columns_evaluated_once
from priceflow.sources.scratch import materialize
from priceflow.tables import SERIES_KEY


def series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("price_date")


def filter_positive_prices(prices: DataFrame) -> DataFrame:
    """Keep only positive prices, which are safe to use in ratios and logarithms."""
    return prices.filter(F.col("price_value") > 0)


def compute_price_changes(prices: DataFrame) -> DataFrame:
    """Compute each price's exact difference and percentage change from the previous quote."""
    change = F.col("price_value") - F.col("previous_price")
    return prices.withColumns(
        {
            "previous_date": F.lag("price_date").over(series_window()),
            "previous_price": F.lag("price_value").over(series_window()),
        }
    ).select(
        "raw_data_id",
        "previous_date",
        "previous_price",
        change.alias("price_change"),
        F.try_divide(
            100 * change.cast("double"), F.col("previous_price").cast("double")
        ).alias("change_pct"),
    )


def monthly_bars(prices: DataFrame) -> DataFrame:
    """Compute the monthly OHLC and mean of positive prices, and the mean's ratios to 1 and 12 months earlier."""
    month_window = Window.partitionBy(*SERIES_KEY).orderBy(
        F.year("price_month") * 12 + F.month("price_month")
    )

    def growth_ratio(months_ago: int) -> Column:
        return F.col("mean_price") / F.max("mean_price").over(
            month_window.rangeBetween(-months_ago, -months_ago)
        )

    return (
        filter_positive_prices(prices)
        .groupBy(*SERIES_KEY, F.trunc("price_date", "month").alias("price_month"))
        .agg(
            F.count("*").alias("day_count"),
            F.min_by("price_value", "price_date").alias("open_price"),
            F.max("price_value").alias("high_price"),
            F.min("price_value").alias("low_price"),
            F.max_by("price_value", "price_date").alias("close_price"),
            (F.sum("price_value").cast("double") / F.count("*")).alias("mean_price"),
        )
        .withColumns({"month_ratio": growth_ratio(1), "year_ratio": growth_ratio(12)})
    )


def weekly_closes(prices: DataFrame, *cols: str) -> DataFrame:
    """Return each series' last positive price per week as `close`, where the preceding week has a `previous_close`.

    Weeks start on Monday. Any additional columns in `cols` are taken from the closing row.
    """
    week_window = Window.partitionBy(*SERIES_KEY).orderBy("week_start")
    return (
        filter_positive_prices(prices)
        .groupBy(*SERIES_KEY, F.trunc("price_date", "week").alias("week_start"))
        .agg(
            F.max_by("price_value", "price_date").alias("close"),
            *(F.max_by(c, "price_date").alias(c) for c in cols),
        )
        .withColumns(
            {
                f"previous_{name}": F.lag(name).over(week_window)
                for name in ("week_start", "close")
            }
        )
        .filter(F.datediff("week_start", "previous_week_start") == 7)
    )


def forward_fill_daily(prices: DataFrame) -> DataFrame:
    """Forward-fill each series to one price per day, from its first quote to its last."""
    days_valid = F.coalesce(
        F.datediff(F.lead("price_date").over(series_window()), "price_date"), F.lit(1)
    )
    return (
        prices.withColumn("days_standing", days_valid)
        .filter(F.col("days_standing") > 0)
        .withColumn(
            "age_days", F.explode(F.sequence(F.lit(0), F.col("days_standing") - 1))
        )
        .select(
            *SERIES_KEY,
            F.date_add("price_date", "age_days").alias("calendar_date"),
            "price_value",
            "age_days",
        )
    )


def find_gaps(prices: DataFrame) -> DataFrame:
    """Find ranges of a source's trading days that are missing between consecutive quotes of a series.

    Trading days are numbered, so gap sizes are computed by subtraction without enumerating the missing days.
    """
    source_window = Window.partitionBy("source_id").orderBy("price_date")
    trading_days = (
        prices.select("source_id", "price_date")
        .distinct()
        .select(
            "source_id",
            "price_date",
            F.struct(
                F.row_number().over(source_window).alias("day_no"),
                F.lag("price_date").over(source_window).alias("day_before"),
                F.lead("price_date").over(source_window).alias("day_after"),
            ),
        )
    )
    trading_days = materialize(trading_days.toDF("source_id", "price_date", "resumed"))
    missing_days = (F.col("resumed.day_no") - F.col("paused.day_no") - 1).cast("bigint")
    return (
        prices.select(
            *SERIES_KEY,
            "price_date",
            F.lag("price_date").over(series_window()).alias("previous_date"),
        )
        .filter(F.datediff("price_date", "previous_date") > 1)
        .join(trading_days, ["source_id", "price_date"])
        .filter(F.col("resumed.day_before") > F.col("previous_date"))
        .join(
            trading_days.toDF("source_id", "previous_date", "paused"),
            ["source_id", "previous_date"],
        )
        .select(
            *SERIES_KEY,
            F.col("paused.day_after").alias("first_missing"),
            F.col("resumed.day_before").alias("last_missing"),
            missing_days.alias("missing_days"),
        )
    )


def find_stale_runs(prices: DataFrame, min_length: int = 5) -> DataFrame:
    """Find runs of at least `min_length` consecutive equal quotes. A run is `ongoing` if it includes the last quote."""
    price = F.col("price_value")
    position = F.struct(
        F.row_number().over(series_window()).alias("row_no"), "price_date"
    )
    is_start = ~price.eqNullSafe(F.lag(price).over(series_window()))
    window = series_window().rowsBetween(Window.unboundedPreceding, 0)
    return (
        prices.withColumns(
            {
                "here": position,
                "opens_run": is_start,
                "next_price": F.lead(price).over(series_window()),
            }
        )
        .withColumn(
            "opening",
            F.last(F.when(F.col("opens_run"), F.col("here")), ignorenulls=True).over(
                window
            ),
        )
        .filter(~price.eqNullSafe(F.col("next_price")))
        .select(
            *SERIES_KEY,
            F.col("opening.price_date").alias("first_date"),
            F.col("price_date").alias("last_date"),
            price,
            (F.col("here.row_no") - F.col("opening.row_no") + 1)
            .cast("bigint")
            .alias("run_length"),
            F.col("next_price").isNull().alias("ongoing"),
        )
        .filter(F.col("run_length") >= min_length)
    )


def rolling_stats(prices: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute count, mean, min, max and sample standard deviation of positive prices over a trailing window."""
    window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(F.unix_date("price_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        filter_positive_prices(prices)
        .withColumn("price", F.col("price_value").cast("double"))
        .select(
            "raw_data_id",
            F.count("*").over(window).alias("price_count"),
            F.avg("price").over(window).alias("mean_price"),
            F.min("price_value").over(window).alias("low_price"),
            F.max("price_value").over(window).alias("high_price"),
            F.stddev_samp("price").over(window).alias("stddev_price"),
        )
    )


def sorted_array_median(values: Column) -> Column:
    """Return the median of a sorted array using its element type's arithmetic, or null if the array is empty."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) * F.lit(Decimal("0.5"))


def find_outliers(
    prices: DataFrame, radius: int = 5, max_ratio: Decimal = Decimal(3)
) -> DataFrame:
    """Find prices that are non-positive or differ from the local median by a factor of more than `max_ratio`.

    The median covers a centred window of positive quotes, `radius` on each side. The comparison uses decimal
    arithmetic, so rounding errors never flag a price that is exactly at the threshold.
    """
    price = F.col("price_value")
    median = F.col("local_median")
    window = Window.partitionBy(*SERIES_KEY, "is_positive").orderBy("price_date")
    neighbour_cols = {
        f"near_{i}": F.lag(price, i - radius).over(window)
        for i in range(2 * radius + 1)
    }

    def classify_outlier(high: Column, low: Column) -> Column:
        reason = F.when(price <= 0, "not_positive").when(
            price > low * F.lit(max_ratio), "spike"
        )
        return reason.when(price * F.lit(max_ratio) < high, "dip")

    # The median is bounded by the window's min and max, so prefiltering on those drops most rows before sorting.
    candidates = (
        prices.withColumn("is_positive", price > 0)
        .withColumns(neighbour_cols)
        .filter(
            classify_outlier(
                F.greatest(price, *neighbour_cols), F.least(price, *neighbour_cols)
            ).isNotNull()
        )
        .withColumn("nearby", F.sort_array(F.array_compact(F.array(*neighbour_cols))))
    )
    return (
        with_columns_evaluated_once(
            candidates,
            {"local_median": F.when(price > 0, sorted_array_median(F.col("nearby")))},
        )
        .select(
            "raw_data_id",
            price,
            median.cast("double"),
            classify_outlier(median, median).alias("reason"),
        )
        .filter("reason IS NOT NULL")
    )


def fit_trends(prices: DataFrame, min_prices: int = 10) -> DataFrame:
    """Fit a least-squares line to each series' log prices, returning the daily growth factor and last fitted price."""
    day = F.unix_date("price_date").cast("double")
    log_price = F.log(F.col("price_value").cast("double"))
    slope = F.regr_slope(log_price, day)
    return (
        filter_positive_prices(prices)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("price_count"),
            F.max("price_date").alias("last_date"),
            F.exp(slope).alias("daily_factor"),
            F.exp(F.avg(log_price) + slope * (F.max(day) - F.avg(day))).alias(
                "trend_price"
            ),
        )
        .filter(F.col("price_count") >= min_prices)
    )
