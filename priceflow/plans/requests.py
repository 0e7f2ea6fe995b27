"""Building page requests and tracking their fetch status."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from priceflow.operators.joins import join_lookup
from priceflow.plans.windows import planned_days
from priceflow.settings import COLLECTED_CURRENCIES, DOLLAR, FIRST_RATE_YEAR

# The date placeholder in a source's URL template, and the format of the date that replaces it.
DAY_PLACEHOLDER = "REPLACEDATEHERE"
DAY_FORMAT = "yyyy-MMdd"

RATE_WINDOW_MONTHS = 4
RATE_REQUEST_KEY = ("from_code", "to_code", "window_start")


def build_price_requests(windows: DataFrame) -> DataFrame:
    """Build one request per source and planned date. `url` is null if the source has no URL template."""
    url = F.replace(
        "base_url", F.lit(DAY_PLACEHOLDER), F.date_format("request_date", DAY_FORMAT)
    )
    return planned_days(windows).select("source_id", "request_date", url.alias("url"))


def _window_starts(run_date: date) -> Column:
    last_month = F.lit(date(run_date.year, 12, 1))
    step = F.make_ym_interval(months=F.lit(RATE_WINDOW_MONTHS))
    return F.sequence(F.lit(date(FIRST_RATE_YEAR, 1, 1)), last_month, step)


def build_rate_requests(spark: SparkSession, run_date: date) -> DataFrame:
    """Build one request per collected currency and four-month window, through the end of the run's year."""
    window_start = F.col("window_start")
    return (
        spark.range(1, numPartitions=1)
        .select(F.explode(_window_starts(run_date)).alias("window_start"))
        .select(
            F.lit(DOLLAR).alias("from_code"),
            F.explode(F.lit(list(COLLECTED_CURRENCIES))).alias("to_code"),
            window_start,
            F.date_format(window_start, "MM").alias("from_month"),
            F.date_format(
                F.add_months(window_start, RATE_WINDOW_MONTHS - 1), "MM"
            ).alias("to_month"),
        )
    )


def matches_rate_request(run_date: date) -> Column:
    """Check whether a landed page matches `build_rate_requests`. Uses a plain predicate to allow pushdown."""
    return (
        (F.col("page_kind") == "rate")
        & (F.col("from_code") == DOLLAR)
        & F.col("to_code").isin(*COLLECTED_CURRENCIES)
        & F.array_contains(_window_starts(run_date), F.col("page_date"))
    )


def build_rate_url(base_url: Column) -> Column:
    """Build the URL that submits a rate request to the history site's search form."""
    year = F.year("window_start")
    # Query parameters: the currency pair, the start and end day, month and year, and the form's fixed flags.
    url_template = (
        "%s?C1=%s&C2=%s&DD1=01&DD2=31&MM1=%s&MM2=%s&YYYY1=%d&YYYY2=%d&A=1&B=1&I=1&P=-2"
    )
    return F.format_string(
        url_template,
        base_url,
        "from_code",
        "to_code",
        "from_month",
        "to_month",
        year,
        year,
    )


def _with_fetch_status(
    requests: DataFrame, pages: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    successful_fetch = F.when(F.col("has_html"), F.struct("fetched_at", "page_id"))
    fetch_stats = pages.groupBy(*join_keys).agg(
        F.count("*").alias("fetches"), F.max(successful_fetch).page_id.alias("page_id")
    )
    status = F.when(F.col("page_id").isNotNull(), "landed").when(
        F.col("fetches") > 0, "failed"
    )
    return join_lookup(requests, fetch_stats, join_keys).select(
        *requests.columns,
        F.coalesce("fetches", F.lit(0)).alias("fetches"),
        "page_id",
        status.otherwise("missing").alias("status"),
    )


def with_price_request_status(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Add each URL's fetch count, latest successful `page_id` and `status` (no_url, landed, failed or missing)."""
    status = F.when(F.col("url").isNull(), "no_url").otherwise(F.col("status"))
    return _with_fetch_status(requests, pages, ["url"]).withColumn("status", status)


def with_rate_request_status(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Add each request's fetch count, latest successful `page_id` and `status` (landed, failed or missing)."""
    rate_pages = pages.filter(F.col("page_kind") == "rate").withColumnRenamed(
        "page_date", "window_start"
    )
    return _with_fetch_status(requests, rate_pages, RATE_REQUEST_KEY)
