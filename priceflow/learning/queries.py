"""Named queries that train a model on a data directory. The models are saved to a scratch store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from priceflow.learning import behaviour, forecast, labelling
from priceflow.settings import FIRST_TEST_DATE
from priceflow.sources.store import PriceStore


def price_forecast(
    spark: SparkSession, data_dir: str, first_test_date: date = FIRST_TEST_DATE
) -> DataFrame:
    """Return out-of-sample forecasts for recent quotes, along with the previous and actual prices."""
    return forecast.backtest(PriceStore.trial(spark, data_dir), first_test_date)


def product_sector_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's listed sector and the sector predicted from its name."""
    return labelling.classify_sectors(PriceStore.trial(spark, data_dir))


def remark_unit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's LLM-extracted default unit and the prediction of a classifier trained on those labels."""
    return labelling.classify_units(PriceStore.trial(spark, data_dir))


def series_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign series to four clusters by the frequency and magnitude of their price changes."""
    return behaviour.cluster_series(PriceStore.trial(spark, data_dir))
