"""Named queries over the remarks and model replies of landed pages."""

from pyspark.sql import DataFrame, SparkSession

from priceflow.intake.matching import materialize_config_map
from priceflow.remarks import extraction, replies
from priceflow.remarks.prompts import PromptTemplate
from priceflow.remarks.stated_prices import publish_stated_prices
from priceflow.sources.store import PriceStore, read_table
from priceflow.tables import CURRENCIES, LANDED_PAGES, PRODUCT_CONFIGS, UNITS


def remark_prompts(
    spark: SparkSession, data_dir: str, template: PromptTemplate = PromptTemplate()
) -> DataFrame:
    """Render the prompt for each page that has remarks."""
    pages = read_table(spark, data_dir, LANDED_PAGES).dropna(subset=["remarks"])
    return pages.select("page_id", template.render("remarks").alias("prompt"))


def unit_reply_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each page's reply into default and per-commodity units, or a single rejected row if it is invalid."""
    return extraction.store_landed_replies(PriceStore.trial(spark, data_dir)).drop(
        "unit_reply"
    )


def reply_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each config's unit and currency still match its site's remarks."""
    store = PriceStore(spark, data_dir)
    return replies.compare_configs_to_remarks(
        store.read(LANDED_PAGES),
        materialize_config_map(store),
        *map(store.read, (PRODUCT_CONFIGS, UNITS, CURRENCIES))
    )


def stated_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each scraped price to USD per root unit, using the unit and currency in its page's remarks."""
    prices, _ = publish_stated_prices(PriceStore.trial(spark, data_dir))
    return prices.drop("source_id", "product", "price_date")
