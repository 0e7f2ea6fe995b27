"""Convert scraped prices to USD per root unit, using the unit and currency stated on each page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.conversion.dollars import with_usd_price
from priceflow.conversion.unit_chains import unit_closure
from priceflow.functions.text import is_not_blank, name_key
from priceflow.intake.feed import parse_page_rows
from priceflow.intake.matching import with_dimension_id
from priceflow.operators.joins import join_lookup
from priceflow.operators.together import run_concurrently
from priceflow.pages.prices import price_rows
from priceflow.remarks.prompts import EXTRACTION_PROMPT
from priceflow.remarks.replies import flatten_replies
from priceflow.sources.landing import read_pages_for_parsing
from priceflow.sources.scratch import materialize
from priceflow.sources.store import PriceStore
from priceflow.tables import (
    CURRENCIES,
    EXCHANGE_RATES,
    LANDED_PAGES,
    MONEY,
    UNITS,
    Table,
)
from priceflow.views.lookups import with_input_currency

STATED_PRICES = Table(
    "stated_prices",
    "transformed",
    f"""page_id bigint, table_ix int, row_ix int, source_id bigint, product string, price_date date,
    price_value {MONEY}, basis string, unit_id bigint, currency_id bigint, root_unit_id bigint, rate double,
    usd_per_unit double""",
)
OPEN_PROMPTS = Table("open_prompts", "transformed", "page_id bigint, prompt string")


def _resolve_entries(
    entries: DataFrame, units: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Look up each valid entry's unit and currency in the dimension tables and pack them into a `terms` struct."""
    keyed = entries.withColumns({name: name_key(name) for name in ("weight", "price")})
    keyed = with_dimension_id(
        keyed, units.withColumn("weight", name_key("unit_code")), "weight", "unit_id"
    )
    keyed = with_dimension_id(
        keyed,
        currencies.withColumn("price", name_key("currency_code")),
        "price",
        "currency_id",
    )
    keyed = with_input_currency(
        keyed.withColumnRenamed("currency_id", "input_currency_id"), currencies
    )
    terms = F.struct(
        "entry",
        "unit_id",
        "root_unit_id",
        "per_root",
        "input_currency_id",
        "currency_code",
    )
    return keyed.join(unit_closure(units), "unit_id", "left").select(
        "page_id", "commodity", terms.alias("terms")
    )


def _convert_prices(
    page_rows: DataFrame, entries: DataFrame, currencies: DataFrame, rates: DataFrame
) -> DataFrame:
    product_terms = (
        entries.filter("terms.entry = 'commodity'")
        .groupBy("page_id", name_key("commodity").alias("product_key"))
        .agg(F.min_by("terms", "commodity").alias("own"))
    )
    default_terms = entries.filter("terms.entry = 'default'").selectExpr(
        "page_id", "terms AS usual"
    )
    valid_prices = parse_page_rows(page_rows).filter(
        "product_key <> '' AND price_value IS NOT NULL"
    )
    enriched = join_lookup(
        valid_prices, product_terms, ["page_id", "product_key"]
    ).join(default_terms, "page_id", "left")
    enriched = enriched.withColumn("terms", F.coalesce("own", "usual")).select(
        *valid_prices.columns, "terms.*"
    )
    derived_cols = {
        "basis": F.coalesce("entry", F.lit("none")),
        "currency_id": F.col("input_currency_id"),
        "usd_per_unit": F.col("usd_price") * F.col("per_root"),
    }
    return (
        with_usd_price(enriched, rates, currencies)
        .withColumns(derived_cols)
        .select(STATED_PRICES.columns)
    )


def publish_stated_prices(store: PriceStore) -> tuple[DataFrame, DataFrame]:
    """Convert prices using each page's model reply, and write prompts for pages that still need a valid reply.

    Each product uses its commodity entry, falling back to the page default. Configs are not used, so the result
    also serves as an independent check on them. Returns the stated prices and open prompts tables.
    """
    pages = store.read(LANDED_PAGES)
    currencies = store.read(CURRENCIES)
    valid_entries = flatten_replies(pages, "page_id").filter("entry <> 'rejected'")
    entries = materialize(
        _resolve_entries(valid_entries, store.read(UNITS), currencies)
    )
    converted = _convert_prices(
        price_rows(read_pages_for_parsing(store)),
        entries,
        currencies,
        store.read(EXCHANGE_RATES),
    )
    pending_pages = pages.filter(is_not_blank("remarks")).join(
        entries, "page_id", "left_anti"
    )
    prompts = pending_pages.select(
        "page_id", EXTRACTION_PROMPT.render("remarks").alias("prompt")
    )
    prices, prompts = run_concurrently(
        store.spark,
        lambda: store.replace(STATED_PRICES, converted),
        lambda: store.replace(OPEN_PROMPTS, prompts),
    )
    return prices.rows, prompts.rows
