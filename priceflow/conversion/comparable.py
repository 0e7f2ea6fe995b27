"""Normalize prices to USD per root unit so they can be compared across sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.conversion.dollars import with_usd_price
from priceflow.conversion.unit_chains import get_convertible_units, unit_closure
from priceflow.sources.store import PriceStore
from priceflow.tables import (
    CURRENCIES,
    EXCHANGE_RATES,
    PRODUCT_CONFIGS,
    RAW_PRICES,
    UNITS,
    Table,
)
from priceflow.views.lookups import with_config, with_input_currency

COMPARABLE_PRICES = Table(
    "comparable_prices",
    "transformed",
    """raw_data_id bigint, source_id bigint, product_id bigint, location_id bigint, price_date date,
    root_unit_id bigint, usd_per_unit double""",
)

# Maps each exclusion reason to its SQL predicate. The first matching rule takes precedence.
EXCLUSION_RULES = {
    "no_config": "product_id IS NULL",
    "price_not_positive": "price_value <= 0",
    "bad_quantity": "input_quantity <= 0",
    "no_rate": "usd_price IS NULL OR usd_price <= 0",
    "no_unit_conversion": "input_root IS NULL",
}


def normalize_prices(store: PriceStore) -> DataFrame:
    """Return every raw price with its `usd_per_unit` and, if it is not comparable, an `exclusion` reason."""
    currencies = store.read(CURRENCIES)
    prices = with_input_currency(
        with_config(store.read(RAW_PRICES), store.read(PRODUCT_CONFIGS)), currencies
    )
    prices = with_usd_price(prices, store.read(EXCHANGE_RATES), currencies)
    exclusion = F.coalesce(
        *(
            F.when(F.expr(predicate), reason)
            for reason, predicate in EXCLUSION_RULES.items()
        )
    )
    usd_per_unit = F.try_divide(
        "usd_price", F.col("input_quantity").cast("double")
    ) * F.col("input_per_root")
    return (
        prices.join(
            get_convertible_units(unit_closure(store.read(UNITS)), "input"),
            "input_unit_id",
            "left",
        )
        .withColumns(
            {
                "root_unit_id": F.col("input_root"),
                "usd_per_unit": usd_per_unit,
                "exclusion": exclusion,
            }
        )
        .select(*COMPARABLE_PRICES.columns, "exclusion")
    )


def comparable(normalized_prices: DataFrame) -> DataFrame:
    """Return the normalized prices that have no exclusion reason."""
    return normalized_prices.filter("exclusion IS NULL").drop("exclusion")
