"""The data model: three landing tables, two site tables, and the nine tables of the price store."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, constraints and storage layout.

    `ddl` declares the schema, with the id column first; log tables omit it and use the schema of the written data.
    `required` columns are non-nullable. `unique_key` is the business key. `references` maps each foreign key
    column to the name of its parent table. Tables with `dated_by` are partitioned by that column's month.
    Upserts match rows on `upsert_key`, which defaults to the id. `origin` declares additional lineage columns
    populated at load time. `flags` are predicates on large columns, precomputed on write so that readers can
    avoid scanning those columns.
    """

    name: str
    namespace: str
    ddl: str | None = None
    required: tuple[str, ...] = ()
    unique_key: tuple[str, ...] = ()
    references: Mapping[str, str] = field(default_factory=dict)
    dated_by: str | None = None
    upsert_key: tuple[str, ...] = ()
    origin: str | None = None
    flags: Mapping[str, str] = field(default_factory=dict)

    @property
    def id(self) -> str:
        return self.ddl.split()[0]

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @cached_property
    def traced(self) -> Table:
        """The table extended with its `origin` lineage columns, which are null for rows loaded from an export."""
        return (
            replace(self, ddl=f"{self.ddl}, {self.origin}", origin=None)
            if self.origin
            else self
        )


MONEY = "decimal(18,4)"

# A series has at most one price per day, so its length is bounded by the date range regardless of table size.
SERIES_KEY = ("source_id", "product_config_id")
PRICE_KEY = (*SERIES_KEY, "price_date")

LANDED_PAGES = Table(
    "landed_pages",
    "landing",
    """page_id bigint, page_kind string, url string, fetched_at timestamp_ntz, http_status int,
    source_id bigint, page_date date, from_code string, to_code string, html string, remarks string,
    unit_reply string""",
    required=("page_id", "page_kind", "url", "fetched_at"),
    references={"source_id": "sources"},
    dated_by="page_date",
    origin="run string, attempt int",
    flags={"has_html": "html IS NOT NULL"},
)
PRICE_FEED = Table(
    "price_feed",
    "landing",
    """seq bigint, source_id bigint, scraped_at timestamp_ntz, product string, product_category string,
    price_value string, price_date string""",
    required=("seq", "source_id", "scraped_at"),
    references={"source_id": "sources"},
)
CONFIG_SHEET = Table(
    "config_sheet",
    "landing",
    """sheet_row bigint, uploaded_at timestamp_ntz, product_name string, location_name string,
    source_name string, current_currency string, current_unit string, current_quantity string,
    upload_on_pr string""",
    required=("sheet_row", "uploaded_at"),
)

_NAME_VALUE_ARRAY_TYPE = "array<struct<name: string, value: string>>"
SITE_SETTINGS = Table(
    "site_settings",
    "input",
    f"""source_id bigint, first_date date, method string, request_headers {_NAME_VALUE_ARRAY_TYPE}, form_fields {_NAME_VALUE_ARRAY_TYPE},
    product_header string, category_header string""",
    required=("source_id",),
    references={"source_id": "sources"},
)
RECORDED_RESPONSES = Table(
    "recorded_responses",
    "landing",
    "response_id bigint, method string, url string, try_no int, http_status int, body string",
    required=("response_id", "method", "url", "try_no"),
)

SOURCES = Table(
    "sources",
    "metadata",
    """source_id bigint, source_name string,
    web_config struct<start_date: timestamp_ntz, end_date: timestamp_ntz, base_url: string>,
    last_update timestamp_ntz""",
    required=("source_id", "source_name"),
    unique_key=("source_name",),
)
PRODUCTS = Table(
    "products",
    "metadata",
    "product_id bigint, product_name string, last_update timestamp_ntz",
    required=("product_id", "product_name"),
    unique_key=("product_name",),
)
LOCATIONS = Table(
    "locations",
    "metadata",
    "location_id bigint, location_name string, region string, last_update timestamp_ntz",
    required=("location_id", "location_name"),
    unique_key=("location_name",),
)
UNITS = Table(
    "units",
    "metadata",
    """unit_id bigint, unit_code string, description string, category string, base_unit_id bigint,
    conversion_factor double, last_update timestamp_ntz""",
    required=("unit_id", "unit_code"),
    unique_key=("unit_code",),
    references={"base_unit_id": "units"},
)
CURRENCIES = Table(
    "currencies",
    "metadata",
    """currency_id bigint, currency_code string, currency_name string, need_to_scrape boolean,
    last_update timestamp_ntz""",
    required=("currency_id", "currency_code", "currency_name"),
    unique_key=("currency_code",),
)
EXCHANGE_RATES = Table(
    "exchange_rates",
    "metadata",
    """rate_id bigint, rate_date date, from_currency_id bigint, to_currency_id bigint, average_rate double,
    min_rate double, max_rate double, last_update date""",
    required=(
        "rate_id",
        "rate_date",
        "from_currency_id",
        "to_currency_id",
        "average_rate",
    ),
    unique_key=("rate_date", "from_currency_id", "to_currency_id"),
    references={"from_currency_id": "currencies", "to_currency_id": "currencies"},
)
PRODUCT_CONFIGS = Table(
    "product_configs",
    "input",
    f"""product_config_id bigint, source_id bigint, source_url string, product_id bigint,
    upload_on_pr boolean, input_currency_id bigint, input_unit_id bigint, expected_unit_id bigint,
    input_quantity {MONEY}, location_id bigint, last_update timestamp_ntz""",
    required=(
        "product_config_id",
        "source_id",
        "product_id",
        "input_currency_id",
        "input_unit_id",
        "expected_unit_id",
        "input_quantity",
    ),
    unique_key=("source_id", "product_id", "input_unit_id", "location_id"),
    references={
        "source_id": "sources",
        "product_id": "products",
        "input_currency_id": "currencies",
        "input_unit_id": "units",
        "expected_unit_id": "units",
        "location_id": "locations",
    },
    origin="sheet_row bigint",
)
RAW_PRICES = Table(
    "raw_prices",
    "raw_data",
    f"""raw_data_id bigint, source_id bigint, product_config_id bigint, price_date date,
    price_value {MONEY}, product_category string, last_update timestamp_ntz""",
    required=("raw_data_id", *PRICE_KEY, "price_value"),
    unique_key=PRICE_KEY,
    references={"source_id": "sources", "product_config_id": "product_configs"},
    dated_by="price_date",
    origin="seq bigint, page_id bigint, table_ix int, row_ix int, stream string",
)
STANDARD_PRICES = Table(
    "standard_prices",
    "transformed",
    f"""standard_id bigint, source_id bigint, product_id bigint, location_id bigint, quantity {MONEY},
    unit_id bigint, price_usd {MONEY}, source_date date, raw_data_id bigint, last_update timestamp_ntz""",
    required=("standard_id", "source_id", "product_id", "price_usd", "source_date"),
    unique_key=("source_id", "product_id", "location_id", "source_date"),
    references={
        "source_id": "sources",
        "product_id": "products",
        "location_id": "locations",
        "unit_id": "units",
        "raw_data_id": "raw_prices",
    },
    dated_by="source_date",
)

LANDED_TABLES = (LANDED_PAGES, PRICE_FEED, CONFIG_SHEET)
SITE_TABLES = (SITE_SETTINGS, RECORDED_RESPONSES)

# Dependency order: parent tables come before the tables that reference them.
STORED_TABLES = {
    table.name: table
    for table in (
        SOURCES,
        PRODUCTS,
        LOCATIONS,
        UNITS,
        CURRENCIES,
        EXCHANGE_RATES,
        PRODUCT_CONFIGS,
        RAW_PRICES,
        STANDARD_PRICES,
    )
}
