"""Load the product spreadsheet and backfill previously unmatched prices."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.functions.text import name_key
from priceflow.intake.backlog import unmatched_rows
from priceflow.intake.feed import validate_prices, deduplicate_feed, is_valid
from priceflow.intake.matching import LISTING_KEY, build_config_map, with_dimension_id
from priceflow.intake.sheet import validate_sheet
from priceflow.jobs.feed import REJECTED_FEED_ROWS
from priceflow.jobs.loads import LoadResult, load_raw_prices, report_counts, stage
from priceflow.operators.merge import get_rows_to_insert
from priceflow.operators.together import run_concurrently
from priceflow.sources.scratch import materialize, materialize_with_metrics
from priceflow.sources.sheet import read_sheet_file
from priceflow.sources.store import PriceStore
from priceflow.tables import (
    CURRENCIES,
    LOCATIONS,
    PRICE_FEED,
    PRODUCT_CONFIGS,
    PRODUCTS,
    SOURCES,
    UNITS,
    Table,
)

REJECTED_SHEET_ROWS = Table(
    "rejected_sheet_rows", "audit", upsert_key=("uploaded_at", "sheet_row")
)
REPLAYED_CONFIGS = Table("replayed_configs", "audit", "product_config_id bigint")

# The sheet may add members to these dimensions. Locations, currencies and units must already exist.
AUTO_CREATE_DIMENSIONS = {"product": PRODUCTS, "source": SOURCES}


def create_dimension_members(
    store: PriceStore, parsed_rows: DataFrame
) -> dict[str, DataFrame]:
    """Insert missing products and sources referenced by rows with a parseable quantity.

    Takes the output of `parse_cells` and returns the new members of each dimension.
    """

    def insert_missing_members(table: Table) -> DataFrame:
        (key_column,) = table.unique_key
        candidates = (
            parsed_rows.dropna(subset=["input_quantity", key_column])
            .select(key_column)
            .distinct()
        )
        with store.claim(table):
            return store.insert(
                table, candidates.join(store.read(table), key_column, "left_anti")
            ).rows

    created = run_concurrently(
        store.spark,
        *(
            partial(insert_missing_members, table)
            for table in AUTO_CREATE_DIMENSIONS.values()
        )
    )
    return dict(zip(AUTO_CREATE_DIMENSIONS, created))


def load_sheet(
    store: PriceStore, sheet: DataFrame | str, delimiter: str = ","
) -> LoadResult:
    """Insert new configs from `sheet`, a DataFrame with the `config_sheet` schema or a path to a delimited file.

    The first row per source, product, unit and location is kept; later rows are skipped as duplicates. The
    sheet has no column for the expected unit, so it defaults to the input unit.
    """
    if isinstance(sheet, str):
        sheet = read_sheet_file(store.spark, sheet, delimiter)
    validated, metrics = materialize_with_metrics(
        validate_sheet(sheet, *map(store.read, (LOCATIONS, CURRENCIES, UNITS))),
        {"row_count": "count(*)", "failed": "count(rejection)"},
    )
    create_dimension_members(store, validated)

    valid_rows = validated.filter(is_valid()).drop("cells", "rejection")
    for table in AUTO_CREATE_DIMENSIONS.values():
        valid_rows = with_dimension_id(
            valid_rows, store.read(table), *table.unique_key, table.id
        )
    with store.claim(PRODUCT_CONFIGS):
        new_configs = get_rows_to_insert(
            valid_rows,
            store.read(PRODUCT_CONFIGS),
            PRODUCT_CONFIGS.unique_key,
            ["sheet_row"],
        )
        new_configs = new_configs.withColumns(
            {
                "expected_unit_id": F.col("input_unit_id"),
                "product_key": name_key("product_name"),
            }
        )
        # Prices are matched to the highest-id config for a name, so ids within a name must follow sheet order.
        inserted = store.insert(
            PRODUCT_CONFIGS, new_configs, key=LISTING_KEY, order=["sheet_row"]
        )

    rejected_rows = validated.join(inserted.rows, "sheet_row", "left_anti").fillna(
        {"rejection": "duplicate"}
    )
    audit_result = store.upsert(REJECTED_SHEET_ROWS, rejected_rows)
    counts = report_counts(
        PRODUCT_CONFIGS, metrics["row_count"], inserted.row_count, metrics["failed"]
    )
    return LoadResult(inserted.rows, audit_result.rows, counts)


def replay_backlog(
    store: PriceStore, sheet: DataFrame | str, delimiter: str = ","
) -> tuple[LoadResult, LoadResult]:
    """Load the sheet, then backfill feed prices that were only missing one of the new configs.

    Returns both load results. Recovered rows are removed from the rejection log. A config loaded from a sheet stays
    pending until a replay completes for it, so an interrupted run or an intervening `load_sheet` loses no prices.
    """
    sheet_result = load_sheet(store, sheet, delimiter)
    config_id = PRODUCT_CONFIGS.id
    configs = store.read(PRODUCT_CONFIGS.traced)
    pending_configs = configs.filter("sheet_row IS NOT NULL").join(
        store.read_or_empty(REPLAYED_CONFIGS), config_id, "left_anti"
    )

    def materialize_map(config_subset: DataFrame) -> DataFrame:
        return materialize(
            build_config_map(config_subset, store.read(PRODUCTS), store.read(SOURCES))
        )

    existing_configs = configs.join(pending_configs, config_id, "left_anti")
    existing_map, pending_map = run_concurrently(
        store.spark,
        partial(materialize_map, existing_configs),
        partial(materialize_map, pending_configs),
    )
    staged = stage(
        deduplicate_feed(
            validate_prices(
                unmatched_rows(store.read(PRICE_FEED), existing_map), pending_map
            )
        )
    )
    price_result = load_raw_prices(store, staged, ["seq"], REJECTED_FEED_ROWS)
    store.append(REPLAYED_CONFIGS, pending_configs.select(config_id))
    return sheet_result, price_result
