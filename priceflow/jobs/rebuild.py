"""Rebuild the standardized table from the raw prices after changes to either table or to the configs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.functions.dates import utc_now
from priceflow.jobs.standardize import prepare_standard_rows, find_new_rows
from priceflow.operators.merge import generate_ids_on_write
from priceflow.sources.scratch import materialize
from priceflow.sources.store import PriceStore
from priceflow.tables import RAW_PRICES, STANDARD_PRICES, Table

STANDARD_CHANGES = Table(
    "standard_changes", "audit", upsert_key=("table_version", "action", "row_id")
)

_KEY = STANDARD_PRICES.unique_key
_VALUE_COLUMNS = ("raw_data_id", "quantity", "unit_id", "price_usd")


def _match_expected_to_stored(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Pair each key's expected values (`due`) with its lowest-id stored row (`was`), if any.

    Grouping treats null locations as equal and partially aggregates duplicate keys before the shuffle.
    """
    combined = expected.select(
        *_KEY, F.struct(*_VALUE_COLUMNS).alias("due")
    ).unionByName(
        stored.select(*_KEY, F.struct(*stored.columns).alias("was")),
        allowMissingColumns=True,
    )
    return (
        combined.groupBy(*_KEY)
        .agg(F.max("due").alias("due"), F.min("was").alias("was"))
        .filter("due IS NOT NULL")
    )


def rebuild_standard_prices(store: PriceStore) -> DataFrame:
    """Rebuild the standardized table to match a load from scratch, and return the changes.

    Each key keeps its lowest-id row, updated if needed. A change record has an `action`, a `row_id` (the stored id,
    or the raw id for inserts), the key, the expected values and the previous row (`was`). Changes are logged before
    the table is replaced atomically, so an interrupted run leaves the old table intact and a rerun logs no duplicates.
    """
    with store.claim(STANDARD_PRICES):
        stored = store.read(STANDARD_PRICES)
        expected = find_new_rows(
            prepare_standard_rows(store, store.read(RAW_PRICES)), stored.limit(0)
        )
        has_changed = F.col("due") != F.struct(
            *(f"was.{name}" for name in _VALUE_COLUMNS)
        )
        action = F.when(F.isnull("was"), "inserted").when(has_changed, "updated")
        matched = materialize(
            _match_expected_to_stored(expected, stored).withColumn("action", action)
        )

        deleted = stored.join(
            matched.select("was.standard_id"), "standard_id", "left_anti"
        ).select(
            *_KEY,
            F.struct(*stored.columns).alias("was"),
            F.lit("deleted").alias("action"),
        )
        changes = matched.filter("action IS NOT NULL").unionByName(
            deleted, allowMissingColumns=True
        )
        version = (
            F.lit(store.version(STANDARD_PRICES)).cast("bigint").alias("table_version")
        )
        row_id = F.coalesce("was.standard_id", "due.raw_data_id").alias("row_id")
        audit_result = store.upsert(
            STANDARD_CHANGES,
            changes.select(version, "action", row_id, *_KEY, "due.*", "was"),
        )

        if audit_result.row_count:
            new_id = generate_ids_on_write(store.highest_id(STANDARD_PRICES))
            last_update = (
                F.when(F.isnull("action"), F.col("was.last_update"))
                .otherwise(utc_now())
                .alias("last_update")
            )
            rebuilt = matched.select(
                F.coalesce("was.standard_id", new_id).alias("standard_id"),
                *_KEY,
                "due.*",
                last_update,
            )
            store.replace(STANDARD_PRICES, rebuilt)
    return audit_result.rows
