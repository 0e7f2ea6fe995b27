"""Initialize a store and repair data written by earlier runs."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceflow.operators.together import run_concurrently
from priceflow.quality.references import find_orphan_rows
from priceflow.sources.scratch import materialize
from priceflow.sources.store import PriceStore
from priceflow.tables import STANDARD_PRICES, STORED_TABLES, Table

REMOVED_STANDARD_PRICES = Table(
    "removed_standard_prices", "audit", upsert_key=("standard_id",)
)

_IMPORT_COUNTS = ("rows_read", "rows_loaded", "rows_quarantined")


def quarantine_of(table: Table) -> Table:
    """Return the quarantine table for rows that could not be imported into `table`."""
    return Table(table.name, "quarantine")


def create_tables(store: PriceStore) -> None:
    """Create an empty table for each of the nine tables that does not exist yet."""
    for table in STORED_TABLES.values():
        if not store.has(table):
            store.replace(table, store.read_or_empty(table))


def check_export(exports: PriceStore, table: Table) -> None:
    """Validate an export against the table schema, raising ValueError on missing columns or type mismatches."""
    actual_types = dict(exports.spark.read.parquet(exports.export_path(table)).dtypes)
    mismatches = [
        f"{column.name} is {actual_types.get(column.name, 'missing')}, not {column.dataType.simpleString()}"
        for column in table.schema
        if actual_types.get(column.name) != column.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            f"The export of {table.name} doesn't match its declaration: {'; '.join(mismatches)}"
        )


def _get_parent_tables(table: Table) -> set[str]:
    return set(table.references.values()) - {table.name}


def _import_table(
    store: PriceStore,
    exports: PriceStore,
    table: Table,
    parents: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    """Import one table and return the rows read, loaded and quarantined, keyed by metric name."""
    rows = exports.read(table)
    if not _get_parent_tables(table):
        return {"rows_read": rows, "rows_loaded": store.replace(table, rows).rows}
    quarantined = store.replace(
        quarantine_of(table), find_orphan_rows(rows, table, parents)
    ).rows
    loaded = store.replace(table, rows.join(quarantined, table.id, "left_anti")).rows
    return {"rows_read": rows, "rows_loaded": loaded, "rows_quarantined": quarantined}


def _summarize_import(
    spark: SparkSession, imported: Mapping[Table, Mapping[str, DataFrame]]
) -> DataFrame:
    # An uncounted placeholder row ensures that empty tables appear in the report.
    placeholder = {"": spark.range(1, numPartitions=1)}
    tagged_dfs = (
        rows.select(F.lit(table.name), F.lit(table.namespace), F.lit(metric))
        for table, results in imported.items()
        for metric, rows in {**results, **placeholder}.items()
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .toDF("table_name", "namespace_name", "counted_as")
        .groupBy("table_name", "namespace_name")
        .agg(
            *(
                F.count_if(F.col("counted_as") == metric).alias(metric)
                for metric in _IMPORT_COUNTS
            )
        )
    )


def import_exports(store: PriceStore, exports_dir: str) -> DataFrame:
    """Overwrite the nine tables with their exports and return read, loaded and quarantined counts per table.

    All export schemas are validated before anything is written. Orphan rows are quarantined. Foreign keys are
    checked against the loaded parent rows, so quarantining cascades to dependent rows.
    """
    exports = PriceStore(store.spark, exports_dir)
    run_concurrently(
        store.spark,
        *(partial(check_export, exports, table) for table in STORED_TABLES.values()),
    )

    imported: dict[Table, dict[str, DataFrame]] = {}
    while pending := [
        table for table in STORED_TABLES.values() if table not in imported
    ]:
        loaded = {
            table.name: results["rows_loaded"] for table, results in imported.items()
        }
        ready = [
            table for table in pending if _get_parent_tables(table) <= loaded.keys()
        ]
        tasks = (
            partial(_import_table, store, exports, table, loaded) for table in ready
        )
        imported.update(zip(ready, run_concurrently(store.spark, *tasks)))
    return _summarize_import(store.spark, imported)


def dedupe_standard_prices(store: PriceStore) -> DataFrame:
    """Deduplicate standardized prices, keeping the lowest-id row per key and treating null locations as equal.

    Returns the deduplicated table with each row's `copies_removed` and a `conflicting` flag, set if a duplicate had
    a different price. Duplicates are archived before the table is replaced, so an interrupted run loses none.
    """
    with store.claim(STANDARD_PRICES):
        stored = store.read(STANDARD_PRICES)
        key = STANDARD_PRICES.unique_key
        duplicate_keys = materialize(
            stored.groupBy(*key)
            .agg(
                F.min("standard_id").alias("kept_id"),
                (F.count("*") - 1).alias("copies_removed"),
                (F.min("price_usd") != F.max("price_usd")).alias("conflicting"),
            )
            .filter("copies_removed > 0")
        )
        join_condition = [stored[name].eqNullSafe(duplicate_keys[name]) for name in key]
        duplicates = (
            stored.join(duplicate_keys, join_condition)
            .filter("standard_id <> kept_id")
            .select(stored["*"], "kept_id")
        )
        removed = store.upsert(REMOVED_STANDARD_PRICES, duplicates).rows
        deduplicated = store.replace(
            STANDARD_PRICES, stored.join(removed, "standard_id", "left_anti")
        ).rows
    summary = duplicate_keys.selectExpr(
        "kept_id AS standard_id", "copies_removed", "conflicting"
    )
    return deduplicated.join(summary, "standard_id", "left").fillna(
        {"copies_removed": 0, "conflicting": False}
    )
