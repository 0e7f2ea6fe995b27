"""Referential integrity checks."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.operators.joins import refers_to
from priceflow.sources.store import PriceStore
from priceflow.tables import STORED_TABLES, Table


def find_orphan_rows(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return rows with foreign keys missing from `parents`, listed in `broken_references` as (column_name, missing_id).

    Null foreign keys are allowed. Only id columns are read, so most parent tables are small enough to broadcast.
    """
    joined = df
    for column, parent in table.references.items():
        parent_ids = parents[parent].selectExpr(
            f"{STORED_TABLES[parent].id} AS found_{column}"
        )
        joined = joined.join(
            parent_ids, refers_to(column, f"found_{column}", table.id), "left"
        )
    orphan_conditions = {
        column: f"({column} IS NOT NULL AND found_{column} IS NULL)"
        for column in table.references
    }
    findings = ", ".join(
        f"if({condition}, named_struct('column_name', '{column}', 'missing_id', {column}), NULL)"
        for column, condition in orphan_conditions.items()
    )
    return joined.filter(" OR ".join(orphan_conditions.values())).selectExpr(
        *df.columns, f"array_compact(array({findings})) AS broken_references"
    )


def audit_references(store: PriceStore) -> DataFrame:
    """Return every stored foreign key whose parent row is missing."""
    table_dfs = {name: store.read(table) for name, table in STORED_TABLES.items()}
    orphans = (
        find_orphan_rows(table_dfs[name], table, table_dfs).selectExpr(
            f"'{name}' AS table_name",
            f"{table.id} AS row_id",
            "inline_outer(broken_references)",
        )
        for name, table in STORED_TABLES.items()
        if table.references
    )
    return reduce(DataFrame.union, orphans).select(
        "table_name", "column_name", "row_id", "missing_id"
    )
