"""Shared test helpers for comparing results, building small data directories and simulating job crashes."""

import math
import os
from collections.abc import Mapping, Sequence
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from priceflow import sqlspec
from priceflow.sources.store import PriceStore
from priceflow.tables import LANDED_TABLES, SITE_TABLES, STORED_TABLES, Table

ALL_TABLES = (*LANDED_TABLES, *SITE_TABLES, *STORED_TABLES.values())


def get_sample_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@cache
def _arrow_schema(table: Table) -> pa.Schema:
    return to_arrow_schema(table.schema)


def make_arrow_table(table: Table, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema. Missing values are null; temporal and decimal values may be strings."""

    def build_column(field: pa.Field) -> pa.Array:
        values = [row.get(field.name) for row in rows]
        if pa.types.is_temporal(field.type) or pa.types.is_decimal(field.type):
            return pa.array(
                [None if value is None else str(value) for value in values], pa.string()
            ).cast(field.type)
        return pa.array(values, field.type)

    return pa.table({field.name: build_column(field) for field in _arrow_schema(table)})


def make_dataframe(
    spark: SparkSession, table: Table, rows: Sequence[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_data_dir(folder: Path, rows_by_table: Mapping[str, Sequence[Mapping]]) -> str:
    """Write one Parquet file per table and return the directory path. Tables not in `rows_by_table` are empty."""
    folder.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        path = Path(data_dir) / f"{table.name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table.name} AS FROM '{files}'")
    return connection


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query against `data_dir` in DuckDB."""
    return pa.table(connect_duckdb(data_dir).sql(sqlspec.build_statement(query_name)))


def _nulls_last_key(values: Sequence) -> list[tuple]:
    return [(value is None, value) for value in values]


def collect_sorted_rows(df: DataFrame, *exprs: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given SQL expressions."""
    return sorted(
        map(tuple, (df.selectExpr(*exprs) if exprs else df).collect()),
        key=_nulls_last_key,
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    non_float_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    return sorted(
        rows, key=lambda row: _nulls_last_key([row[i] for i in non_float_indices])
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. Floats use a relative tolerance of 1e-9."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


class SimulatedCrash(Exception):
    """Raised to simulate a process crash during a job."""


class CrashingStore(PriceStore):
    """A store that raises `SimulatedCrash` immediately after its `nth` write to the `after` table."""

    def __init__(self, store: PriceStore, after: Table, nth: int = 1):
        super().__init__(store.spark, store.root, store.base)
        self.after, self.writes_left = after, nth

    def _write(self, table, df, kind, batch):
        result = super()._write(table, df, kind, batch)
        if table is self.after:
            self.writes_left -= 1
            if not self.writes_left:
                raise SimulatedCrash(f"stopped after writing {table.name}")
        return result
