"""The price store: Parquet tables that stay consistent even if a job fails mid-write.

A table's initial snapshot is its export, `<root>/<table>.parquet`. Each change is a regular Spark write to a new
directory, `<root>/<namespace>/<table>/write=<number>/change=<kind>-<batch>`, and is committed once Spark writes
its `_SUCCESS` marker. Changes are therefore atomic for readers, and nothing is ever overwritten.

Writers are serialized by table locks (claims). They periodically compact small changes into a larger one, so the
number of directories a read scans grows only logarithmically with the number of writes.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceflow.functions.dates import (
    DateRanges,
    DateRange,
    as_date_ranges,
    in_date_ranges,
    utc_now,
)
from priceflow.operators.columns import require_columns
from priceflow.operators.merge import generate_ids_on_write, last_per_key, with_new_ids
from priceflow.sources import changes, files, scratch
from priceflow.sources.changes import APPEND, INSERT, REPLACE, UPSERT, Change
from priceflow.sources.claims import claimed
from priceflow.sources.measures import (
    metrics_to_columns,
    build_date_span_metrics,
    parse_date_span,
    write_with_metrics,
)
from priceflow.tables import LANDED_TABLES, SITE_TABLES, STORED_TABLES, Table


class WriteResult(NamedTuple):
    """The result of a write: the rows read back, the row count and, for date-partitioned tables, the date range.

    The rows may include columns outside the table's declared schema, which `PriceStore.read` omits.
    """

    rows: DataFrame
    row_count: int
    dates: DateRange | None


class PriceStore:
    """Read and write the tables under `root`. An optional `base` store provides their initial state and is not modified.

    Writes with a `batch` name are idempotent: a retry returns the result of the first committed attempt.
    A job waits up to `patience_seconds` to acquire a table's write lock.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: PriceStore | None = None,
        patience_seconds: float = 3600,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.base = base
        self.patience_seconds = patience_seconds
        self._known_changes: dict[str, list[Change]] = {}
        self._taken_ids: dict[str, int] = {}

    @classmethod
    def trial(cls, spark: SparkSession, data_dir: str) -> PriceStore:
        """Create a dry-run store that starts from `data_dir` and writes to scratch storage."""
        return cls(
            spark, scratch.new_scratch_path(spark, "store"), base=cls(spark, data_dir)
        )

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def export_path(self, table: Table) -> str:
        """Return the path of the table's export, or the landing directory for a landing table."""
        return (
            self.base.export_path(table)
            if self.base
            else self.path(f"{table.name}.parquet")
        )

    def arrival_pattern(self, table: Table) -> str:
        """Return a glob matching the table's landing directory and any data added through `insert`."""
        if self.base:
            return self.base.arrival_pattern(table)
        return self.path(
            f"{{{table.name}.parquet,{table.namespace}/{table.name}/write=*/change={INSERT}-*}}"
        )

    def has(self, table: Table) -> bool:
        return bool(self._changes(table)) or self._has_start(table)

    def has_batch(self, table: Table, batch: str) -> bool:
        return any(change.batch == batch for change in self._changes(table))

    def version(self, table: Table) -> int:
        """Return the table version, which increases with every write. The export is version 0."""
        committed = self._changes(table)
        if committed:
            return committed[-1].number
        return self.base.version(table) if self.base else 0

    def replaced_at(self, table: Table) -> int:
        """Return the version of the table's last full replacement, or 0 if there is none."""
        versions = [
            change.number for change in self._changes(table) if change.kind == REPLACE
        ]
        if versions:
            return versions[-1]
        return self.base.replaced_at(table) if self.base else 0

    def claim(self, table: Table) -> AbstractContextManager[None]:
        """Lock the table against other writers. Hold the lock for the whole of a read-modify-write."""
        return claimed(self.spark, self._folder(table), self.patience_seconds)

    def read(
        self, table: Table, dates: DateRanges | None = None, after: int = -1
    ) -> DataFrame:
        """Read a snapshot of the table, unaffected by later writes. `dates` prunes a date-partitioned table.

        If `after` is a version, return the rows written since then, plus any older rows compacted with them.
        """
        committed = self._changes(table)
        additions, upserts = changes.get_active_changes(committed)
        is_replaced = additions and additions[0].kind == REPLACE
        additions, upserts = (
            [change for change in group if change.number > after]
            for group in (additions, upserts)
        )

        parts = []
        if not committed or (not is_replaced and self._has_start(table)):
            parts.append(self._read_start(table, dates, after))
        if additions:
            parts.append(self._read_changes(table, additions, dates))
        if upserts:
            upserts_df = self._read_changes(table, upserts, dates)
            parts = [
                part.join(upserts_df, _upsert_key(table), "left_anti").select(
                    part.columns
                )
                for part in parts
            ]
            parts.append(
                upserts_df
                if table.ddl
                else upserts_df.filter("NOT withdrawn").drop("withdrawn")
            )
        rows = reduce(DataFrame.unionByName, parts or [self._no_rows(table)])
        return rows.filter(in_date_ranges(table.dated_by, dates)) if dates else rows

    def read_or_empty(self, table: Table, dates: DateRanges | None = None) -> DataFrame:
        """Like `read`, but return an empty DataFrame for a missing table, such as a job's state on its first run."""
        return self.read(table, dates) if self.has(table) else self._no_rows(table)

    def insert(
        self,
        table: Table,
        rows: DataFrame,
        batch: str = "",
        key: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> WriteResult:
        """Insert rows with newly generated ids.

        Large, date-partitioned tables use `generate_ids_on_write`, which needs no shuffle. Other tables, and rows whose
        ids must follow an `order`, get compact ids from `with_new_ids` by `key` (default: the table's unique key).
        """
        if "last_update" in table.columns:
            rows = rows.withColumn("last_update", utc_now())
        with self.claim(table):
            max_id = self.highest_id(table)
            if table.dated_by and not order:
                rows_with_ids = _rebalance_by_month(rows, table).withColumn(
                    table.id, generate_ids_on_write(max_id)
                )
            else:
                rows_with_ids = with_new_ids(
                    rows.drop(table.id),
                    table.id,
                    max_id,
                    key or table.unique_key,
                    order,
                )
                rows_with_ids = _rebalance_by_month(rows_with_ids, table)
            return self._write(table, rows_with_ids, INSERT, batch)

    def append(self, table: Table, rows: DataFrame, batch: str = "") -> WriteResult:
        """Append rows without generating ids."""
        return self._write(table, _rebalance_by_month(rows, table), APPEND, batch)

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        batch: str = "",
        withdrawn: DataFrame | None = None,
    ) -> WriteResult:
        """Insert or replace rows by upsert key, writing only the given rows.

        In a date-partitioned table, a row's date must not change. In a log table, keys in `withdrawn` are deleted.
        """
        if not table.ddl:
            rows = rows.withColumn("withdrawn", F.lit(False))
        if withdrawn is not None:
            tombstones = withdrawn.select(
                *table.upsert_key, F.lit(True).alias("withdrawn")
            )
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        return self._write(table, _rebalance_by_month(rows, table), UPSERT, batch)

    def replace(self, table: Table, rows: DataFrame, batch: str = "") -> WriteResult:
        """Replace the table's entire contents with the given rows."""
        return self._write(table, _rebalance_by_month(rows, table), REPLACE, batch)

    def compact(self, table: Table) -> WriteResult:
        """Compact the export and all changes into a single directory that supersedes them for reads."""
        with self.claim(table):
            return self.replace(table, self.read(table.traced))

    def highest_id(self, table: Table) -> int:
        """Return the highest id in use.

        Ids referenced by foreign keys count as used even if the parent row is missing, since reusing one would
        silently link the orphaned rows to the new row. The result is cached as a high-water mark, so later
        scans can skip older files using their statistics.
        """
        id_dfs = [self.read_or_empty(table).select(table.id)] + [
            self.read_or_empty(child).select(column)
            for child in (*LANDED_TABLES, *SITE_TABLES, *STORED_TABLES.values())
            for column, parent in child.references.items()
            if parent == table.name
        ]
        cached_max_id = self._taken_ids.get(table.name, 0)
        higher_ids = reduce(DataFrame.union, id_dfs).filter(
            F.col(table.id) > cached_max_id
        )
        self._taken_ids[table.name] = (
            higher_ids.agg(F.max(table.id)).first()[0] or cached_max_id
        )
        return self._taken_ids[table.name]

    def _folder(self, table: Table) -> str:
        return self.path(table.namespace, table.name)

    def _changes(self, table: Table) -> list[Change]:
        folder = self._folder(table)
        committed = self._known_changes[folder] = changes.list_committed_changes(
            self.spark, folder, self._known_changes.get(folder, ())
        )
        return committed

    def _no_rows(self, table: Table) -> DataFrame:
        return _conform_to_schema(self.spark.range(0).select(), table).limit(0)

    def _has_start(self, table: Table) -> bool:
        return (
            self.base.has(table)
            if self.base
            else files.exists(self.spark, self.export_path(table))
        )

    def _read_start(
        self, table: Table, dates: DateRanges | None, after: int
    ) -> DataFrame:
        if self.base:
            return self.base.read(table, dates, after)
        if after >= 0:
            return self._no_rows(table)
        reader = self.spark.read.schema(table.ddl) if table.ddl else self.spark.read
        return _with_flag_columns(reader.parquet(self.export_path(table)), table)

    def _read_changes(
        self, table: Table, change_group: list[Change], dates: DateRanges | None = None
    ) -> DataFrame:
        """Read a group of additions or upserts. For upserts, keep the latest row per key."""
        reader = self.spark.read.option("basePath", self._folder(table))
        if table.ddl:
            ddl_parts = [
                table.ddl,
                *(f"{flag} boolean" for flag in table.flags),
                "write int",
                "change string",
            ]
            reader = reader.schema(
                ", ".join([*ddl_parts, "month date"] if table.dated_by else ddl_parts)
            )
        rows = reader.parquet(*(change.folder for change in change_group))
        if dates:
            rows = rows.filter(
                in_date_ranges(
                    "month",
                    [
                        (first.replace(day=1), last)
                        for first, last in as_date_ranges(dates)
                    ],
                )
            )
        rows = rows.drop("change", "month") if table.dated_by else rows.drop("change")
        if change_group[1:] and change_group[0].kind == UPSERT:
            rows = last_per_key(rows, _upsert_key(table), ["write"])
        return rows.drop("write")

    def _next_folder(self, table: Table, kind: str, batch: str) -> str:
        return changes.get_next_change_path(
            self.spark, self._folder(table), self.version(table), kind, batch
        )

    def _write(
        self, table: Table, rows: DataFrame, kind: str, batch: str
    ) -> WriteResult:
        if not re.fullmatch(r"[\w.-]*", batch, re.ASCII):
            raise ValueError(
                f"A batch name may hold only letters, digits, '_', '.' and '-': {batch!r}"
            )
        if table.ddl:
            require_columns(rows, table.required, f"Rows for {table.name}")
            rows = _conform_to_schema(rows, table)
        partitions = ["month"] if table.dated_by else []
        metrics = {
            "row_count": "count(*)",
            **(build_date_span_metrics(table.dated_by) if table.dated_by else {}),
        }

        with self.claim(table):
            folder = batch and next(
                (
                    change.folder
                    for change in self._changes(table)
                    if change.batch == batch
                ),
                "",
            )
            metric_values = None
            if not folder:
                folder = self._next_folder(table, kind, batch)
                metric_values = write_with_metrics(
                    rows, partial(_save, folder=folder, partitions=partitions), metrics
                )
            while compaction := changes.plan_compaction(self._changes(table)):
                compacted_df = _rebalance_by_month(
                    self._read_changes(table.traced, compaction[0]), table
                )
                _save(
                    compacted_df, self._next_folder(table, *compaction[1:]), partitions
                )
        written_df = (
            self.spark.read.schema(rows.schema).parquet(folder).drop(*partitions)
        )
        metric_values = (
            metric_values or written_df.agg(*metrics_to_columns(metrics)).first()
        )
        if "withdrawn" in written_df.columns:
            written_df = written_df.filter("NOT withdrawn").drop("withdrawn")
        return WriteResult(
            written_df,
            metric_values["row_count"],
            parse_date_span(metric_values) if table.dated_by else None,
        )


def _upsert_key(table: Table) -> list[str]:
    return list(table.upsert_key or [table.id])


def _save(rows: DataFrame, folder: str, partitions: Sequence[str]) -> None:
    """Write Parquet to a new directory, forcing a `_SUCCESS` marker even on clusters that disable it."""
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.partitionBy(partitions).parquet(folder)


def _rebalance_by_month(rows: DataFrame, table: Table) -> DataFrame:
    """Rebalance a date-partitioned table by month to avoid small files. Spark splits large months across tasks."""
    if not table.dated_by:
        return rows
    return rows.withColumn("month", F.trunc(table.dated_by, "month")).hint(
        "rebalance", "month"
    )


def _with_flag_columns(rows: DataFrame, table: Table) -> DataFrame:
    return (
        rows.withColumns(
            {flag: F.expr(predicate) for flag, predicate in table.flags.items()}
        )
        if table.flags
        else rows
    )


def _conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Cast to the table's schema, filling missing columns with null and keeping extra columns at the end."""
    input_columns = rows.columns
    cast_exprs = (
        f"CAST({column.name if column.name in input_columns else 'NULL'} AS {column.dataType.simpleString()}) {column.name}"
        for column in table.schema
    )
    return _with_flag_columns(
        rows.selectExpr(
            *cast_exprs, *(name for name in input_columns if name not in table.columns)
        ),
        table,
    )


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a directory of exports or from a store that jobs have written to."""
    return PriceStore(spark, data_dir).read(table)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]
