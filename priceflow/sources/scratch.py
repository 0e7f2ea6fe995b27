"""Materialize intermediate tables in the cluster's shared checkpoint directory."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from priceflow.sources import files
from priceflow.sources.measures import Metrics, write_with_metrics

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one, deleted when Python exits."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="priceflow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path, registering it for cleanup if a `scratch_scope` is active."""
    path = f"{get_scratch_dir(spark)}/priceflow-{purpose}-{uuid.uuid4().hex}"
    scoped_paths = _scoped_scratch_paths.get()
    if scoped_paths is not None:
        scoped_paths.append(path)
    return path


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write the rows to scratch storage and read them back, so they are computed only once.

    The result survives executor loss and has no lineage. Spark also has accurate size statistics for it,
    so later joins broadcast it only if it is actually small.
    """
    path = new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, metrics: Metrics, keep: str = "true"
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows matching the `keep` predicate and collect metrics over all input rows in the same pass."""
    path = new_scratch_path(rows.sparkSession, "stage")
    metric_values = write_with_metrics(
        rows, lambda df: df.filter(keep).write.parquet(path), metrics
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path), metric_values


@contextmanager
def temporary(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large DataFrame for the duration of the block and delete its files on exit."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        files.remove(spark, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch directories created inside the block and delete them on exit."""
    scoped_paths: list[str] = []
    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scoped_paths:
            files.remove(spark, path)
