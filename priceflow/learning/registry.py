"""Model registry that persists fitted models and their scores in the store."""

import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.functions.dates import utc_now
from priceflow.sources.store import PriceStore
from priceflow.tables import Table

log = logging.getLogger(__name__)

MODEL_RUNS = Table(
    "model_runs",
    "models",
    """model_name string, version string, fitted_at timestamp_ntz, metric string, test_rows bigint,
    model_score double, baseline_score double""",
)


def save_model(
    store: PriceStore, name: str, model: PipelineModel, metric: str, scores: DataFrame
) -> None:
    """Save a new version of a model with its `scores`: one row of test_rows, model_score and baseline_score.

    The version is registered only after the save completes, so `load_model` never reads a partially written model.
    """
    version = uuid.uuid4().hex
    model.save(store.path("models", name, version))
    metadata = {
        "model_name": F.lit(name),
        "version": F.lit(version),
        "fitted_at": utc_now(),
        "metric": F.lit(metric),
    }
    run = store.append(MODEL_RUNS, scores.withColumns(metadata)).rows.first()
    log.info(
        "%s: %s %s, baseline %s, on %d rows",
        name,
        metric,
        run.model_score,
        run.baseline_score,
        run.test_rows,
    )


def load_model(store: PriceStore, name: str) -> PipelineModel:
    """Load the most recently fitted version of a model."""
    runs = store.read_or_empty(MODEL_RUNS).filter(F.col("model_name") == name)
    version = runs.agg(F.max_by("version", "fitted_at")).first()[0]
    if version is None:
        raise LookupError(f"No model named {name!r} has been fitted")
    return PipelineModel.load(store.path("models", name, version))
