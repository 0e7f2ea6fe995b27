"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

Lexicon learning and feature extraction run in Spark on a labelled sample. Both the lexicon and the trees are
cross-fitted: the trees are trained on out-of-fold features, and the calibration is fitted on out-of-fold margins.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.llm.boosting import BoostedTrees, fit_isotonic, fit_trees
from priceflow.llm.lexicon import learn_lexicons
from priceflow.llm.toxicity_features import FEATURES, extract_text_features
from priceflow.sources.scratch import temporary

THRESHOLD = 0.7
_FOLDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    terms: list[str]
    trees: BoostedTrees
    calibration: tuple[np.ndarray, np.ndarray]


def _sanitize_text(text: Column | str) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample the labelled documents with the lowest id hashes. The labels are capped, so they are safe to broadcast."""
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = (
        valid_labels.join(docs, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.join(F.broadcast(sampled_labels), "doc_id").withColumn(
        "fold", F.pmod(F.hash("doc_id"), F.lit(_FOLDS))
    )


def _compute_out_of_fold_features(
    sample: DataFrame, lexicons: list[list[str]]
) -> pa.Table:
    """Return one row per id, sorted by id, with its `fold`, `label` and `features` from the out-of-fold lexicon."""

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold in range(_FOLDS):
                fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
                features = pa.array(
                    list(extract_text_features(fold_batch["text"], lexicons[fold])),
                    pa.list_(pa.float64()),
                )
                yield fold_batch.drop_columns("text").append_column(
                    "features", features
                )

    schema = "doc_id bigint, fold int, label int, features array<double>"
    featurized = sample.select("doc_id", "fold", "label", "text").mapInArrow(
        featurize_batches, schema
    )
    deduplicated = featurized.groupBy("doc_id", "fold", "label").agg(
        F.max("features").alias("features")
    )
    return deduplicated.toArrow().sort_by("doc_id")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_rows: int = 40_000,
) -> ToxicityModel:
    """Fit a model on at most `max_rows` labelled documents, sampled by id hash.

    Rows with a null id, a null label or a label other than 0 or 1 are ignored. Duplicate ids count once, with their
    highest label. If there are no labels, the model scores every text 0.
    """
    doc_id = F.col(id_column).cast("bigint").alias("doc_id")
    texts = docs.select(doc_id, _sanitize_text(text_column).alias("text"))
    doc_labels = labels.select(
        doc_id, F.col(label_column).try_cast("int").alias("label")
    )
    with temporary(_sample_labelled_docs(texts, doc_labels, max_rows)) as sample:
        lexicons = learn_lexicons(sample, _FOLDS)
        table = _compute_out_of_fold_features(sample, lexicons)
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    targets = table["label"].to_numpy()
    folds = table["fold"].to_numpy()
    margins = np.zeros(len(features))
    for fold in range(_FOLDS):
        held_out = folds == fold
        margins[held_out] = fit_trees(features[~held_out], targets[~held_out]).margins(
            features[held_out]
        )
    return ToxicityModel(
        lexicons[-1], fit_trees(features, targets), fit_isotonic(margins, targets)
    )


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the calibrated toxicity probability, based only on the full text. Null is scored as an empty string."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.interp(
                model.trees.margins(extract_text_features(texts, model.terms)),
                *model.calibration,
            )
        )

    return F.arrow_udf(score, "double")(_sanitize_text(text))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add `score` and `predicted` (1 at or above the threshold, otherwise 0) columns without a shuffle.

    All rows, including duplicates, and all columns are preserved. Existing `score` and `predicted` are overwritten.
    """
    scored = docs.withColumn("score", toxicity_score(text_column, model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.filter(toxicity_score(text_column, model) < threshold)
