"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.llm.arrays import run_starts
from priceflow.llm.texts import as_bytes, split_batches_by_bytes, iter_byte_slices

UNDETERMINED = "und"

_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
# Each language has one count per hash bucket, followed by its document count.
_CELLS = _BUCKETS + 1
_BLOCK_CHARACTERS = 1 << 16
_MULTIPLIER = np.uint32(0x9E3779B1)
_LANGUAGES_PER_FLUSH = 32


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters. `log_likelihoods` has one row per language and one column per hash bucket."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    max_order: int


def _decode_texts(bodies: pa.Array) -> list[str]:
    return [f" {body.decode(errors='replace').lower()} " for body in bodies.to_pylist()]


def _ngrams(texts: list[str], max_order: int) -> Iterator[np.ndarray]:
    """Yield all n-grams as packed (text index, hash bucket) integers, one block of characters at a time."""
    joined = "".join(texts)
    ends = np.cumsum([len(text) for text in texts])
    for start in range(0, len(joined), _BLOCK_CHARACTERS):
        stop = min(start + _BLOCK_CHARACTERS, len(joined))
        characters = joined[start : stop + max_order].ljust(stop - start + max_order)
        code_points = np.frombuffer(characters.encode("utf-32-le"), np.uint32)
        chars_per_text = np.diff(ends.clip(start, stop), prepend=start)
        row_keys = (np.arange(len(texts), dtype=np.uint32) << _BUCKET_BITS).repeat(
            chars_per_text
        )
        remaining_chars = ends.repeat(chars_per_text) - np.arange(start, stop)
        hashes = np.ones(stop - start, np.uint32)
        ngrams = []
        for offset in range(max_order):
            hashes = (
                hashes ^ hashes >> 15 ^ code_points[offset : offset + stop - start]
            ) * _MULTIPLIER
            ngrams.append(
                (row_keys | hashes >> 32 - _BUCKET_BITS)[remaining_chars > offset]
            )
        yield np.concatenate(ngrams)


def _partial_counts(
    batches: Iterable[pa.RecordBatch], max_order: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's n-gram counts by language and bucket, flushing when too many languages are buffered."""
    buffered_counts: dict[int, np.ndarray] = defaultdict(
        lambda: np.zeros(_CELLS, np.int64)
    )

    def flush() -> Iterator[pa.RecordBatch]:
        while buffered_counts:
            language, counts = buffered_counts.popitem()
            cells = counts.nonzero()[0]
            yield pa.record_batch(
                {
                    "cell": pa.array(language * _CELLS + cells, pa.int32()),
                    "n": counts[cells],
                }
            )

    for batch in split_batches_by_bytes(batches, 16 * _BLOCK_CHARACTERS):
        languages = batch["language"].to_numpy()
        for language in np.unique(languages).tolist():
            for ngrams in _ngrams(
                _decode_texts(batch["body"].filter(languages == language)), max_order
            ):
                np.add.at(buffered_counts[language], ngrams & _BUCKETS - 1, 1)
            buffered_counts[language][-1] += np.count_nonzero(languages == language)
            if len(buffered_counts) > _LANGUAGES_PER_FLUSH:
                yield from flush()
    yield from flush()


def fit_languages(
    docs: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "lang",
    max_order: int = 4,
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on the lowercased n-grams (1 to `max_order` characters) of all labelled texts.

    The model needs 1 MB per language, so more than `max_languages` distinct labels raises ValueError. Rows without a
    label or text are ignored, and duplicate rows are counted each time. N-grams unseen in training have zero weight.
    """
    labelled = docs.select(
        F.col(label_column).cast("string").alias("label"),
        as_bytes(text_column).alias("body"),
    )
    labels = sorted(
        label
        for (label,) in labelled.select("label")
        .dropna()
        .distinct()
        .take(max_languages + 1)
    )
    if len(labels) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages.")

    label_index = (
        F.array_position(F.lit(labels).cast("array<string>"), F.col("label")) - 1
    ).alias("language")
    indexed = labelled.filter("label IS NOT NULL AND length(body) > 0").select(
        label_index, "body"
    )
    partial_counts = indexed.mapInArrow(
        lambda batches: _partial_counts(batches, max_order), "cell int, n bigint"
    )
    cell_counts = (
        partial_counts.groupBy("cell")
        .agg(F.sum("n").cast("float").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(labels), _CELLS), np.float32)
    counts.ravel()[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    trained_indices = np.flatnonzero(counts[:, -1])
    weights = counts[trained_indices, :-1]
    doc_counts = counts[trained_indices, -1].astype(np.float64)
    seen_buckets = weights.any(axis=0)
    for row in weights:
        smoothed = row[seen_buckets].astype(np.float64) + smoothing
        row[seen_buckets] = np.log(smoothed / smoothed.sum())
    languages = tuple(labels[label_index] for label_index in trained_indices)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), weights, max_order
    )


def _predict(model: LanguageModel, texts: list[str]) -> list[tuple[str, float]]:
    """Predict (language, posterior) per text by multiplying the sparse n-gram count matrix by the log-likelihoods."""
    if not model.languages:
        return [(UNDETERMINED, 0.0)] * len(texts)
    scores = np.tile(model.log_priors[:, None], len(texts))
    for ngrams in _ngrams(texts, model.max_order):
        ngrams.sort()
        starts = run_starts(ngrams)
        cells = ngrams[starts].astype(np.intp)
        counts = np.diff(starts, append=len(ngrams)).astype(np.float64)
        rows = cells >> _BUCKET_BITS
        buckets = cells & _BUCKETS - 1
        row_starts = run_starts(rows)
        for language, weights in enumerate(model.log_likelihoods):
            scores[language, rows[row_starts]] += np.add.reduceat(
                weights.take(buckets) * counts, row_starts
            )
    posteriors = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
    return [
        (
            (model.languages[best_index], posterior)
            if any(map(str.isalpha, text))
            else (UNDETERMINED, 0.0)
        )
        for text, best_index, posterior in zip(
            texts, scores.argmax(axis=0).tolist(), posteriors.tolist()
        )
    ]


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the most likely language of each full text, and `score`, its posterior probability.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages. Ties
    resolve to the first language in code point order. All rows (including duplicates) and columns are preserved, but
    existing `lang_pred` and `score` columns are overwritten. The model is broadcast, and no shuffle is needed.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(bodies: pa.Array) -> pa.Array:
        local_model = LanguageModel(**model_broadcast.value)
        slices = iter_byte_slices(bodies, 4 * _BLOCK_CHARACTERS)
        predictions = [
            result
            for rows in slices
            for result in _predict(local_model, _decode_texts(bodies[rows]))
        ]
        return pa.array(
            predictions, pa.struct({"language": pa.string(), "score": pa.float64()})
        )

    prediction = F.arrow_udf(predict, "language string, score double")(
        as_bytes(text_column)
    )
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )
