"""Tests for toxicity scoring. All insults and abusive sentences are synthetic test data."""

from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from priceflow.llm.boosting import fit_isotonic, fit_trees
from priceflow.llm.queries import toxicity_scores
from priceflow.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from priceflow.llm.toxicity_features import FEATURES, extract_text_features
from tests.llm.corpus import (
    documents,
    generate_text,
    read_rows,
    with_clashing_columns,
    write_tables,
)
from tests.support import collect_sorted_rows, get_sample_dir

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_extracts_expected_text_features():
    texts = pa.array(
        ["YOU are an 1d10t! zorgling, I hate i.d.i.o.t.s", "you", None, ""]
    )
    toxic_features, pronoun_features, *empty_features = extract_text_features(
        texts, ["zorg", "ar "]
    )
    assert dict(zip(FEATURES, toxic_features * 8)) == {
        "lexicon_hits": 3 * 8,
        "lexicon_density": 3,
        "learned_density": 1,
        "insult_density": 2,
        "profanity_density": 0,
        "threat_density": 1,
        "second_person_rate": 1,
        "second_person_proximity": 8 / 3,
        "capitals_rate": 1,
        "punctuation_rate": 2,
        "emphasis_rate": 1,
        "obfuscation_rate": 2,
        "obfuscated_hit_rate": 2,
    }
    assert [name for name, value in zip(FEATURES, pronoun_features) if value] == [
        "second_person_rate"
    ]
    assert not np.any(empty_features)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4000, 3))
    labels = ((features[:, 0] > 0.3) & (features[:, 1] < 0.6)).astype(int)
    assert (
        np.mean(
            (fit_trees(features[:3000], labels[:3000]).margins(features[3000:]) > 0)
            == labels[3000:]
        )
        > 0.97
    )


def test_isotonic_calibration_pools_adjacent_violators():
    knots = fit_isotonic(np.array([1.0, 2, 3, 3, 4]), np.array([0, 1, 0, 0, 1]))
    assert np.interp([0, 1, 2, 3, 4, 5], *knots) == pytest.approx(
        [0, 0, 1 / 3, 1 / 3, 1, 1]
    )


def test_learns_out_of_lexicon_insults_and_scores_edge_case_rows(spark):
    rows = [
        (
            n,
            generate_text(n, 40)
            + (
                f" zorg{generate_text(n, 1)} {generate_text(n + 1, 2)}"
                if n % 5 == 0
                else ""
            ),
        )
        for n in range(300)
    ]
    # Benign words in a heavily duplicated toxic document must not be learned as toxic terms.
    rows += [(n, "gentle zorgan breeze") for n in range(300, 450, 5)]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
        (999, 1),
        (1000, 0),
    ]
    training_df = documents(spark, [*rows, rows[0], (None, "zorg"), (1000, None)])
    model = fit_toxicity(
        *map(
            with_clashing_columns,
            (training_df, spark.createDataFrame(labels, LABEL_SCHEMA)),
        )
    )
    toxic_suffix_text = f"{generate_text(1, 200_000)} {'zorgus ' * 6000}"
    rows = [
        (1, None),
        (2, ""),
        (3, "gentle breeze"),
        *[(4, "ka lo Zorgum!")] * 2,
        (5, toxic_suffix_text),
        (None, "ka"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    scored = collect_sorted_rows(
        score_toxicity(docs, model), "doc_id", "predicted", "score BETWEEN 0 AND 1"
    )
    assert scored == [(doc_id, int(doc_id in (4, 5)), True) for doc_id, _ in rows]
    assert collect_sorted_rows(drop_toxic(docs, model), "doc_id", "score") == [
        (doc_id, "my score") for doc_id in (1, 2, 3, None)
    ]


def test_predicts_non_toxic_without_training_labels(spark):
    docs = documents(spark, [(1, "you idiot")])
    model = fit_toxicity(docs, spark.createDataFrame([], LABEL_SCHEMA))
    assert collect_sorted_rows(score_toxicity(docs, model), "score", "predicted") == [
        (0, 0)
    ]


def test_held_out_precision_and_recall_exceed_thresholds(spark):
    data_dir = get_sample_dir("sf0.1")
    predictions = dict(
        collect_sorted_rows(
            toxicity_scores(spark, data_dir).filter("held_out"), "doc_id", "predicted"
        )
    )
    labels = [
        row for row in read_rows(data_dir, "labels") if row["doc_id"] in predictions
    ]
    assert mean(row["toxic"] for row in labels if predictions[row["doc_id"]]) > 0.95
    assert (
        mean(
            predictions[row["doc_id"]]
            for row in labels
            if row["toxic"] and row["quality"]
        )
        > 0.98
    )
    # Overall recall is lower: 5% of documents labelled toxic were scrambled and no longer contain offensive words.
    assert mean(predictions[row["doc_id"]] for row in labels if row["toxic"]) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    data_dir = get_sample_dir("sf0.001")
    scored = collect_sorted_rows(toxicity_scores(spark, data_dir))
    held_out_ids = {doc_id for doc_id, held_out, *_ in scored if held_out}
    flipped_labels = [
        (row["doc_id"], row["toxic"] ^ (row["doc_id"] in held_out_ids))
        for row in read_rows(data_dir, "labels")
    ]
    docs = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    assert (
        collect_sorted_rows(
            toxicity_scores(
                spark, write_tables(tmp_path, documents=docs, labels=flipped_labels)
            )
        )
        == scored
    )
