import math
from collections import Counter
from statistics import mean

import pytest

from priceflow.llm.language import fit_languages, identify_languages
from priceflow.llm.queries import document_languages
from tests.llm.corpus import (
    documents,
    generate_text,
    read_rows,
    with_clashing_columns,
    write_tables,
)
from tests.support import collect_sorted_rows, get_sample_dir

SYLLABLES = {"xx": "ka lo mi ne su", "yy": "ör ße üb ch tz"}
LABELLED_SCHEMA = "text string, lang string"


def extract_ngrams(text: str) -> list[str]:
    padded = f" {text.lower()} "
    return [
        padded[start : start + n]
        for n in (1, 2, 3, 4)
        for start in range(len(padded) - n + 1)
    ]


def test_scores_match_unhashed_naive_bayes(spark):
    training = [("abab", "xx"), ("Bac", "xx"), ("cab", "yy")]
    counts = {
        lang: Counter(
            g for text, label in training if label == lang for g in extract_ngrams(text)
        )
        for lang in ("xx", "yy")
    }
    vocab = counts["xx"] | counts["yy"]
    joint_probs = {
        lang: prior
        * math.prod(
            (freqs[g] + 0.1) / (freqs.total() + 0.1 * len(vocab))
            for g in extract_ngrams("cbz")
            if g in vocab
        )
        for (lang, freqs), prior in zip(counts.items(), (2 / 3, 1 / 3))
    }
    model = fit_languages(spark.createDataFrame(training, LABELLED_SCHEMA))
    ((language, score),) = collect_sorted_rows(
        identify_languages(documents(spark, [(1, "cbz")]), model), "lang_pred", "score"
    )
    assert language == max(joint_probs, key=joint_probs.get)
    assert score == pytest.approx(
        joint_probs[language] / sum(joint_probs.values()), rel=1e-5
    )


def test_handles_edge_case_rows_and_scores_full_text(spark):
    training = [
        (generate_text(1, 300, syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    training += [(None, "zz"), ("a", None)]
    model = fit_languages(
        with_clashing_columns(spark.createDataFrame(training, LABELLED_SCHEMA))
    )
    mixed_text = f"{generate_text(2, 30_000, SYLLABLES['xx'])} {generate_text(3, 200_000, SYLLABLES['yy'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (4, "KALO"),
        (4, "KALO"),
        (5, mixed_text),
        (None, "ßeüb"),
    ]
    predictions_df = identify_languages(
        with_clashing_columns(documents(spark, rows)), model
    )
    assert collect_sorted_rows(
        predictions_df, "doc_id", "lang_pred", "round(score)"
    ) == [
        *[
            (1, "und", 0),
            (2, "und", 0),
            (3, "und", 0),
            (4, "xx", 1),
            (4, "xx", 1),
            (5, "yy", 1),
            (None, "yy", 1),
        ]
    ]


def test_ties_empty_models_and_too_many_languages(spark):
    tied_training_df = spark.createDataFrame(
        [("same", "yy"), ("same", "xx")], LABELLED_SCHEMA
    )
    docs = documents(spark, [(1, "same")])
    assert collect_sorted_rows(
        identify_languages(docs, fit_languages(tied_training_df)), "lang_pred", "score"
    ) == [("xx", 0.5)]
    assert collect_sorted_rows(
        identify_languages(docs, fit_languages(tied_training_df.limit(0))),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    with pytest.raises(ValueError, match="more than 1"):
        fit_languages(tied_training_df, max_languages=1)


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    data_dir = get_sample_dir("sf0.01")
    docs = {row["doc_id"]: row for row in read_rows(data_dir, "documents")}
    predictions = collect_sorted_rows(document_languages(spark, data_dir))
    assert len(predictions) == len(docs)
    assert (
        mean(
            language == docs[doc_id]["lang"]
            for doc_id, held_out, language, _ in predictions
            if held_out
        )
        > 0.97
    )
    masked_rows = [
        (doc_id, docs[doc_id]["text"], "?" if held_out else docs[doc_id]["lang"])
        for doc_id, held_out, *_ in predictions
    ]
    masked_predictions = collect_sorted_rows(
        document_languages(spark, write_tables(tmp_path, documents=masked_rows))
    )
    assert [row[:3] for row in masked_predictions] == [row[:3] for row in predictions]
