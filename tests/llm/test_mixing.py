from collections import Counter

import pytest

from priceflow.llm.mixing import (
    plan_mix,
    repeat_documents,
    source_sizes,
    with_cyclic_weights,
    word_count,
)
from priceflow.llm.queries import source_mix
from tests.llm.corpus import with_clashing_columns, write_tables
from tests.support import collect_sorted_rows, get_sample_dir

PLAN_SCHEMA = "source string, rate double"


def test_assigns_source_weights_in_code_point_order(spark):
    rows = [
        ("b", "x\ty\xa0z"),
        (None, "x " * 500_000),
        ("B", None),
        ("é", " "),
        ("a10", "x"),
        ("a2", ""),
        ("b", "x"),
    ]
    sizes = source_sizes(
        with_clashing_columns(spark.createDataFrame(rows, ["source", "text"])),
        word_count("text"),
    )
    assert collect_sorted_rows(with_cyclic_weights(sizes, (5, 2, 1))) == [
        *[
            ("B", 0, 5),
            ("a10", 1, 2),
            ("a2", 0, 1),
            ("b", 3, 5),
            ("é", 0, 2),
            (None, 500_000, 1),
        ]
    ]


@pytest.mark.parametrize(
    ("share", "targets"),
    [
        (0.08, [50, 20, 10, 0, 0]),
        (1.5, [200, 600, 700, 0, 0]),
        (5, [200, 600, 1000, 0, 0]),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(spark, share, targets):
    rows = [("a", 100, 5), ("b", 300, 2), ("c", 500, 1), ("d", 0, 5), ("e", 100, None)]
    plan = plan_mix(
        spark.createDataFrame(rows, ["source", "source_size", "weight"]),
        share,
        max_rate=2,
    )
    assert [
        target for _, target in collect_sorted_rows(plan, "source", "target")
    ] == pytest.approx(targets)


def test_fractional_rate_samples_extra_copy_deterministically(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'a' AS source")
    plan = spark.createDataFrame([("a", 2.3)], PLAN_SCHEMA)
    sampled_rows = collect_sorted_rows(
        repeat_documents(docs, plan, copy_column="copy"), "doc_id", "copy"
    )
    assert Counter(copy for _, copy in sampled_rows) == {
        0: 20_000,
        1: 20_000,
        2: pytest.approx(6000, rel=0.05),
    }
    assert (
        collect_sorted_rows(
            repeat_documents(docs.repartition(3), plan, copy_column="copy"),
            "doc_id",
            "copy",
        )
        == sampled_rows
    )


def test_repeat_documents_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [(1, None), (2, "a"), (2, "a"), (None, "a"), (3, "never"), (4, "unplanned")]
    docs = with_clashing_columns(spark.createDataFrame(rows, ["doc_id", "source"]))
    sampled_df = repeat_documents(
        docs,
        spark.createDataFrame([(None, 2.0), ("a", 1.0), ("never", 0.0)], PLAN_SCHEMA),
    )
    assert sampled_df.columns == docs.columns
    assert collect_sorted_rows(sampled_df, "doc_id", "rate") == [
        (doc_id, "my rate") for doc_id in (1, 1, 2, 2, None)
    ]


def test_source_mix_matches_hand_computed_result(spark, tmp_path):
    docs = [
        (1, "x y", None, "a"),
        (2, None, None, "a"),
        (3, "x", None, None),
        (4, "y", None, None),
    ]
    assert collect_sorted_rows(
        source_mix(spark, write_tables(tmp_path, documents=docs))
    ) == [
        *[
            (1, 2, 2, 4, 4, "a"),
            (2, 0, 2, 4, 0, "a"),
            (3, 1, 2, 2, 1, None),
            (4, 1, 2, 2, 1, None),
        ]
    ]


def test_sample_corpus_mix_matches_targets_within_tolerance(spark):
    mixed = source_mix(spark, get_sample_dir("sf0.1")).toPandas()
    sources = mixed.groupby("source").agg({"target": "first", "taken": "sum"})
    assert sources.target.sum() == pytest.approx(1.5 * mixed["size"].sum())
    assert list(sources.taken) == pytest.approx(list(sources.target), rel=0.15)
    assert (mixed.taken <= 2 * mixed["size"]).all()
