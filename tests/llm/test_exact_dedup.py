from collections import defaultdict

import pytest

from priceflow.llm.exact_dedup import (
    Polynomial,
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from priceflow.llm.queries import exact_duplicate_groups
from priceflow.llm.statements import EXACT_DUPLICATE_GROUPS
from priceflow.llm.texts import to_keyed_texts
from tests.llm.corpus import documents, generate_text, run_sql, with_clashing_columns
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_dir

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 16])
def test_chunked_fingerprint_matches_full_text_fingerprint(spark, chunk_bytes):
    rows = [(1, ""), (2, "ü" * 7), (3, generate_text(1, 50))]
    polynomial = Polynomial()

    def compute_expected_fingerprint(text: str) -> int:
        return (
            sum(byte * polynomial.base**i for i, byte in enumerate(text.encode()))
            % polynomial.modulus
        )

    result_df = compute_fingerprints(
        to_keyed_texts(documents(spark, rows)), False, chunk_bytes, polynomial
    )
    assert collect_sorted_rows(result_df, "doc_id", "fingerprint") == [
        (doc_id, compute_expected_fingerprint(text)) for doc_id, text in rows
    ]


def test_resolves_fingerprint_collisions_including_large_groups(spark):
    rows = [
        (doc_id, f"same start {doc_id % 5 if doc_id < 20 else 0}")
        for doc_id in range(300)
    ]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text].append(doc_id)
    result_df = find_exact_duplicates(
        documents(spark, rows), chunk_bytes=4, polynomial=Polynomial(base=1, modulus=2)
    )
    expected = [
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in groups.values()
        for doc_id in ids
    ]
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == sorted(expected)


def test_deduplicates_edge_case_rows(spark):
    long_text = generate_text(1, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "AbÄ"),
        (4, "aBÄ"),
        (5, "abä"),
        (None, "abä"),
        (6, "\0"),
        (7, "x"),
        (7, "x"),
    ]
    rows += [
        (7, "y"),
        (8, long_text),
        (8, long_text),
        (9, long_text.upper()),
        (10, long_text[:-1] + "!"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    assert collect_sorted_rows(find_exact_duplicates(docs_df), *RESULT_COLUMNS) == [
        *[
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 4, 2, False),
            (4, 4, 2, True),
            (5, 5, 1, True),
            (6, 6, 1, True),
        ],
        *[
            (7, 7, 1, True),
            (7, 7, 1, True),
            (8, 9, 2, False),
            (9, 9, 2, True),
            (10, 10, 1, True),
        ],
    ]
    deduplicated_df = drop_exact_duplicates(docs_df, fold_case=False)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "my kept") for doc_id in (2, 3, 4, 5, 6, 7, 7, 8, 9, 10, None)
    ]


def test_matches_reference_sql_on_sample_corpus(spark):
    data_dir = get_sample_dir("sf0.01")
    assert_same_rows(
        exact_duplicate_groups(spark, data_dir).toArrow(),
        run_sql(EXACT_DUPLICATE_GROUPS, data_dir),
    )
