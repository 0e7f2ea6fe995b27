import pytest
from hypothesis import given
from hypothesis import strategies as st

from priceflow.llm.queries import URL_RULES, url_verdicts
from priceflow.llm.statements import URL_VERDICTS
from priceflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    build_trie,
    classify_urls,
    find_longest_match,
)
from tests.llm.corpus import run_sql, with_clashing_columns, write_tables
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_dir

HOSTS = st.text("ab.", max_size=4)
PATHS = st.just("") | st.text("xy/", max_size=4).map("/".__add__)
RULE_BY_URL = {
    "https://WWW.Example.com/en/a": "www.example.com/en/",
    "https://m.example.com/en/?x": "example.com/en/",
    "https://badexample.com/en/": "com/",
    "https://example.com/en": "com/",
    "https://example.com/EN/": "com/",
    "https://example.com": None,
    "https://example.com?/en/": None,
    "https://example.com:80/en/": None,
    "x://a.net/fr/#://b.com/": "net/fr/",
    "see http://É.net/es/\n" + "a/" * 100_000: "net/es/",
    "example.com/en/": None,
    "": None,
    None: None,
}


@given(
    st.lists(
        st.builds(Rule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS), max_size=30
    ),
    HOSTS,
    PATHS,
)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    matches = [
        (
            len(rule.host + rule.path),
            rule.verdict == BLOCK,
            len(rule.host),
            rule.host + rule.path,
            rule.verdict,
        )
        for rule in rules
        if (not rule.host or f".{host}".endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    assert find_longest_match(build_trie(rules), host, path) == (
        max(matches)[-2:] if matches else None
    )


def test_handles_edge_case_urls_and_rows(spark, tmp_path):
    rows = list(enumerate(RULE_BY_URL))
    pages = with_clashing_columns(
        spark.createDataFrame(
            [*rows, rows[-1], (None, None)], "page_id bigint, url string"
        )
    )
    classified = collect_sorted_rows(
        classify_urls(pages, URL_RULES, default=BLOCK), "page_id", "rule", "verdict"
    )
    assert [rule for _, rule, _ in classified] == [*RULE_BY_URL.values(), None, None]
    assert {rule for _, rule, verdict in classified if verdict == ALLOW} == {
        "com/",
        "www.example.com/en/",
    }
    data_dir = write_tables(tmp_path, pages=rows)
    assert_same_rows(
        url_verdicts(spark, data_dir).toArrow(), run_sql(URL_VERDICTS, data_dir)
    )


def test_rejects_rules_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="too large"):
        classify_urls(
            spark.createDataFrame([], "url string"), URL_RULES, max_rule_bytes=10
        )


def test_sample_page_verdicts_match_reference_sql(spark):
    data_dir = get_sample_dir("sf0.01")
    assert_same_rows(
        url_verdicts(spark, data_dir).toArrow(), run_sql(URL_VERDICTS, data_dir)
    )
