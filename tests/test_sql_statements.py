"""Tests that each query with reference SQL matches it on sample data, edge case rows and empty tables."""

import pytest

from priceflow import sqlspec
from priceflow.catalog import discover_queries
from tests import odd_market
from tests.support import (
    assert_same_rows,
    get_sample_dir,
    run_reference_sql,
    write_data_dir,
)

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sqlspec.names()]


@pytest.fixture(scope="module")
def results(request, spark, pool, tmp_path_factory):
    """Return a future of the Spark and reference SQL results for each selected test, keyed by query and dataset."""
    data_dirs = {
        "sample": get_sample_dir("sf0.01"),
        "odd": write_data_dir(tmp_path_factory.mktemp("odd"), odd_market.TABLES),
        "empty": write_data_dir(tmp_path_factory.mktemp("empty"), {}),
    }

    def run_query_and_reference(name, data):
        return QUERIES[name](spark, data_dirs[data]).toArrow(), run_reference_sql(
            name, data_dirs[data]
        )

    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    return {
        (case["name"], case["data"]): pool.submit(run_query_and_reference, **case)
        for case in cases
    }


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, name, data):
    assert_same_rows(*results[name, data].result())
