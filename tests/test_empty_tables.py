"""Tests that every query runs on empty tables."""

import pytest

from quotemill import schemas
from quotemill.queries import QUERIES
from quotemill.storage.spec import TableSpec
from tests.support.ahead import precompute_test_results
from tests.support.build import write

EMPTY_INPUT_ROW_COUNTS = {
    "warehouse_setup": 13,
    "integrity_checks": 22,
    "integrity_verdicts": 6,
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for spec in vars(schemas).values():
        if isinstance(spec, TableSpec) and not spec.name.startswith("mv_"):
            write(data_dir, spec, [])
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    def run_query(name):
        return QUERIES[name](spark.newSession(), empty_dir).toArrow()

    yield from precompute_test_results(request, run_query)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(empty_results, name):
    assert empty_results[name,].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
