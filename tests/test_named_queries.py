"""Compare each named query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfwright.plans.directory import discover_queries
from shelfwright.plans.specification import list_spec_names
from tests.support import to_multiset, run_reference_sql, write_tables

QUERIES = discover_queries()
QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if name in list_spec_names()]


@pytest.fixture(scope="module")
def data_dirs(sample_dirs, awkward_dir, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {"sample": sample_dirs["small"], "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Run the selected test cases concurrently, since query planning dominates runtime on tiny tables."""

    def run_query(name, data):
        return QUERIES[name](spark, data_dirs[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(results, data_dirs, name, data):
    actual = results[name, data].result()
    expected = run_reference_sql(name, data_dirs[data])
    assert actual.column_names == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_REFERENCE_SQL]
)
@pytest.mark.parametrize("data", ["empty"])
def test_queries_without_reference_sql_accept_empty_tables(results, name, data):
    assert results[name, data].result().num_rows == (
        18 if name == "profile_catalog" else 0
    )
