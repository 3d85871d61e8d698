"""Compare each query with its reference SQL, if any, on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_sql
from tillmark.queries.registry import discover_queries

QUERIES = {name: query for name, query in discover_queries().items() if query.sql}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since query planning dominates on tables this small."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name].run(spark, data_dir).toArrow()

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [item.callspec.params for item in selected]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["data"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(request, results, name, data):
    expected = run_sql(QUERIES[name].sql, request.getfixturevalue(data))
    assert_same_rows(results[name, data].result(), expected)
