"""Test that every query with reference SQL returns exactly the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sellthrough import catalog
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in catalog.discover_queries().items()
    if catalog.get_reference_sql(query)
}


@pytest.fixture(scope="module")
def results(request, spark, awkward, empty, medium):
    """Yield futures for the selected cases, run concurrently because planning dominates runtime on small tables."""
    data_dirs = {"awkward": awkward, "empty": empty, "medium": medium}

    def run_query(name: str, tables: str):
        return QUERIES_WITH_SQL[name](spark, data_dirs[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward", "empty", "medium"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, request, name, tables):
    sql = catalog.get_reference_sql(QUERIES_WITH_SQL[name])
    assert_matches_sql(
        results[name, tables].result(), sql, request.getfixturevalue(tables)
    )
