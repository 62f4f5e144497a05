"""Parity tests comparing each query with its reference SQL statement, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from wardline import crosscheck
from wardline.queries import discover_queries

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if crosscheck.has_statement(name)
}

# Skip the schema check on the empty warehouse: its reference SQL only lists columns that have rows.
CASES = [
    (name, folder)
    for folder in ("odd_folder", "sample_folder", "empty_folder")
    for name in QUERIES_WITH_SQL
    if (name, folder) != ("warehouse_schema_check", "empty_folder")
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each mostly waits on small Spark jobs."""

    def compare(name, folder):
        return assert_matches_sql(
            QUERIES_WITH_SQL[name](spark, folder), crosscheck.statement(name), folder
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, folder): pool.submit(compare, name, request.getfixturevalue(folder))
        for name, folder in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_query_matches_reference_sql(comparisons, name, folder):
    row_count = comparisons[name, folder].result()
    assert row_count > 0 or folder == "empty_folder"
