"""Tests that every query with a SQL equivalent matches DuckDB on realistic, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketlens.plans.catalog import all_queries
from marketlens.plans.statements import load_query_sql
from tests.comparing import assert_matches_statement

QUERIES_WITH_STATEMENTS = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if load_query_sql(query)
]


@pytest.fixture(scope="module", params=["medium_shop", "odd_shop", "empty_shop"])
def comparisons(request, spark):
    """Run the selected comparisons on one dataset concurrently, since each alone leaves most cores idle.

    Partition coalescing is disabled for the edge-case dataset so its rows span several tasks, as large data would.
    """
    shop = request.getfixturevalue(request.param)
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", request.param != "odd_shop"
    )
    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    selected_queries = [
        case["query"] for case in cases if case["comparisons"] == request.param
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            query: pool.submit(assert_matches_statement, session, query, shop)
            for query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES_WITH_STATEMENTS)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
