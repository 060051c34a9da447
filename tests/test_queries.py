"""Parity tests between queries and their reference SQL statements."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from heliotrip.queries import statements
from heliotrip.queries.catalogue import discover_queries

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name in statements.names()
}


@pytest.fixture(scope="module")
def results(spark, sample, request) -> Iterator[dict[str, Future]]:
    """Run the selected queries in a thread pool, since a single query leaves most cores idle on tables this small."""

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, sample).toArrow()

    selected_tests = [
        item
        for item in request.session.items
        if item.originalname == "test_query_matches_its_sql"
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


def test_every_sql_statement_has_matching_query():
    assert set(QUERIES) == statements.names()
