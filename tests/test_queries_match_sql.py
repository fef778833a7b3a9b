"""Test that every query with a reference SQL statement matches it on edge-case data."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tillhouse.queries.catalogue import all_queries
from tillhouse.queries.statements import has_sql, load_sql

QUERIES_WITH_SQL = [name for name in all_queries() if has_sql(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_data) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""

    def compare(name: str) -> None:
        assert_matches_sql(
            all_queries()[name](spark, awkward_data), load_sql(name), awkward_data
        )

    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        item.callspec.id: pool.submit(compare, item.callspec.id) for item in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, comparisons):
    comparisons[name].result()
