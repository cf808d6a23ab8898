"""Check that every query with a plain SQL equivalent returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from typing import ClassVar

import pytest

from gridtally import queries
from gridtally.plain_sql import get_plain_sql
from tests.comparing import assert_same_rows, run_sql
from tests.settings import session_settings

ALL_QUERIES = [getattr(queries, name) for name in queries.__all__]
QUERIES_WITH_SQL = [query for query in ALL_QUERIES if get_plain_sql(query)]


class QueryComparisonRunner:
    """Runs a test class's selected queries concurrently, since small inputs leave cores idle."""

    data = "odd_dir"
    settings: ClassVar[dict] = {}

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark):
        """Map each query to a future holding its result and that of its SQL equivalent, if any."""
        data_dir = request.getfixturevalue(cls.data)

        def run_query(query):
            sql = get_plain_sql(query)
            return query(spark, data_dir).toArrow(), sql and run_sql(sql, data_dir)

        tests = [item for item in request.session.items if item.cls is request.cls]
        selected_queries = [item.callspec.params["query"] for item in tests]
        with session_settings(spark, cls.settings), ThreadPoolExecutor(4) as pool:
            yield {query: pool.submit(run_query, query) for query in selected_queries}
            pool.shutdown(cancel_futures=True)


class TestRealisticTables(QueryComparisonRunner):
    data = "small_dir"

    @pytest.mark.parametrize("query", QUERIES_WITH_SQL)
    def test_matches_plain_sql(self, results, query):
        assert_same_rows(*results[query].result())


class TestOddRows(QueryComparisonRunner):
    @pytest.mark.parametrize("query", QUERIES_WITH_SQL)
    def test_matches_plain_sql(self, results, query):
        actual, expected = results[query].result()
        assert expected.num_rows > 0
        assert_same_rows(actual, expected)


class TestEmptyTables(QueryComparisonRunner):
    data = "empty_dir"

    @pytest.mark.parametrize("query", ALL_QUERIES)
    def test_handles_empty_input(self, results, query):
        actual, expected = results[query].result()
        if query in QUERIES_WITH_SQL:
            assert_same_rows(actual, expected)
        else:
            assert actual.num_rows == (
                1 if query is queries.approx_reporting_meters else 0
            )
