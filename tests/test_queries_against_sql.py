"""Test that each predefined query with reference SQL returns the same rows as that SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from hearthline.plans.catalog import named_queries
from tests.support import assert_matches_sql, read_query_sql


@pytest.fixture(scope="module")
def comparisons(spark, data_dir, request):
    """Yield a SQL comparison future per selected query. They run concurrently because each leaves most cores idle."""

    def compare_with_sql(query):
        result_df = query(spark, data_dir)
        assert_matches_sql(result_df, data_dir, read_query_sql(query))
        return result_df

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(compare_with_sql, query)
            for query in dict.fromkeys(selected_queries)
        }


@pytest.mark.parametrize(
    "query", [query for query in named_queries().values() if read_query_sql(query)]
)
def test_query_matches_sql_without_cross_joins_or_python_udfs(
    comparisons, query, capsys
):
    comparisons[query].result().explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", capsys.readouterr().out
    )
