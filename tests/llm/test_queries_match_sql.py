"""Compare corpus queries with their reference SQL, where an SQL equivalent exists."""

import pytest

from motorlake.llm import queries, queries_sql
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, tables, query):
    assert_same_rows(query(spark, tables), run_sql(tables, SQL_BY_QUERY[query]))
