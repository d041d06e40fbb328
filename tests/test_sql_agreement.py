"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from cadencia.registry import discover_queries, get_reference_sql
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}

parametrize_queries = pytest.mark.parametrize(
    "query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL
)


@parametrize_queries
def test_matches_reference_sql_on_sample_data(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), get_reference_sql(query), sample_dir)


@parametrize_queries
@pytest.mark.usefixtures("cluster_like")
def test_matches_reference_sql_on_edge_cases(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), get_reference_sql(query), awkward_dir)
