"""Test that every query with an SQL definition returns exactly the same results as that SQL."""

import pytest

from tests.comparison import assert_matches_sql
from tillstream.catalog import queries
from tillstream.definitions import sql_definition

QUERIES_WITH_SQL = {
    name: query for name, query in queries().items() if sql_definition(query)
}


@pytest.mark.parametrize("query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, odd_shop, query):
    assert_matches_sql(query(spark, odd_shop), sql_definition(query), odd_shop)
