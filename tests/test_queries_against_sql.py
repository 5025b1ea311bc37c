"""Check that each named query with reference SQL exactly matches the DuckDB result."""

import pytest

from tests.support import QUERIES, REFERENCE_SQL, assert_matches_reference_sql


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, any_data, name):
    assert_matches_reference_sql(QUERIES[name](spark, any_data), name, any_data)
