"""Test that each catalog query with a reference SQL statement returns the same columns, types and rows as that SQL."""

from importlib import import_module

import pytest

from clicktide.plans.catalog import get_all_queries
from tests.support import assert_results_equal, run_sql, tables_at

QUERIES = get_all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, name):
    data_dir = tables_at("sf0.01")
    expected = run_sql(STATEMENTS[name], data_dir)
    assert expected.num_rows > 0
    assert_results_equal(QUERIES[name](spark, data_dir), expected)
