"""Compare every query that has a SQL equivalent with the result of running that SQL in DuckDB."""

import importlib

import pytest

from quantloom.plans.catalog import QUERIES
from tests.helpers import assert_same_table, run_duckdb_query

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_duckdb_on_edge_case_data(spark, awkward_dir, name):
    assert_same_table(
        QUERIES[name](spark, awkward_dir).toArrow(),
        run_duckdb_query(SQL_STATEMENTS[name], awkward_dir),
    )
