"""Check that each DataFrame query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import pytest

from sigwin.plans import (
    classification,
    classification_sql,
    embedding_runs,
    embedding_runs_sql,
    trials,
    trials_sql,
    vectors,
    vectors_sql,
    windows,
    windows_sql,
)
from tests.comparing import assert_same_rows, run_duckdb_query

SQL_MODULES = {
    windows: windows_sql,
    embedding_runs: embedding_runs_sql,
    vectors: vectors_sql,
    trials: trials_sql,
    classification: classification_sql,
}
QUERY_SQL_PAIRS = [
    pytest.param(getattr(query_module, name.lower()), sql, id=name.lower())
    for query_module, sql_module in SQL_MODULES.items()
    for name, sql in vars(sql_module).items()
    if name.isupper() and callable(getattr(query_module, name.lower(), None))
]


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_PAIRS)
def test_query_matches_sql_equivalent(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), run_duckdb_query(sql, data_dir))
