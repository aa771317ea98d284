"""Tests that each query with a reference SQL statement returns the same rows as that statement."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from sluiceway.queries.catalog import QUERIES
from sluiceway.queries.statements import has_statement, build_statement
from tests.comparing import assert_same_rows, run_statement

FORBIDDEN_PLAN_OPERATORS = [
    "BatchEvalPython",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
]


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written during a test."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return written_dfs


@pytest.mark.parametrize("name", sorted(filter(has_statement, QUERIES)))
def test_query_matches_sql_statement(spark, small_snapshot, written, name):
    result_df = QUERIES[name](spark, small_snapshot)
    expected = run_statement(build_statement(name), small_snapshot)
    assert len(expected) > 0
    assert_same_rows(result_df.toArrow(), expected)

    for df in [*written, result_df]:
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not [
            operator for operator in FORBIDDEN_PLAN_OPERATORS if operator in plan
        ]
