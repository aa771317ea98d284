"""Test corpus reports against their reference SQL, for the reports that can be expressed in SQL."""

from __future__ import annotations

import pytest

from sluiceway.llm import queries, statements
from tests.comparing import assert_same_rows, run_statement

SQL_BY_QUERY = {
    queries.deduplicated_lines: statements.LINE_DEDUP_SQL,
    queries.archived_pages: statements.ARCHIVED_PAGES_SQL,
    queries.near_duplicate_groups: statements.NEAR_DUPLICATE_GROUPS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_report_matches_reference_sql(spark, medium_snapshot, query):
    expected = run_statement(SQL_BY_QUERY[query], medium_snapshot)
    assert_same_rows(query(spark, medium_snapshot).toArrow(), expected)
