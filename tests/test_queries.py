"""Tests that every named query returns its documented columns and no rows on empty input."""

from pathlib import Path

import pytest

from starledger.plans.registry import get_queries_by_name
from starledger.plans.statements import list_sql_queries, get_sql_statement

QUERIES = get_queries_by_name()
GUIDE = (Path(__file__).parents[1] / "docs" / "queries.md").read_text().splitlines()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_empty_input_returns_documented_columns_and_no_rows(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    assert result.collect() == []
    (doc_entry,) = [line for line in GUIDE if line.startswith(f"| `{name}`")]
    assert doc_entry.endswith(f"| {', '.join(result.columns)} |")
