"""DuckDB SQL reference implementations of the corpus queries, used by tests to verify results."""

from __future__ import annotations

from importlib.resources import files


def get_sql_statement(name: str) -> str:
    """Return the SQL for query ``name``. It refers to input tables by their original names."""
    return (files("starledger.llm") / "sql" / f"{name}.sql").read_text()
