"""What the named queries return, stated once more in DuckDB SQL; the tests compare the two."""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files("starledger.plans") / "sql"


def list_sql_queries() -> list[str]:
    """The names of the queries that have a statement."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def get_sql_statement(name: str) -> str:
    """The self-contained SQL for the query ``name``, over the tables under their own names."""
    return prepend_view_definitions((_SQL_DIR / f"{name}.sql").read_text())


def prepend_view_definitions(query: str) -> str:
    """``query`` preceded by the definitions of the shared views that it needs."""
    views = {
        file.name.removesuffix(".sql"): file.read_text()
        for file in (_SQL_DIR / "views").iterdir()
    }

    def needed_by(text: str) -> list[str]:
        direct = [name for name in sorted(views) if re.search(rf"\b{name}\b", text)]
        return [needed for name in direct for needed in (*needed_by(views[name]), name)]

    definitions = [
        f"{name} AS (\n{views[name]})" for name in dict.fromkeys(needed_by(query))
    ]
    if not definitions:
        return query
    return "WITH " + ",\n".join(definitions) + f"\nSELECT * FROM (\n{query})"
