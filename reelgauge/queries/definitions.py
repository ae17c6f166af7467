"""DuckDB SQL definitions of the queries, written against views named after the input tables.

Each file in the ``sql`` folder holds one statement and is named after its result. A ``{{name}}`` placeholder expands to
the named statement as a subquery. Statements used only as subqueries live in ``sql/shared``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def list_defined_queries() -> list[str]:
    """Return the sorted names of the query functions that have a SQL definition."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_FOLDER.iterdir()
        if entry.name.endswith(".sql")
    )


def expand_sql_references(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``sql`` with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{sql_definition(match[1])})", sql
    )


def sql_definition(name: str) -> str:
    """Load the named SQL statement and expand its placeholders."""
    query_path = _SQL_FOLDER / f"{name}.sql"
    shared_path = _SQL_FOLDER / "shared" / f"{name}.sql"
    return expand_sql_references(
        (query_path if query_path.is_file() else shared_path).read_text(
            encoding="utf-8"
        )
    )
