"""DuckDB reference implementations of the queries, using views named after the data folder's four tables.

The statements in ``sql/`` are deliberately naive, with unbounded per-user windows and all-pairs joins, and share no
code with the Spark implementation. Tests compare their results. ``sql/_definitions.sql`` defines the shared tables.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def render_statement(query: str) -> str:
    """Render a complete SQL statement, expanding each ``{{name}}`` into a subquery from the named file."""
    return f"{_read_sql('_definitions')}SELECT * FROM {_as_subquery(query)}"


def load_statements() -> dict[str, str]:
    """Return all available reference statements, keyed by query name."""
    return {
        name: render_statement(_read_sql(name))
        for name in _list_sql_names()
        if not name.startswith("_")
    }


def _as_subquery(query: str) -> str:
    return (
        "(\n"
        + re.sub(
            r"\{\{(\w+)\}\}", lambda match: _as_subquery(_read_sql(match[1])), query
        )
        + ")"
    )


def _list_sql_names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
