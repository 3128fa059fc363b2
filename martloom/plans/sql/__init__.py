"""Reference implementations of the plans in DuckDB SQL over the raw tables.

The queries are independent of the Spark code and favor simplicity over performance, so that tests
can compare the two implementations. A ``-- with: a, b`` directive on the first line exposes
``a.sql`` and ``b.sql`` to the query as CTEs.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_WITH_DIRECTIVE = "-- with:"


def has_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").exists()


def load_statement(name: str) -> str:
    """Load the SQL statement ``name``, recursively inlining its dependencies as CTEs."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    if not sql.startswith(_WITH_DIRECTIVE):
        return sql
    header, _, body = sql.partition("\n")
    dependencies = [
        dependency.strip()
        for dependency in header.removeprefix(_WITH_DIRECTIVE).split(",")
    ]
    ctes = ",\n".join(
        f"{dependency} AS (\n{load_statement(dependency)})"
        for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"
