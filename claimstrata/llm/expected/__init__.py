"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from __future__ import annotations

from importlib.resources import files


def expected_sql(query_name: str) -> str | None:
    """Return the named query function's reference SQL, if any. It reads views named after the input tables."""
    sql_file = files(__name__) / f"{query_name}.sql"
    return sql_file.read_text() if sql_file.is_file() else None
