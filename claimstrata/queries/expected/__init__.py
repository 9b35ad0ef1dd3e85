"""Independent DuckDB SQL reference implementations that provide expected query results for the tests.

Each `NAME.sql` contains one SELECT, written for clarity rather than scale: deliveries are applied sequentially,
and windows span whole groups. It can reference the input tables and any other SQL file in this directory by name.
`${NAME}` expands to the contents of `rules/NAME.sql`, a rule shared by multiple inputs.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__name__)
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_RULE_PATTERN = re.compile(r"\$\{(\w+)}")


def has_expected_sql(name: str) -> bool:
    """Return whether a reference SQL file exists for the given query or intermediate table."""
    return _SQL_FOLDER.joinpath(f"{name}.sql").is_file()


def build_expected_sql(name: str) -> str:
    """Build a single statement over the input tables, with the named SQL file and its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes and has_expected_sql(cte_name):
            sql = _render_sql(cte_name)
            for relation in _RELATION_PATTERN.findall(sql):
                add_cte(relation)
            ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{sql}\n)"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _render_sql(path: str) -> str:
    lines = _SQL_FOLDER.joinpath(f"{path}.sql").read_text(encoding="utf-8").splitlines()
    sql = "\n".join(line for line in lines if not line.startswith("--"))
    return _RULE_PATTERN.sub(lambda match: _render_sql(f"rules/{match[1]}"), sql)
