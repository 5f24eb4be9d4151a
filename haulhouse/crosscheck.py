"""Deliberately naive DuckDB SQL reference implementations of each query, used to validate the Spark jobs.

The statements live in a `sql` directory next to the code they validate, and expect each input table to be
registered as a view of the same name. A `-- uses: a, b` line includes other statements as CTEs, and an `{a}`
placeholder is replaced with the full text of another statement.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)\}")


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("sql/*.sql")
    }


def has_sql_statement(name: str) -> bool:
    return name in _load_statements()


def render_sql(name: str) -> str:
    """Return the named SQL statement with all of its dependencies resolved."""
    return resolve_sql_dependencies(_load_statements()[name])


def resolve_sql_dependencies(statement: str) -> str:
    ctes = [
        f"{name} AS MATERIALIZED (\n{_load_statements()[name]})"
        for name in dict.fromkeys(_get_dependencies(statement))
    ]
    query = (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )
    return _PLACEHOLDER_PATTERN.sub(lambda match: render_sql(match[1]), query)


def _get_dependencies(statement: str) -> list[str]:
    direct_deps = [
        name for line in _USES_PATTERN.findall(statement) for name in line.split(", ")
    ]
    return [
        name
        for dep in direct_deps
        for name in (*_get_dependencies(_load_statements()[dep]), dep)
    ]
