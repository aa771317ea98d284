"""Load the DuckDB SQL statements that define the expected query results.

A statement declares its dependencies in a line such as ``-- uses: a, b AS c``. Each dependency
becomes a common table expression (CTE), named after the statement unless an alias is given.
"""

from __future__ import annotations

import re
from importlib.resources import files

SQL_FOLDER = files(__package__) / "sql"


def build_statement(name: str) -> str:
    """Return the SQL in ``sql/<name>.sql`` with its dependencies prepended as CTEs."""
    ctes = [
        f"{alias} AS MATERIALIZED (\n{_read_sql(dependency)})"
        for alias, dependency in _resolve_dependencies(name).items()
    ]
    return (
        "WITH " + ",\n".join(ctes) + f"\nFROM (\n{_read_sql(name)})"
        if ctes
        else _read_sql(name)
    )


def has_statement(name: str) -> bool:
    """Return whether ``sql/<name>.sql`` exists."""
    return (SQL_FOLDER / f"{name}.sql").is_file()


def _read_sql(name: str) -> str:
    return (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return a statement's transitive dependencies, keyed by alias, in topological order."""
    dependencies = {}
    for line in re.findall(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE):
        for entry in line.split(", "):
            dependency, _, alias = entry.partition(" AS ")
            dependencies |= _resolve_dependencies(dependency) | {
                alias or dependency: dependency
            }
    return dependencies
