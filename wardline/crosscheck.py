"""Reference SQL for cross-checking query results.

Most queries have a ``sql/<name>.sql`` file with an equivalent DuckDB statement, written for
clarity rather than scale. The tests compare the two results. A statement can declare dependencies
on other statements with a ``-- uses: a, b`` directive.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement(name: str) -> str:
    """Return the self-contained DuckDB statement for a query."""
    return prepend_dependency_ctes(_read_sql(name))


def prepend_dependency_ctes(sql: str) -> str:
    """Prepend a statement's dependencies as common table expressions."""
    dependencies = _resolve_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS (\n{dependency_sql})"
        for name, dependency_sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def has_statement(name: str) -> bool:
    return _find_sql_file(name) is not None


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the SQL of all transitive dependencies, keyed by name in topological order."""
    dependencies: dict[str, str] = {}
    for directive in _USES_DIRECTIVE.findall(sql):
        for name in map(str.strip, directive.split(",")):
            dependency_sql = _read_sql(name)
            dependencies.update(_resolve_dependencies(dependency_sql))
            dependencies[name] = dependency_sql
    return dependencies


def _read_sql(name: str) -> str:
    path = _find_sql_file(name)
    if path is None:
        raise KeyError(f"there is no SQL statement for {name}")
    return path.read_text(encoding="utf-8")


def _find_sql_file(name: str) -> Path | None:
    return next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
