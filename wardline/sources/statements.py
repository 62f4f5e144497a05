"""Execution of user-supplied SQL against the warehouse tables.

Spark parses and runs every query. This module only tokenizes the SQL to find semicolons and table
references outside comments and string literals.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.text import identifier
from wardline.functions.times import timestamp_ntz_literal
from wardline.sources.delivery import deliver
from wardline.sources.files import PathLike, read_file
from wardline.sources.schemas import SCHEMAS
from wardline.sources.scratch import materialize
from wardline.sources.store import TableStore
from wardline.sources.warehouse import Warehouse

_IDENTIFIER_PATTERN = r"(?:\w+|`[^`]+`)"
_TOKEN_RE = re.compile(
    rf"""(?P<blank> \s+ | --[^\n]* | /\*.*?\*/ )
    | [rR]'[^']*' | [rR]"[^"]*" | '(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*" | :\w+
    | (?P<name> {_IDENTIFIER_PATTERN} (?:\.{_IDENTIFIER_PATTERN})* ) | .""",
    re.VERBOSE | re.DOTALL,
)
_CREATE_STATEMENT_RE = re.compile(
    r"CREATE (?:OR REPLACE )?(?:TEMP |TEMPORARY )?(?:TABLE|VIEW) (\w+|`\w+`) AS",
    re.IGNORECASE,
)


def run_query(warehouse: Warehouse, sql: str, /, **parameters: Any) -> DataFrame:
    """Run one Spark SQL query that uses unqualified or schema-qualified warehouse table names.

    ``:name`` markers are bound as parameters, never interpolated into the SQL. Table names are
    scoped to this query, so the session's views are unaffected.
    """
    return _run_with_ctes(warehouse, _parse_single_statement(sql), {}, parameters)


def run_query_file(
    warehouse: Warehouse, path: PathLike, /, **parameters: Any
) -> DataFrame:
    """Like :func:`run_query`, but read the query from a UTF-8 file at a local path or URI."""
    return run_query(warehouse, _read_sql_file(warehouse, path), **parameters)


def run_query_files(
    warehouse: Warehouse, paths: Iterable[PathLike], /, **parameters: Any
) -> dict[str, DataFrame]:
    """Like :func:`run_script`, with one query per file. Results are keyed by lowercase stem."""
    queries = [
        (
            PurePosixPath(os.fspath(path)).stem.lower(),
            _parse_single_statement(_read_sql_file(warehouse, path)),
        )
        for path in paths
    ]
    return _run_in_order(warehouse, queries, parameters)


def run_script(
    warehouse: Warehouse, script: PathLike, /, **parameters: Any
) -> dict[str, DataFrame]:
    """Run ``CREATE TABLE name AS query;`` statements from a SQL string, file path or URI.

    Returns the results keyed by lowercase table name, without registering them in the session
    catalog. Results referenced by later queries are materialized to avoid recomputation.
    """
    is_inline = isinstance(script, str) and any(
        map(_definition, _split_statements(script))
    )
    queries = []
    for statement in _split_statements(
        script if is_inline else _read_sql_file(warehouse, script)
    ):
        if not (definition := _definition(statement)):
            raise ValueError(
                f"expected CREATE TABLE name AS query, not: {statement.strip()}"
            )
        queries.append(definition)
    if not queries:
        raise ValueError("the script defines no table")
    return _run_in_order(warehouse, queries, parameters)


def run_and_store_script(
    warehouse: Warehouse, script: PathLike, store: TableStore, /, **parameters: Any
) -> dict[str, DataFrame]:
    """Run a script, overwrite any previous script output and return the stored tables."""
    return deliver(
        store, "script", run_script(warehouse, script, **parameters), bound=parameters
    )


def _run_in_order(
    warehouse: Warehouse,
    queries: Sequence[tuple[str, str]],
    parameters: Mapping[str, Any],
) -> dict[str, DataFrame]:
    results: dict[str, DataFrame] = {}
    for position, (name, sql) in enumerate(queries, 1):
        if name in results:
            raise ValueError(f"two queries are named {name}")
        df = _run_with_ctes(warehouse, sql, results, parameters)
        downstream_tokens = (
            token
            for _, text in queries[position:]
            for token in _TOKEN_RE.finditer(text)
        )
        is_referenced = any(
            _split_qualified_name(token) == [name] for token in downstream_tokens
        )
        results[name] = materialize(df, "query") if is_referenced else df
    return results


def _run_with_ctes(
    warehouse: Warehouse,
    sql: str,
    upstream: Mapping[str, DataFrame],
    parameters: Mapping[str, Any],
) -> DataFrame:
    """Run a query with its referenced tables prepended as common table expressions (CTEs)."""
    tables: dict[str, DataFrame] = {}
    for parts in map(_split_qualified_name, _TOKEN_RE.finditer(sql)):
        if len(parts) == 1 and (name := parts[0]) in (*upstream, *SCHEMAS):
            tables[name] = upstream[name] if name in upstream else warehouse.table(name)

    def resolve_table_reference(token: re.Match) -> str:
        """Strip the schema qualifier unless the unqualified name refers to a different table."""
        parts = _split_qualified_name(token)
        end = next((i + 1 for i in range(1, len(parts)) if parts[i] in SCHEMAS), None)
        if end is None:
            return token[0]
        unqualified = parts[end - 1]
        qualified = ".".join(parts[:end])
        df = warehouse.table(qualified)
        name = (
            unqualified
            if tables.setdefault(unqualified, df).sameSemantics(df)
            else qualified
        )
        tables.setdefault(name, df)
        return ".".join(map(identifier, [name, *parts[end:]]))

    sql = _TOKEN_RE.sub(resolve_table_reference, sql)
    bind_values = {
        name: (
            F.expr(timestamp_ntz_literal(value))
            if isinstance(value, datetime)
            else value
        )
        for name, value in parameters.items()
    }
    placeholders = {f"table_{i}": df for i, df in enumerate(tables.values())}
    if tables:
        ctes = ", ".join(
            f"{identifier(name)} AS (SELECT * FROM {{{placeholder}}})"
            for name, placeholder in zip(tables, placeholders)
        )
        escaped_sql = sql.replace("{", "{{").replace("}", "}}")
        sql = f"WITH {ctes} ({escaped_sql}\n)"
    return warehouse.spark.sql(sql, args=bind_values, **placeholders)


def _read_sql_file(warehouse: Warehouse, path: PathLike) -> str:
    return read_file(warehouse.spark, path).decode("utf-8-sig")


def _split_statements(sql: str) -> Iterator[str]:
    """Split SQL on semicolons, skipping statements that contain only whitespace and comments."""
    start, is_blank = 0, True
    for token in _TOKEN_RE.finditer(f"{sql}\n;"):
        if token[0] == ";":
            if not is_blank:
                yield sql[start : token.start()]
            start, is_blank = token.end(), True
        elif not token["blank"]:
            is_blank = False


def _parse_single_statement(sql: str) -> str:
    statements = list(_split_statements(sql))
    if len(statements) != 1:
        raise ValueError(f"expected one query, but found {len(statements)}")
    return statements[0]


def _definition(statement: str) -> tuple[str, str] | None:
    """Parse ``CREATE TABLE/VIEW name AS query`` into ``(name, query)``, or return ``None``."""
    header_tokens = []
    for token in _TOKEN_RE.finditer(statement):
        if not token["blank"]:
            header_tokens.append(token[0])
        if token[0].upper() == "AS":
            header = _CREATE_STATEMENT_RE.fullmatch(" ".join(header_tokens))
            return header and (header[1].strip("`").lower(), statement[token.end() :])
    return None


def _split_qualified_name(token: re.Match) -> list[str]:
    return [
        part.strip("`").lower()
        for part in re.findall(_IDENTIFIER_PATTERN, token["name"] or "")
    ]
