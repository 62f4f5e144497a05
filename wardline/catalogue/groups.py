"""SQL expressions for group labels in reports."""

from wardline.functions.text import Sql

SITE: Sql = "coalesce(location_cd, 'unknown')"
"""The emergency department of a visit."""

TOTAL_LABEL: Sql = "'(all)'"
"""The label for a rollup row that aggregates over a dimension."""


def label_nulls(value_expr: Sql) -> Sql:
    """Return a group label expression that replaces null with ``(missing)``."""
    return f"coalesce({value_expr}, '(missing)')"
