"""SQL quoting, pattern matching and code-to-label mapping."""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping

Sql = str
"""A Spark SQL expression."""


def literal(text: str) -> Sql:
    """Quote text as a string literal, escaping ``$`` to prevent Spark variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def identifier(name: str) -> Sql:
    """Quote a column name, which may contain umlauts, dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def any_of(conditions: Iterable[Sql]) -> Sql:
    """Combine conditions with OR. An empty input evaluates to false."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def all_of(conditions: Iterable[Sql]) -> Sql:
    """Combine conditions with AND. An empty input evaluates to true."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def matches(value: Sql, patterns: Iterable[str]) -> Sql:
    """Check whether a value matches any of the LIKE patterns.

    Patterns are case-sensitive and must match the whole value. ``%`` matches any sequence of
    characters and ``_`` matches a single character; there is no escape character.
    """
    exact_literals, conditions = [], []
    for pattern in dict.fromkeys(patterns):
        if "%" in pattern or "_" in pattern:
            conditions.append(f"{value} LIKE " + literal(pattern.replace("\\", "\\\\")))
        else:
            exact_literals.append(literal(pattern))
    if exact_literals:
        conditions.insert(0, f"{value} IN ({', '.join(exact_literals)})")
    return any_of(conditions)


def matches_pattern_column(value: Sql, pattern: Sql) -> Sql:
    """Like :func:`matches`, but read the pattern from a column or expression."""
    backslash = "\\"
    return f"{value} LIKE replace({pattern}, {literal(backslash)}, {literal(2 * backslash)})"


def decode(
    value: Sql, labels: Mapping[str, str], *, prefix: str = "", default: Sql = ""
) -> Sql:
    """Map ``prefix + key`` to its label, falling back to ``default`` or the original value."""
    branches = " ".join(
        f"WHEN {literal(prefix + key)} THEN {literal(label)}"
        for key, label in labels.items()
    )
    return f"CASE {value} {branches} ELSE {default or value} END"


def decode_by_pattern(value: Sql, rules: Mapping[str, Sql]) -> Sql:
    """Return the result of the first matching rule, or the original value if none matches."""
    branches = " ".join(
        f"WHEN {matches(value, [pattern])} THEN {result}"
        for pattern, result in rules.items()
    )
    return f"CASE {branches} ELSE {value} END"


def ascii_lower(value: Sql) -> Sql:
    """Lowercase ASCII only. ``lower`` would also convert characters such as the Kelvin sign."""
    return f"translate({value}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def contains_ignoring_case(value: Sql, text: str) -> Sql:
    """Check whether a value contains ``text``, ignoring case for ASCII letters only."""
    return f"{value} RLIKE " + literal(f"(?i)\\Q{text}\\E")
