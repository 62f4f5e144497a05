"""Numeric expressions for binning, indicators and safe division."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from wardline.functions.text import Sql, literal


class Band(NamedTuple):
    """A labelled integer range with inclusive bounds. ``last=None`` means no upper bound."""

    first: int
    last: int | None
    label: str


def band_label(value: Sql, bands: Iterable[Band]) -> Sql:
    """Return the label of the matching band, or the value as a string if none matches."""
    branches = []
    for lower, upper, label in bands:
        predicate = f">= {lower}" if upper is None else f"BETWEEN {lower} AND {upper}"
        branches.append(f"WHEN {value} {predicate} THEN {literal(label)}")
    return f"CASE {' '.join(branches)} ELSE CAST({value} AS STRING) END"


def as_indicator(condition: Sql) -> Sql:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def safe_divide(numerator: Sql, denominator: Sql) -> Sql:
    """Return the quotient as a double, or null if the denominator is zero."""
    return f"try_divide(CAST({numerator} AS DOUBLE), {denominator})"
