"""Selectors that filter facts by code, provider and modifier."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from wardline.functions.text import Sql, all_of, any_of, literal, matches

BASE_ROW = "@"
"""The modifier code of a standalone fact. Rows with other modifiers qualify a base row."""

ANY = None
"""Wildcard that matches any provider or modifier."""


@dataclass(frozen=True)
class FactSelector:
    """A filter on facts. Codes and modifiers are LIKE patterns that support ``%`` and ``_``."""

    codes: tuple[str, ...]
    provider: str | None = ANY
    modifier: str | None = BASE_ROW
    except_code: str | None = None
    except_modifier: str | None = None

    @property
    def condition(self) -> Sql:
        """The selector as a SQL predicate. Exact codes and prefixes are pushed down to the scan."""
        predicates = [matches("concept_cd", self.codes)]
        if self.except_code is not None:
            predicates.append(f"NOT {matches('concept_cd', [self.except_code])}")
        if self.provider is not ANY:
            predicates.append(f"provider_id = {literal(self.provider)}")
        if self.modifier is not ANY:
            predicates.append(matches("modifier_cd", [self.modifier]))
        if self.except_modifier is not None:
            predicates.append(f"NOT {matches('modifier_cd', [self.except_modifier])}")
        return all_of(predicates)

    @property
    def with_qualifiers(self) -> FactSelector:
        """A copy of this selector that matches any modifier."""
        return replace(self, modifier=ANY, except_modifier=None)

    @property
    def fixed_columns(self) -> frozenset[str]:
        """The fact columns that have the same value in all selected facts."""
        fixed = {
            "concept_cd": len(self.codes) == 1 and _is_exact_pattern(self.codes[0]),
            "provider_id": self.provider is not ANY,
            "modifier_cd": self.modifier is not ANY
            and _is_exact_pattern(self.modifier),
        }
        return frozenset(column for column, is_fixed in fixed.items() if is_fixed)


def coded(*codes: str, **filters: str | None) -> FactSelector:
    """Build a selector for the given codes, matching base rows from any provider by default."""
    return FactSelector(codes, **filters)


def select_facts(facts: DataFrame, selectors: Iterable[FactSelector]) -> DataFrame:
    """Return the facts that match at least one selector.

    Selectors that differ only in their codes are merged. With dozens of selectors, the generated
    filter code would otherwise exceed the JVM's method size limit for compilation.
    """
    codes = defaultdict(list)
    for selector in selectors:
        codes[replace(selector, codes=())] += selector.codes
    return facts.filter(
        any_of(
            replace(template, codes=tuple(codes[template])).condition
            for template in codes
        )
    )


def _is_exact_pattern(pattern: str) -> bool:
    return "%" not in pattern and "_" not in pattern
