"""Pivot coded facts into columns.

An encounter can have several facts for one column, such as repeated readings, corrections or
conflicting values. The highest-ranked fact by ``PRECEDENCE`` and then by value (nulls lowest) is
selected, even if its value is null. The result is therefore independent of row order and
duplicates, and the facts selected from separate batches can be merged by taking the maximum again.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from wardline.functions.text import Sql, identifier, literal
from wardline.operators.grouping import aggregate
from wardline.operators.selectors import BASE_ROW, FactSelector, select_facts

# Ranking criteria for conflicting facts, highest priority first: (name, fact column, expression).
PRECEDENCE = (
    ("is_base_row", "modifier_cd", f"modifier_cd = {literal(BASE_ROW)}"),
    ("time", "start_date", "start_date"),
    ("instance", "instance_num", "instance_num"),
    ("code", "concept_cd", "concept_cd"),
    ("modifier", "modifier_cd", "modifier_cd"),
    ("provider", "provider_id", "provider_id"),
)


@dataclass(frozen=True)
class Feature:
    """An output column, defined by a name, a fact selector and a value expression."""

    name: str
    facts: FactSelector
    value: Sql

    def named(self, name: str) -> Feature:
        return replace(self, name=name)


class Pivot:
    """The aggregate expressions that compute a list of features.

    Features with the same selector share one aggregate, so they come from the same fact.
    """

    def __init__(self, features: Iterable[Feature]):
        self.features = tuple(features)
        self._groups: dict[FactSelector, list[Feature]] = {}
        for feature in self.features:
            self._groups.setdefault(feature.facts, []).append(feature)

    @property
    def selectors(self) -> list[FactSelector]:
        return list(self._groups)

    @property
    def winners(self) -> dict[str, Sql]:
        """Named aggregates that return the sort keys and values of each selector's top fact."""
        return {
            self._winner_name(selector): (
                f"max({_ranked(selector, features)}) FILTER (WHERE {selector.condition})"
            )
            for selector, features in self._groups.items()
        }

    @property
    def values(self) -> list[Sql]:
        """Expressions that extract the feature columns from the ``winners`` aggregates."""
        return [
            f"{identifier(self._winner_name(feature.facts))}.{identifier(feature.name)} "
            f"AS {identifier(feature.name)}"
            for feature in self.features
        ]

    def _winner_name(self, selector: FactSelector) -> str:
        return f"{self._groups[selector][0].name}_fact"


def pivot_facts(
    facts: DataFrame,
    features: Iterable[Feature],
    keys: Sequence[str] = ("encounter_num",),
) -> DataFrame:
    """Pivot to one column per feature and one row per key with at least one matching fact.

    This takes one scan and one shuffle of pre-aggregated rows, regardless of the feature count.
    """
    pivot = Pivot(features)
    top_facts = aggregate(select_facts(facts, pivot.selectors), keys, **pivot.winners)
    return top_facts.selectExpr(*keys, *pivot.values)


def _ranked(selector: FactSelector, features: Iterable[Feature]) -> Sql:
    """Return SQL for a struct that sorts by precedence, omitting columns the selector fixes."""
    fields = {
        f"_{name}": expression
        for name, column, expression in PRECEDENCE
        if column not in selector.fixed_columns
    }
    fields.update((feature.name, feature.value) for feature in features)
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in fields.items())})"
