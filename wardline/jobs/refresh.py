"""Incrementally refresh a stored encounter table from new fact loads."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from wardline.catalogue import billing, emergency
from wardline.functions.text import identifier
from wardline.functions.times import timestamp_ntz_literal
from wardline.operators.grouping import aggregate
from wardline.operators.pivot import Feature, Pivot
from wardline.sources.literals import create_empty_df
from wardline.sources.merged import BucketedUpsertTable
from wardline.sources.schemas import get_declared_schema
from wardline.sources.store import TableStore

KEY_FEATURES = (
    *emergency.features("triage", "kerntemperatur", "verbleib"),
    billing.ADMISSION_TIME,
)


class IncrementalEncounterTable:
    """An incrementally updated table with one row per encounter, equivalent to a full rebuild.

    Each value is stored with the rank of its source fact. A late-arriving or corrected fact
    overwrites the value only if it has a higher rank, so previous loads never need to be
    reprocessed.
    """

    def __init__(
        self,
        store: TableStore,
        features: Iterable[Feature] = KEY_FEATURES,
        name: str = "current_encounters",
    ):
        self._pivot = Pivot(features)
        empty_facts = create_empty_df(
            store.spark, get_declared_schema("observation_fact")
        )
        feature_aggs = dict.fromkeys(self._pivot.winners, "max")
        self._table = BucketedUpsertTable(
            store,
            name,
            schema=self._summarize(empty_facts, 0).schema,
            keys=["encounter_num"],
            combine={"first_load": "min", "last_load": "max", **feature_aggs},
            derived=self._pivot.values,
        )

    def merge(self, facts: DataFrame, load_id: int) -> None:
        """Upsert a load of facts, skipping it if ``load_id`` is already marked as complete."""
        self._table.merge(self._summarize(facts, load_id), f"load-{load_id}")

    def read(self) -> DataFrame:
        """Return each encounter's current values and the first and last load it appeared in."""
        feature_columns = (identifier(feature.name) for feature in self._pivot.features)
        return self._table.read().selectExpr(
            "encounter_num", *feature_columns, "first_load", "last_load"
        )

    def _summarize(self, facts: DataFrame, load_id: int) -> DataFrame:
        load_aggs = {
            "first_load": f"min({load_id:d})",
            "last_load": f"max({load_id:d})",
        }
        return aggregate(facts, ["encounter_num"], **load_aggs, **self._pivot.winners)


def filter_by_import_date(
    facts: DataFrame, since: date | None, before: date | None
) -> DataFrame:
    """Return facts imported in ``[since, before)``, keeping null dates if ``since`` is None."""
    if since:
        facts = facts.filter(f"import_date >= {timestamp_ntz_literal(since)}")
    if before:
        facts = facts.filter(
            f"import_date < {timestamp_ntz_literal(before)} OR import_date IS NULL"
        )
    return facts
