"""Resumable monthly backfill of the wide encounter table."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from dataclasses import asdict, replace
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from wardline.functions.times import as_datetime, start_of_month
from wardline.operators.grouping import aggregate
from wardline.plans import cohort, encounters, extract
from wardline.plans.cohort import STANDARD_STUDY, Study
from wardline.sources.files import Location
from wardline.sources.literals import create_empty_df
from wardline.sources.store import TableStore
from wardline.sources.warehouse import Warehouse

TABLE = "encounters_by_month"
MONTH_COLUMN = "admission_month"
COMPLETION_MARKER_PREFIX = "_finished_"

_CRITERIA_FILE = "_criteria.json"
_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%f"


class Period(NamedTuple):
    """An inclusive time range within a single calendar month."""

    start: datetime
    end: datetime

    @property
    def month(self) -> date:
        return self.start.date().replace(day=1)


class MonthlyBackfill:
    """Backfill a study's encounter table, partitioned by admission month.

    Each completed partition has a marker file whose name records the period covered. The marker
    is written after the data and deleted with it, so a partition without one is incomplete. The
    study criteria are stored with the table: the date range may change between runs, but a run
    with different criteria is rejected.
    """

    def __init__(
        self, warehouse: Warehouse, store: TableStore, study: Study = STANDARD_STUDY
    ):
        self._warehouse = warehouse
        self._store = store
        self._study = study

    def run(self, until: date | None = None, redo: Collection[date] = ()) -> list[date]:
        """Write the pending partitions and return the first day of each month written.

        All months in a run are computed in a single pass over the facts.

        Args:
            until: stop after the month containing this date.
            redo: dates whose months are rewritten even if already complete.
        """
        criteria_file = self._store.folder / TABLE / _CRITERIA_FILE
        if criteria_file.exists() and criteria_file.read_bytes() != self._criteria:
            raise ValueError(
                f"{self._store.path(TABLE)} holds a study with other criteria"
            )
        redo = {(day.year, day.month) for day in redo}
        pending = []
        for period in _iter_monthly_periods(self._study.start, self._study.end):
            if until and as_datetime(period.month) > as_datetime(until):
                break
            completed = self._finished_period(period.month)
            if completed:
                period = Period(
                    min(period.start, completed.start), max(period.end, completed.end)
                )
            if period != completed or (period.month.year, period.month.month) in redo:
                pending.append(period)
        if pending:
            self._store.claim(TABLE)
            if not criteria_file.exists():
                criteria_file.write_bytes(self._criteria)
            self._write(pending)
        return [period.month for period in pending]

    def read(self) -> DataFrame:
        """Read the backfilled table, including the ``admission_month`` partition column."""
        facts = self._warehouse.facts
        candidates = cohort.candidates(
            facts, self._warehouse.visits, self._warehouse.patients
        )
        schema = _with_month_column(
            encounters.encounter_table(candidates.limit(0), facts)
        ).schema
        if not self._store.exists(TABLE):
            return create_empty_df(self._store.spark, schema)
        return self._store.read(TABLE, schema)

    @property
    def _criteria(self) -> bytes:
        study = replace(self._study, criteria={"consent", *self._study.criteria})
        settings = {
            name: value if isinstance(value, int) else sorted(set(value))
            for name, value in asdict(study).items()
            if not isinstance(value, date)
        }
        return json.dumps(settings, indent=2).encode()

    def _write(self, periods: list[Period]) -> None:
        month_literals = ", ".join(f"DATE '{period.month}'" for period in periods)
        visits = self._warehouse.visits.filter(
            f"{start_of_month('start_date')} IN ({month_literals})"
        )
        df = extract.Extract(
            self._warehouse.replacing(visit_dimension=visits),
            replace(self._study, start=periods[0].start, end=periods[-1].end),
        ).table(extract.ENCOUNTERS_TABLE)

        # Clear existing partitions first: the overwrite would skip months that no longer have rows.
        for period in periods:
            if self._folder(period.month).exists():
                self._store.write(f"{TABLE}/{MONTH_COLUMN}={period.month}", df.limit(0))
        self._store.write_partitions(
            TABLE, _with_month_column(df).hint("rebalance", MONTH_COLUMN), MONTH_COLUMN
        )
        for period in periods:
            marker = f"{COMPLETION_MARKER_PREFIX}{period.start:{_TIMESTAMP_FORMAT}}_{period.end:{_TIMESTAMP_FORMAT}}"
            (self._folder(period.month) / marker).touch()

    def _finished_period(self, month: date) -> Period | None:
        for name in self._folder(month).names():
            if name.startswith(COMPLETION_MARKER_PREFIX):
                timestamps = name.removeprefix(COMPLETION_MARKER_PREFIX).split("_")
                return Period(
                    *(datetime.strptime(ts, _TIMESTAMP_FORMAT) for ts in timestamps)
                )
        return None

    def _folder(self, month: date) -> Location:
        return self._store.folder / TABLE / f"{MONTH_COLUMN}={month}"


def summarize_by_month(df: DataFrame) -> DataFrame:
    """Count rows, distinct encounters, distinct patients and non-null temperatures per month."""
    return aggregate(
        df,
        [MONTH_COLUMN],
        row_count="count(1)",
        encounters="count(DISTINCT encounter_num)",
        patients="count(DISTINCT patient_num)",
        with_temperature="count(kerntemperatur)",
    )


def _with_month_column(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"{start_of_month('aufnahme_ts')} AS {MONTH_COLUMN}")


def _iter_monthly_periods(start: date, end: date) -> Iterator[Period]:
    period_start = as_datetime(start)
    end = as_datetime(end)
    while period_start <= end:
        next_month = datetime(
            period_start.year + period_start.month // 12, period_start.month % 12 + 1, 1
        )
        yield Period(period_start, min(end, next_month - timedelta(microseconds=1)))
        period_start = next_month
