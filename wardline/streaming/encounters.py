"""Per-encounter tables updated incrementally from the fact stream."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame

from wardline.catalogue import codes, emergency
from wardline.functions.text import all_of, any_of, identifier
from wardline.functions.times import MICROS_PER_HOUR, micros_between
from wardline.operators.pivot import Feature, Pivot
from wardline.operators.selectors import BASE_ROW, select_facts
from wardline.plans.cohort import STANDARD_STUDY, Study
from wardline.sources.store import TableStore
from wardline.streaming.runner import StreamJob, build_encounter_upsert_job

_SELECTOR_COLUMNS = ("encounter_num", "concept_cd", "provider_id", "modifier_cd")


def current_features(
    facts: DataFrame,
    store: TableStore,
    features: Iterable[Feature] = emergency.VITALS,
    name: str = "encounter_vitals",
) -> StreamJob:
    """Build a job that upserts the latest feature values for each encounter.

    An older fact never overwrites a newer one.
    """
    pivot = Pivot(features)
    job = build_encounter_upsert_job(
        select_facts(facts, pivot.selectors),
        store,
        name,
        measures=pivot.winners,
        combine="max",
        derived=pivot.values,
    )
    columns = [identifier(feature.name) for feature in pivot.features]
    return job.showing(lambda df: df.selectExpr("encounter_num", *columns))


def cohort_entries(
    facts: DataFrame, store: TableStore, study: Study = STANDARD_STUDY
) -> StreamJob:
    """Build a job that records when each code criterion was first met, and when all were met.

    The stored table also includes encounters that meet only some of the study's criteria.
    Candidates have a non-null ``eligible_at``; the extract applies the date range, consent and age
    filters.
    """
    criteria = {
        f"{name}_at": condition for name, condition in study.code_criteria.items()
    }
    if not criteria:
        raise ValueError("the study has no criterion on codes")
    matching_facts = facts.filter(any_of(criteria.values())).filter(
        "import_date IS NOT NULL"
    )
    all_met = all_of(f"{name} IS NOT NULL" for name in criteria)
    job = build_encounter_upsert_job(
        matching_facts.select(*_SELECTOR_COLUMNS, "import_date"),
        store,
        "cohort_entries",
        measures={
            name: f"min(import_date) FILTER (WHERE {condition})"
            for name, condition in criteria.items()
        },
        combine="min",
        derived=[
            f"if({all_met}, array_max(array({', '.join(criteria)})), NULL) AS eligible_at"
        ],
    )
    return job.showing(lambda df: df.filter("eligible_at IS NOT NULL"))


def inpatient_links(
    facts: DataFrame, store: TableStore, max_hours_apart: int = 24
) -> StreamJob:
    """Build a job that links ward transfers to inpatient admissions billed months later."""
    selectors = {
        "transfer_ts": codes.WARD_ADMISSION,
        "admission_ts": replace(codes.INPATIENT_ADMISSION, modifier=BASE_ROW),
    }
    dated_facts = select_facts(facts, selectors.values()).filter(
        "start_date IS NOT NULL"
    )
    gap_micros = f"abs({micros_between('transfer_ts', 'admission_ts')})"
    status = f"""CASE WHEN admission_ts IS NULL THEN 'awaiting_billing'
                      WHEN transfer_ts IS NULL THEN 'billing_only'
                      WHEN {gap_micros} <= {max_hours_apart * MICROS_PER_HOUR} THEN 'linked'
                      ELSE 'far_apart' END"""
    return build_encounter_upsert_job(
        dated_facts.select(*_SELECTOR_COLUMNS, "start_date"),
        store,
        "inpatient_links",
        measures={
            name: f"max(start_date) FILTER (WHERE {selector.condition})"
            for name, selector in selectors.items()
        },
        combine="max",
        derived=[f"{status} AS status"],
    )
