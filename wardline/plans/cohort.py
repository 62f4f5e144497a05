"""Select the cohort of encounters for a study.

Rather than applying filters sequentially, a single pass adds one boolean flag per criterion to
each candidate. The cohort, attrition counts and exclusion reasons are derived from those flags.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.catalogue import codes
from wardline.catalogue.choices import validate_choices
from wardline.functions.text import Sql, all_of, any_of, literal, matches
from wardline.functions.times import age_in_years, in_time_range
from wardline.operators.grouping import aggregate
from wardline.operators.joins import filter_to_key_range, skew_safe_join
from wardline.operators.selectors import ANY, BASE_ROW, coded
from wardline.operators.sieves import filter_by_keys
from wardline.plans import consent
from wardline.sources.warehouse import Warehouse

OPTIONAL_CRITERIA = ("age", "diagnosis", "complaint", "code_list")
CRITERIA = ("consent", *OPTIONAL_CRITERIA)
"""All criteria, in attrition order. The consent criterion cannot be disabled."""

COHORT_COLUMNS = (
    *consent.PAIR_KEYS,
    "age_in_years",
    "gender",
    "admission_date",
    "discharge_date",
    "p21_aufnahmedatum",
)

# Attrition column names per step: (all encounters, encounters with a billing record).
_ATTRITION_COLUMNS = (
    ("total_ed_cases", "total_p21_cases"),
    ("valid_ed_cases", "valid_p21_cases"),
    ("filtered_ed_cases_age", "filtered_p21_cases_age"),
    ("filtered_ed_cases_diagnoses", "filtered_p21_cases_diagnoses"),
    ("filtered_ed_cases_cedis", "filtered_p21_cases_cedis"),
    ("filtered_ed_cases_cedis_icd", None),
)


@dataclass(frozen=True)
class Study:
    """Inclusion criteria for a cohort. Defaults to the registry's standard study.

    Attributes:
        start, end: inclusive bounds on the visit start time. A date is treated as midnight,
            so pass a datetime to include the rest of the last day.
        criteria: the enabled criteria. Consent is always enforced.
        min_age: the ``age`` criterion excludes patients known to be below this age.
        diagnosis_patterns: the ``diagnosis`` criterion requires a matching emergency diagnosis.
        complaint_patterns: the ``complaint`` criterion requires a matching presenting complaint.
        listed_complaints, listed_diagnoses: the ``code_list`` criterion requires one of these
            codes in the emergency record. For diagnoses, a qualifier row also counts as a match.
    """

    start: date = date(2022, 1, 1)
    end: date = date(2024, 12, 31)
    criteria: Sequence[str] = CRITERIA
    min_age: int = 18
    diagnosis_patterns: Sequence[str] = ("%",)
    complaint_patterns: Sequence[str] = ("%",)
    listed_complaints: Sequence[str] = codes.STUDY_COMPLAINTS
    listed_diagnoses: Sequence[str] = codes.STUDY_DIAGNOSES

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if isinstance(value, str):
                raise TypeError(f"{name} cannot be the single text {value!r}")
        validate_choices("criterion", self.criteria, CRITERIA)

    @property
    def code_criteria(self) -> dict[str, Sql]:
        """Map each enabled code criterion to a predicate that at least one fact must satisfy."""
        code_list_selectors = (
            coded(*self.listed_complaints, provider=codes.EMERGENCY_PROVIDER),
            coded(
                *self.listed_diagnoses, provider=codes.EMERGENCY_PROVIDER, modifier=ANY
            ),
        )
        conditions = {
            "diagnosis": all_of(
                [
                    codes.EMERGENCY_DIAGNOSIS.condition,
                    matches("concept_cd", self.diagnosis_patterns),
                ]
            ),
            "complaint": all_of(
                [
                    codes.COMPLAINT.condition,
                    matches("concept_cd", self.complaint_patterns),
                ]
            ),
            "code_list": any_of(selector.condition for selector in code_list_selectors),
        }
        return {name: sql for name, sql in conditions.items() if name in self.criteria}


STANDARD_STUDY = Study()


def filter_visits_between(visits: DataFrame, start: date, end: date) -> DataFrame:
    """Return visits that start within the range, regardless of the dates of their facts."""
    return visits.filter(in_time_range("start_date", start, end))


def candidates(
    facts: DataFrame, visits: DataFrame, patients: DataFrame, **fact_conditions: Sql
) -> DataFrame:
    """Return one row per visit and known patient referenced by that visit's facts.

    The output has ``COHORT_COLUMNS``, the remaining visit and patient columns, and one flag per
    named condition that is true if any fact of the encounter satisfies it. Facts are aggregated
    to one row per key before any join.
    """
    is_admission = codes.INPATIENT_ADMISSION.condition
    is_base_row = replace(codes.INPATIENT_ADMISSION, modifier=BASE_ROW).condition
    fact_summary = aggregate(
        facts.filter(any_of([is_admission, *fact_conditions.values()])),
        ["encounter_num"],
        # Apply the standard fact precedence using fixed-width aggregates to avoid a sort.
        p21_aufnahmedatum=f"""CASE WHEN max({is_base_row})
            THEN max(start_date) FILTER (WHERE {is_base_row})
            ELSE max(start_date) FILTER (WHERE {is_admission}) END""",
        **{name: f"max({condition})" for name, condition in fact_conditions.items()},
    )
    encounters = visits.drop("patient_num").join(fact_summary, "encounter_num", "left")
    df = consent.get_encounter_patient_pairs(facts).join(encounters, "encounter_num")
    derived_columns = {
        "age_in_years": age_in_years("birth_date", "start_date"),
        "gender": "sex_cd",
        "admission_date": "start_date",
        "discharge_date": "end_date",
        **{name: f"{name} IS TRUE" for name in fact_conditions},
    }
    df = skew_safe_join(df, patients, ["patient_num"], "inner")
    return df.withColumns(
        {name: F.expr(expr) for name, expr in derived_columns.items()}
    )


def get_candidates_with_consent(
    warehouse: Warehouse, visits: DataFrame, **fact_conditions: Sql
) -> DataFrame:
    """Return :func:`candidates` with an additional ``passes_consent`` flag.

    Consent flags are added to visits and patients before the two are joined, saving two shuffles.
    """
    flagged_visits = visits.join(
        consent.get_blocked_encounters(warehouse), "encounter_num", "left"
    )
    patients = warehouse.patients.join(
        consent.blocked_patients(warehouse), "patient_num", "left"
    )
    return candidates(
        warehouse.facts, flagged_visits, patients, **fact_conditions
    ).selectExpr("*", "by_encounter IS NULL AND by_patient IS NULL AS passes_consent")


def screen_candidates(warehouse: Warehouse, study: Study = STANDARD_STUDY) -> DataFrame:
    """Return candidates in the study period with one ``passes_<criterion>`` flag per criterion.

    Flags are never null, and are always true for disabled criteria.
    """
    warehouse.star_tables()
    conditions = {
        f"passes_{name}": condition for name, condition in study.code_criteria.items()
    }
    visits = filter_visits_between(warehouse.visits, study.start, study.end)
    # Encounter numbers increase over time, so a key range filter enables file skipping.
    facts = filter_to_key_range(warehouse.facts, visits, "encounter_num")
    df = get_candidates_with_consent(
        warehouse.replacing(observation_fact=facts), visits, **conditions
    )
    flag_exprs = {name: f"passes_{name}" for name in ("consent", *study.code_criteria)}
    if "age" in study.criteria:
        flag_exprs["age"] = meets_min_age(f"{study.min_age:d}")
    return df.selectExpr(
        *COHORT_COLUMNS,
        *(f"{flag_exprs.get(name, 'true')} AS passes_{name}" for name in CRITERIA),
    )


def meets_min_age(min_age: Sql) -> Sql:
    """Build the minimum age predicate, which is also true if the age or threshold is null."""
    return f"((age_in_years < {min_age}) IS NOT TRUE)"


def members(screened: DataFrame) -> DataFrame:
    """Return the cohort of candidates that pass every criterion."""
    return screened.filter(_passes_all(CRITERIA)).select(*COHORT_COLUMNS)


def get_cohort_facts(cohort: DataFrame, facts: DataFrame) -> DataFrame:
    """Filter facts to the cohort's encounters, so downstream pivots have less data to sort.

    Spark pushes subsequent fact filters down below this step. The cohort is evaluated eagerly,
    so it should be cheap to read.
    """
    return filter_by_keys(facts, cohort, "encounter_num")


def explain_removals(screened: DataFrame) -> DataFrame:
    """Return each candidate's flags, with the first failed criterion in ``removed_by``."""
    when_clauses = " ".join(
        f"WHEN NOT passes_{name} THEN {literal(name)}" for name in CRITERIA
    )
    return screened.selectExpr(
        *consent.PAIR_KEYS,
        *(f"passes_{name}" for name in CRITERIA),
        f"CASE {when_clauses} END AS removed_by",
    )


def compute_attrition(screened: DataFrame, wide_counts: bool = False) -> DataFrame:
    """Return a single row with the total and billed encounter counts remaining after each step.

    An encounter with two patients is counted once, as long as either patient qualifies. In the
    released schema, all counts except the first are 32-bit; ``wide_counts`` makes them 64-bit.
    """
    encounters = aggregate(
        screened,
        ["encounter_num"],
        steps=f"max({count_steps_passed([f'passes_{name}' for name in CRITERIA])})",
        billed="max(p21_aufnahmedatum IS NOT NULL)",
    )
    count_exprs = {}
    for step, (total_column, billed_column) in enumerate(_ATTRITION_COLUMNS):
        count_exprs[total_column] = f"count_if(steps >= {step})"
        if billed_column:
            count_exprs[billed_column] = f"count_if(steps >= {step} AND billed)"
    first_column, *other_columns = count_exprs
    count_type = "BIGINT" if wide_counts else "INT"
    return aggregate(encounters, [], **count_exprs).selectExpr(
        first_column,
        *(f"CAST({name} AS {count_type}) AS {name}" for name in other_columns),
    )


def count_steps_passed(flags: Sequence[Sql]) -> Sql:
    """Build an expression that counts the steps passed before the first false flag."""
    when_clauses = " ".join(
        f"WHEN NOT {flag} THEN {step}" for step, flag in enumerate(flags)
    )
    return f"CASE {when_clauses} ELSE {len(flags)} END"


def _passes_all(criteria: Iterable[str]) -> Sql:
    return all_of(f"passes_{name}" for name in criteria)
