"""Build cohorts for a table of study requests in a single batch.

Requests are processed as a DataFrame: they are joined to visits on calendar month, and to codes
on the literal prefix of their patterns. The number of warehouse scans is independent of the
number of requests.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from wardline.catalogue import codes
from wardline.functions import bitsets
from wardline.functions.text import Sql, literal, matches_pattern_column
from wardline.functions.times import start_of_day, month_index
from wardline.operators.grouping import aggregate
from wardline.operators.joins import filter_to_key_range, skew_safe_join
from wardline.operators.selectors import select_facts
from wardline.plans import cohort
from wardline.plans.consent import PAIR_KEYS
from wardline.sources.warehouse import Warehouse

STEPS = ("range", "consent", "age", "diagnosis", "complaint")

# Maximum length of the prefix used as the join key between codes and patterns. The prefix only
# narrows down the candidate patterns; each one is still matched against the full code.
_ANCHOR_LENGTH = 12


def screen_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Return the number of ``steps`` passed per request and candidate in its date range."""
    warehouse.star_tables()
    min_date, max_date = requests.selectExpr("min(start_date)", "max(end_date)").first()
    visits = cohort.filter_visits_between(
        warehouse.visits, min_date or date.max, max_date or date.min
    )
    facts = filter_to_key_range(warehouse.facts, visits, "encounter_num")
    warehouse = warehouse.replacing(observation_fact=facts)
    candidates = cohort.get_candidates_with_consent(warehouse, visits).selectExpr(
        "* EXCEPT (start_date, end_date)", f"{month_index('admission_date')} AS month"
    )
    months = _explode_request_months(requests)

    # Pack requests into 64-bit bitset words until the last join to limit fan-out in most shuffles.
    df = skew_safe_join(
        candidates, months.select("month", "word").distinct(), ["month"], "inner"
    )
    df = skew_safe_join(
        df,
        _match_encounters_to_requests(warehouse.facts, requests),
        ["encounter_num", "word"],
    )
    df = skew_safe_join(df, months, ["month", "word"], "inner").filter(
        f"admission_date BETWEEN {start_of_day('start_date')} AND {start_of_day('end_date')}"
    )
    steps_passed = cohort.count_steps_passed(
        [
            "passes_consent",
            cohort.meets_min_age("min_age"),
            f"(NOT needs_diagnosis OR {bitsets.holds('diagnosis_fits', 'request_id')})",
            f"(NOT needs_complaint OR {bitsets.holds('complaint_fits', 'request_id')})",
        ]
    )
    return df.selectExpr(
        "request_id",
        *PAIR_KEYS,
        "p21_aufnahmedatum IS NOT NULL AS billed",
        f"1 + {steps_passed} AS steps",
    )


def get_request_members(screened: DataFrame) -> DataFrame:
    """Return the encounter-patient pairs in each request's cohort."""
    return screened.filter(f"steps = {len(STEPS)}").select("request_id", *PAIR_KEYS)


def compute_request_attrition(screened: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the remaining encounters, billed encounters and patients per request and step."""
    entities = screened.selectExpr(
        "request_id",
        "steps",
        "billed",
        "stack(2, false, encounter_num, true, patient_num) AS (is_patient, number)",
    )
    max_steps = aggregate(
        entities,
        ["request_id", "is_patient", "number"],
        steps="max(steps)",
        billed="max(billed)",
    )
    counts = aggregate(
        max_steps.selectExpr("*", "explode(sequence(1, steps)) AS step_number"),
        ["request_id", "step_number"],
        ed_cases="count_if(NOT is_patient)",
        p21_cases="count_if(NOT is_patient AND billed)",
        patients="count_if(is_patient)",
    )
    stack_args = ", ".join(
        f"{number}, {literal(step)}" for number, step in enumerate(STEPS, 1)
    )
    return (
        requests.selectExpr(
            "request_id", f"stack({len(STEPS)}, {stack_args}) AS (step_number, step)"
        )
        .join(counts, ["request_id", "step_number"], "left")
        .fillna(0, ["ed_cases", "p21_cases", "patients"])
    )


def _explode_request_months(requests: DataFrame) -> DataFrame:
    months = f"sequence({month_index('start_date')}, {month_index('end_date')})"
    return requests.filter("start_date <= end_date").selectExpr(
        "request_id",
        f"{bitsets.word('request_id')} AS word",
        "start_date",
        "end_date",
        "min_age",
        f"{_has_entries('diagnosis_patterns')} AS needs_diagnosis",
        f"{_has_entries('complaint_patterns')} AS needs_complaint",
        f"explode({months}) AS month",
    )


def _match_encounters_to_requests(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return per-encounter bitsets of the requests matched by diagnosis and by complaint."""
    encounter_codes = select_facts(
        facts, [codes.EMERGENCY_DIAGNOSIS, codes.COMPLAINT]
    ).selectExpr(
        "encounter_num",
        "concept_cd",
        f"{codes.EMERGENCY_DIAGNOSIS.condition} AS is_diagnosis",
    )
    code_matches = _match_codes_to_requests(
        encounter_codes.select("concept_cd", "is_diagnosis").distinct(), requests
    )
    return aggregate(
        skew_safe_join(encounter_codes, code_matches, ["concept_cd"], "inner"),
        ["encounter_num", "word"],
        diagnosis_fits="bit_or(requests) FILTER (WHERE is_diagnosis)",
        complaint_fits="bit_or(requests) FILTER (WHERE NOT is_diagnosis)",
    )


def _match_codes_to_requests(
    distinct_codes: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return bitsets of matching requests, evaluating patterns per code rather than per fact."""
    patterns = (
        requests.selectExpr(
            "request_id",
            "stack(2, true, diagnosis_patterns, false, complaint_patterns) AS (is_diagnosis, list)",
        )
        .selectExpr(
            "request_id", "is_diagnosis", "explode(array_distinct(list)) AS pattern"
        )
        .filter("pattern IS NOT NULL")
        .selectExpr(
            "*", f"regexp_extract(pattern, '^[^%_]{{0,{_ANCHOR_LENGTH}}}', 0) AS anchor"
        )
    )
    code_prefixes = distinct_codes.selectExpr(
        "*",
        f"explode(sequence(0, least(length(concept_cd), {_ANCHOR_LENGTH}))) AS characters",
    ).selectExpr("concept_cd", "is_diagnosis", "left(concept_cd, characters) AS anchor")
    matches = (
        skew_safe_join(code_prefixes, patterns, ["is_diagnosis", "anchor"], "inner")
        .filter(matches_pattern_column("concept_cd", "pattern"))
        .selectExpr("*", f"{bitsets.word('request_id')} AS word")
    )
    request_bitset = f"bit_or({bitsets.bit_mask('request_id')})"
    return aggregate(matches, ["concept_cd", "word"], requests=request_bitset)


def _has_entries(patterns: Sql) -> Sql:
    return f"(array_size({patterns}) > 0) IS TRUE"
