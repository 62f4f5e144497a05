"""Build a cohort's diagnosis, inpatient case, department stay and procedure tables.

A detail record combines a base row with the qualifier rows of the same instance. Billing tables
reflect what was billed and are not deduplicated: a duplicate base row, or a second cohort row for
the encounter, duplicates the record. Qualifiers never add rows. These tables scan their facts
multiple times, so prefer passing a materialized table of the cohort's facts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from wardline.catalogue import billing, codes
from wardline.catalogue.choices import validate_choices
from wardline.functions.text import identifier
from wardline.operators.joins import skew_safe_join
from wardline.operators.pivot import Feature, pivot_facts
from wardline.operators.selectors import FactSelector
from wardline.plans.cohort import get_cohort_facts

CASE_COLUMNS = tuple(billing.CASE_FEATURES)

_INSTANCE_KEYS = ("encounter_num", "instance_num")
_CONCEPT_INSTANCE_KEYS = (*_INSTANCE_KEYS, "concept_cd")

_LEADING_SELECTOR = replace(codes.EMERGENCY_DIAGNOSIS, modifier=codes.PRIMARY_DIAGNOSIS)
_CERTAINTY_SELECTOR = replace(
    codes.EMERGENCY_DIAGNOSIS,
    modifier="EDREC:DIAG:%",
    except_modifier=codes.PRIMARY_DIAGNOSIS,
)
_EMERGENCY_DIAGNOSIS_FEATURES = (
    Feature("icd_code", codes.EMERGENCY_DIAGNOSIS, codes.ICD_CODE),
    Feature("diagnose_fuehrend", _LEADING_SELECTOR, "'f'"),
    Feature("diagnose_zusatz", _CERTAINTY_SELECTOR, "substr(modifier_cd, 12)"),
)


def get_emergency_diagnoses(cohort: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row per emergency diagnosis and instance, with its primary flag and certainty."""
    diagnoses = pivot_facts(
        get_cohort_facts(cohort, facts),
        _EMERGENCY_DIAGNOSIS_FEATURES,
        _CONCEPT_INSTANCE_KEYS,
    )
    return diagnoses.filter("icd_code IS NOT NULL").drop("instance_num", "concept_cd")


def inpatient_diagnoses(cohort: DataFrame, facts: DataFrame) -> DataFrame:
    """Return billed diagnoses with their type, catalogue version, certainty and laterality.

    A secondary diagnosis references its main diagnosis in ``zugehörige_hd``, and its
    certainty and laterality are copied to the two ``sekundär`` columns.
    """
    qualifiers = pivot_facts(
        facts, billing.DIAGNOSIS_QUALIFIERS, _CONCEPT_INSTANCE_KEYS
    )
    diagnoses = skew_safe_join(
        _select_cohort_facts(cohort, facts, codes.BILLED_DIAGNOSIS),
        qualifiers,
        _CONCEPT_INSTANCE_KEYS,
    )
    main_code = "substr(main_diagnosis, 9)"
    is_secondary = f"{main_code} <> ''"
    return diagnoses.selectExpr(
        "encounter_num",
        f"{codes.ICD_CODE} AS icd_code",
        "diagnoseart",
        f"{main_code} AS `zugehörige_hd`",
        "string(icd_version) AS icd_version",
        "icd_diagnosesicherheit",
        "icd_lokalisierung",
        f"if({is_secondary}, icd_diagnosesicherheit, NULL) AS `sekundär_diagnosesicherheit`",
        f"if({is_secondary}, icd_lokalisierung, NULL) AS `sekundär_lokalisierung`",
    )


def inpatient_cases(
    cohort: DataFrame, facts: DataFrame, columns: Sequence[str] = CASE_COLUMNS
) -> DataFrame:
    """Return one row per cohort encounter whose billing record has an admission date."""
    validate_choices("case column", columns, CASE_COLUMNS)
    required_columns = {"aufnahmedatum", *columns}
    features = [
        feature
        for name, feature in billing.CASE_FEATURES.items()
        if name in required_columns
    ]
    return (
        pivot_facts(get_cohort_facts(cohort, facts), features)
        .filter("aufnahmedatum IS NOT NULL")
        .selectExpr("encounter_num", *map(identifier, columns))
    )


def department_stays(cohort: DataFrame, facts: DataFrame) -> DataFrame:
    """Return department stays that have an admission date.

    Stays in the same instance share their timestamps and intensive care flag.
    """
    stay_details = pivot_facts(facts, billing.STAY_FEATURES, _INSTANCE_KEYS)
    dated_details = stay_details.filter("fab_aufnahmedatum IS NOT NULL")
    stays = skew_safe_join(
        _select_cohort_facts(cohort, facts, codes.DEPARTMENT_STAY),
        dated_details,
        _INSTANCE_KEYS,
        "inner",
    )
    return stays.selectExpr(
        "encounter_num",
        "tval_char AS fab_fachabteilung",
        *(feature.name for feature in billing.STAY_FEATURES),
    )


def inpatient_procedures(cohort: DataFrame, facts: DataFrame) -> DataFrame:
    """Return billed procedures, with date and version per instance and laterality per code."""
    facts = facts.selectExpr("*", "substr(concept_cd, 5) AS ops_code")
    code_keys = (*_INSTANCE_KEYS, "ops_code")
    df = _select_cohort_facts(cohort, facts, codes.PROCEDURE)
    df = skew_safe_join(
        df,
        pivot_facts(facts, billing.PROCEDURE_FEATURES, _INSTANCE_KEYS),
        _INSTANCE_KEYS,
    )
    df = skew_safe_join(
        df, pivot_facts(facts, [billing.PROCEDURE_SIDE], code_keys), code_keys
    )
    return df.select(
        "encounter_num", "ops_code", "ops_datum", "ops_version", "ops_lokalisation"
    )


def _select_cohort_facts(
    cohort: DataFrame, facts: DataFrame, selector: FactSelector
) -> DataFrame:
    """Return facts matching the selector, repeated for each cohort row of their encounter."""
    selected = facts.filter(selector.condition)
    return skew_safe_join(
        selected, cohort.select("encounter_num"), ["encounter_num"], "inner"
    )
