"""Check facts for consistency with each other and with the code catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardline.catalogue import billing, emergency
from wardline.catalogue.groups import SITE
from wardline.functions.numbers import safe_divide
from wardline.functions.text import ascii_lower, literal
from wardline.operators.grouping import aggregate
from wardline.operators.joins import skew_safe_join
from wardline.operators.pivot import Feature
from wardline.operators.selectors import select_facts
from wardline.plans.encounters import with_features

SINGLE_VALUED_FEATURES = emergency.features(
    "cedis", "triage", "transport", "zuweisung", "isolation_status"
)

# Fields present in both records, mapped to (emergency expression, billing expression).
_SHARED_FIELDS = {
    "insurer": ("iknr", "billed_iknr"),
    "postcode": ("plz", "zipcode"),
    "birth_year": ("year(birth_date)", "geburtsjahr"),
}


def find_conflicts(
    facts: DataFrame, features: Sequence[Feature] = SINGLE_VALUED_FEATURES
) -> DataFrame:
    """Find encounters with multiple distinct codes for a single-valued feature.

    ``tied_in_time`` is true if the latest facts also conflict, so recency cannot break the tie.
    """
    stack_args = ", ".join(f"{literal(f.name)}, {f.facts.condition}" for f in features)
    feature_facts = (
        select_facts(facts, [feature.facts for feature in features])
        .selectExpr("*", f"stack({len(features)}, {stack_args}) AS (feature, applies)")
        .filter("applies")
    )
    keys = ["encounter_num", "feature"]
    per_code = aggregate(
        feature_facts, [*keys, "concept_cd"], facts="count(1)", latest="max(start_date)"
    )
    per_timestamp = aggregate(
        per_code, [*keys, "latest"], facts="sum(facts)", codes="count(1)"
    )
    return aggregate(
        per_timestamp,
        keys,
        fact_rows="sum(facts)",
        distinct_codes="sum(codes)",
        tied_in_time="coalesce(max_by(codes, latest), max(codes)) > 1",
    ).filter("distinct_codes > 1")


def find_unlisted_codes(facts: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Find fact codes missing from the catalogue and suggest a catalogue code where possible.

    Suggestions are matched after trimming surrounding spaces and lowercasing ASCII letters.
    """
    catalogue_codes = hierarchy.select("concept_cd").distinct()
    unlisted = aggregate(
        skew_safe_join(facts, catalogue_codes, ["concept_cd"], "left_anti"),
        ["concept_cd"],
        fact_rows="count(1)",
        encounters="count(DISTINCT encounter_num)",
        first_import="min(import_date)",
    )
    normalized_code = f"{ascii_lower('trim(concept_cd)')} AS plain_form"
    suggestions = aggregate(
        hierarchy.selectExpr("concept_cd", normalized_code),
        ["plain_form"],
        suggestion="min(concept_cd)",
    )
    joined = skew_safe_join(
        unlisted.selectExpr("*", normalized_code), suggestions, ["plain_form"]
    )
    return joined.drop("plain_form")


def compute_record_agreement(
    facts: DataFrame, visits: DataFrame, patients: DataFrame
) -> DataFrame:
    """Compute agreement rates between emergency and billing records per site and shared field."""
    features = [
        *emergency.features("iknr", "plz"),
        billing.CASE_FEATURES["iknr"].named("billed_iknr"),
        billing.CASE_FEATURES["zipcode"],
        billing.CASE_FEATURES["geburtsjahr"],
    ]
    df = skew_safe_join(
        with_features(visits, facts, features), patients, ["patient_num"]
    )
    stack_args = ", ".join(
        f"{literal(field)}, {ed_expr} = {billing_expr}"
        for field, (ed_expr, billing_expr) in _SHARED_FIELDS.items()
    )
    comparisons = df.selectExpr(
        f"{SITE} AS site",
        f"stack({len(_SHARED_FIELDS)}, {stack_args}) AS (field, agrees)",
    )
    counts = aggregate(
        comparisons,
        ["site", "field"],
        compared="count(agrees)",
        agreeing="count_if(agrees)",
    )
    return counts.selectExpr("*", f"{safe_divide('agreeing', 'compared')} AS share")
