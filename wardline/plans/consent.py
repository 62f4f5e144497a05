"""Identify encounters excluded from research by the consent register.

The register uses three pseudonym types: ``PAT`` for a patient, ``ENC`` for an encounter and
``BIL`` for its billing case. A single blocking entry that matches on pseudonym and type causes
exclusion, regardless of any other entries in the register.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardline.catalogue import codes
from wardline.functions.text import any_of, literal
from wardline.operators.grouping import aggregate
from wardline.operators.joins import skew_safe_join
from wardline.sources.warehouse import Warehouse

PAIR_KEYS = ("encounter_num", "patient_num")
"""Composite key for consent and cohort membership: an encounter and the patient on its facts."""


def get_encounter_patient_pairs(facts: DataFrame) -> DataFrame:
    """Return the distinct encounter-patient pairs in the facts."""
    return facts.select(*PAIR_KEYS).distinct()


def get_identifiers(warehouse: Warehouse) -> DataFrame:
    """Return all register lookup keys (``kind``, ``identifier``) per encounter-patient pair."""
    pairs = get_encounter_patient_pairs(warehouse.facts)
    patient_ids = skew_safe_join(
        pairs, _get_patient_pseudonyms(warehouse).distinct(), ["patient_num"], "inner"
    )
    encounter_ids = skew_safe_join(
        pairs,
        _get_encounter_pseudonyms(warehouse).distinct(),
        ["encounter_num"],
        "inner",
    )
    return patient_ids.unionByName(encounter_ids)


def blocked_patients(warehouse: Warehouse) -> DataFrame:
    """Return one row per blocked patient, with ``by_patient`` and ``patient_blocked_since``."""
    return aggregate(
        _get_blocked_pseudonyms(
            _get_patient_pseudonyms(warehouse), warehouse.consent_register
        ),
        ["patient_num"],
        by_patient="max(kind = 'PAT')",
        patient_blocked_since="min(since)",
    )


def get_blocked_encounters(warehouse: Warehouse) -> DataFrame:
    """Return one row per blocked encounter, with pseudonym type flags and earliest block date."""
    return aggregate(
        _get_blocked_pseudonyms(
            _get_encounter_pseudonyms(warehouse), warehouse.consent_register
        ),
        ["encounter_num"],
        by_encounter="max(kind = 'ENC')",
        by_billing="max(kind = 'BIL')",
        encounter_blocked_since="min(since)",
    )


def get_exclusions(pairs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return blocked pairs with a flag per pseudonym type and the earliest ``blocked_since``."""
    flagged = skew_safe_join(pairs, blocked_patients(warehouse), ["patient_num"])
    flagged = skew_safe_join(
        flagged, get_blocked_encounters(warehouse), ["encounter_num"]
    )
    flags = ("by_patient", "by_encounter", "by_billing")
    return flagged.filter(any_of(flags)).selectExpr(
        *PAIR_KEYS,
        *(f"{name} IS TRUE AS {name}" for name in flags),
        "least(patient_blocked_since, encounter_blocked_since) AS blocked_since",
    )


def get_permitted_encounters(warehouse: Warehouse) -> DataFrame:
    """Return encounters that have facts and no blocked encounter-patient pair."""
    flagged = skew_safe_join(
        get_encounter_patient_pairs(warehouse.facts),
        blocked_patients(warehouse),
        ["patient_num"],
    )
    return (
        aggregate(flagged, ["encounter_num"], blocked_patients="count(by_patient)")
        .filter("blocked_patients = 0")
        .join(get_blocked_encounters(warehouse), "encounter_num", "left_anti")
        .select("encounter_num")
    )


def exclude_blocked(
    df: DataFrame, patients: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Anti-join ``df`` against the given blocked patients and encounters."""
    df = skew_safe_join(
        df, patients.select("patient_num"), ["patient_num"], "left_anti"
    )
    return skew_safe_join(
        df, encounters.select("encounter_num"), ["encounter_num"], "left_anti"
    )


def _get_patient_pseudonyms(warehouse: Warehouse) -> DataFrame:
    return warehouse.patient_mapping.selectExpr(
        "patient_num", "'PAT' AS kind", "patient_ide AS identifier"
    )


def _get_encounter_pseudonyms(warehouse: Warehouse) -> DataFrame:
    encounter_pseudonyms = warehouse.encounter_mapping.selectExpr(
        "encounter_num", "'ENC' AS kind", "encounter_ide AS identifier"
    )
    billing_pseudonyms = (
        warehouse.facts.filter(codes.BILLING_PSEUDONYM.condition)
        .filter("tval_char IS NOT NULL")
        .selectExpr("encounter_num", "'BIL' AS kind", "tval_char AS identifier")
    )
    return encounter_pseudonyms.unionByName(billing_pseudonyms)


def _get_blocked_pseudonyms(pseudonyms: DataFrame, register: DataFrame) -> DataFrame:
    """Return pseudonyms that have a blocking entry, with the earliest entry date as ``since``."""
    is_blocking = any_of(
        f"study_id = {literal(study_id)} AND optinout = {literal(consent_status)}"
        for study_id, consent_status in codes.CONSENT_BLOCKING_ENTRIES
    )
    entries = register.filter(is_blocking).selectExpr(
        "pat_ref AS kind", "pat_psn AS identifier", "create_date"
    )
    join_keys = ["kind", "identifier"]
    return skew_safe_join(
        pseudonyms,
        aggregate(entries, join_keys, since="min(create_date)"),
        join_keys,
        "inner",
    )
