"""Patient identity and concept hierarchy queries that run on a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.masterdata import concepts, identity
from wardline.plans import consent
from wardline.sources.warehouse import Warehouse


def patient_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the patient numbers that belong to the same person, based on shared pseudonyms."""
    return identity.build_identity_clusters(
        Warehouse.in_folder(spark, folder).patient_mapping
    )


def consent_linked_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Trace consent blocks to each person's other patient numbers, which extracts don't exclude."""
    warehouse = Warehouse.in_folder(spark, folder)
    blocked_patients = consent.blocked_patients(warehouse)
    return identity.find_patients_linked_to_blocked(
        warehouse.patient_mapping, blocked_patients
    )


def consent_linked_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Return all encounters of people with a consent block.

    Encounters that bypass the block under another patient number are flagged.
    """
    warehouse = Warehouse.in_folder(spark, folder)
    return identity.find_linked_encounters(
        consent.get_encounter_patient_pairs(warehouse.facts),
        identity.find_patients_linked_to_blocked(
            warehouse.patient_mapping, consent.blocked_patients(warehouse)
        ),
        consent.get_blocked_encounters(warehouse),
    )


def concept_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Build the hierarchy's closure table, so a study can select all of a group's descendants."""
    return concepts.compute_ancestor_closure(
        Warehouse.in_folder(spark, folder).hierarchy
    )


def concept_rollup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count facts, encounters and patients for every node, including all descendant codes."""
    warehouse = Warehouse.in_folder(spark, folder)
    return concepts.compute_rollup_counts(warehouse.facts, warehouse.hierarchy)
