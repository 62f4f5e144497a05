"""Patient identity resolution: patient numbers that share a pseudonym belong to the same person.

Patient numbers are never linked pairwise, so a placeholder pseudonym shared by thousands of them
adds only one edge per patient number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardline.operators.graphs import find_component_roots, find_nearest_sources
from wardline.operators.grouping import aggregate
from wardline.operators.joins import skew_safe_join


def build_identity_clusters(mapping: DataFrame) -> DataFrame:
    """Return each mapped patient number with its cluster's smallest patient number and size."""
    edges = _find_shared_pseudonyms(mapping).selectExpr(
        "patient_num AS node", "first_holder AS other"
    )
    roots = find_component_roots(edges).toDF("patient_num", "root")
    patients = (
        mapping.select("patient_num")
        .distinct()
        .join(roots, "patient_num", "left")
        .selectExpr("patient_num", "coalesce(root, patient_num) AS root")
    )
    return skew_safe_join(
        patients, aggregate(roots, ["root"], others="count(1)"), ["root"]
    ).selectExpr(
        "patient_num", "root AS person_num", "1 + coalesce(others, 0) AS cluster_size"
    )


def find_patients_linked_to_blocked(
    mapping: DataFrame, blocked_patients: DataFrame
) -> DataFrame:
    """Return the blocked patient numbers and all numbers transitively linked to them.

    ``hops`` is the distance to the nearest blocked patient number, and ``blocked_via`` is that
    number (the smallest, if several are equally near).
    """
    # The graph is bipartite (patients and pseudonyms), so one hop between patients is two edges.
    # Pseudonyms shared by the same two patients collapse into one node, so chains of such pairs
    # do not branch.
    patient_node = "struct(patient_num, string(NULL) AS link)"
    link_key = (
        "if(holders = 2, concat_ws(' ', first_holder, last_holder), '=' || patient_ide)"
    )
    pseudonym_node = f"struct(bigint(NULL) AS patient_num, {link_key} AS link)"
    edges = _find_shared_pseudonyms(mapping).selectExpr(
        f"{patient_node} AS node", f"{pseudonym_node} AS other"
    )
    reachable = find_nearest_sources(
        edges, blocked_patients.selectExpr(f"{patient_node} AS node")
    )
    return reachable.filter("node.patient_num IS NOT NULL").selectExpr(
        "node.patient_num AS patient_num",
        "int(distance DIV 2) AS hops",
        "source.patient_num AS blocked_via",
    )


def find_linked_encounters(
    encounter_patient_pairs: DataFrame,
    linked_patients: DataFrame,
    blocked_encounters: DataFrame,
) -> DataFrame:
    """Return the encounters of the linked patient numbers.

    ``slips_through`` is true when neither the patient number nor the encounter is directly blocked.
    """
    encounters = skew_safe_join(
        encounter_patient_pairs, linked_patients, ["patient_num"], "inner"
    )
    return skew_safe_join(encounters, blocked_encounters, ["encounter_num"]).selectExpr(
        *encounters.columns, "hops > 0 AND by_encounter IS NULL AS slips_through"
    )


def _find_shared_pseudonyms(mapping: DataFrame) -> DataFrame:
    """Return the mapping rows whose pseudonym is shared by several patient numbers.

    Adds their count (``holders``), minimum (``first_holder``) and maximum (``last_holder``).
    """
    pseudonym_stats = aggregate(
        mapping.distinct(),
        ["patient_ide"],
        holders="count(1)",
        first_holder="min(patient_num)",
        last_holder="max(patient_num)",
    )
    return skew_safe_join(
        mapping, pseudonym_stats.filter("holders > 1"), ["patient_ide"], "inner"
    )
