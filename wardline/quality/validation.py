"""Validate facts against data quality rules and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import bitsets
from wardline.functions.text import literal
from wardline.operators.grouping import aggregate, repeat_rows
from wardline.operators.joins import is_broadcast_enabled, skew_safe_join
from wardline.operators.selectors import BASE_ROW
from wardline.operators.sieves import with_bloom_filter_flag
from wardline.plans.consent import PAIR_KEYS
from wardline.session import prepare_unsorted_write
from wardline.sources.scratch import materialize
from wardline.sources.store import TableStore

VALIDATED_FACTS_TABLE = "validated_facts"

# Maps each rule name to the SQL predicate that is true when a row violates it.
RULES = {
    "no_visit": "no_visit",
    "no_patient": "no_patient",
    "other_patient": "other_patient",
    "no_start": "start_date IS NULL",
    "ends_before_start": "end_date < start_date",
    "no_base_row": "no_base_row",
    "repeated": "repeated",
}
CLEAN = "clean"

_GROUP_KEYS = ("encounter_num", "concept_cd", "provider_id", "instance_num")
_IS_QUALIFIER = f"modifier_cd <> {literal(BASE_ROW)}"
_NO_BASE_ROW = f"min({_IS_QUALIFIER})"
_MAX_BROADCAST_ENCOUNTERS = 1_000_000
_SCREENED_ROWS_PER_TASK = 1_000_000


def with_broken_rules(
    facts: DataFrame,
    visits: DataFrame,
    patients: DataFrame,
    max_task_rows: int = 250_000,
) -> DataFrame:
    """Return every input row exactly once, with the rules it violates in ``broken_rules``.

    Referential integrity is checked once per (encounter, patient) pair, and group rules on a
    narrow projection. Only suspect facts are then shuffled as full rows, once, by encounter; if
    broadcast joins are disabled, all facts are. Encounters with more than ``max_task_rows`` facts
    are instead validated with distributed aggregations and joins, with the same result.
    """
    pairs = materialize(
        _find_invalid_or_hot_pairs(facts, visits, patients, max_task_rows), "pairs"
    )
    if is_broadcast_enabled(facts.sparkSession):
        suspect_facts, remaining_facts = _split_suspect_facts(facts, pairs)
        flagged = _flag_violations(suspect_facts, pairs).unionByName(
            remaining_facts, allowMissingColumns=True
        )
    else:
        flagged = _flag_violations(facts, pairs)
    violations_sql = ", ".join(
        f"if({predicate}, {literal(rule)}, '')" for rule, predicate in RULES.items()
    )
    return flagged.selectExpr(
        *facts.columns, f"array_remove(array({violations_sql}), '') AS broken_rules"
    )


def write_validated(validated: DataFrame, store: TableStore) -> DataFrame:
    """Write the ``status=clean`` and ``status=quarantine`` partitions in one pass and read both."""
    status_sql = f"if(size(broken_rules) = 0, {literal(CLEAN)}, 'quarantine') AS status"
    with_status = prepare_unsorted_write(
        validated.selectExpr("*", status_sql), folders=2
    )
    return store.write(VALIDATED_FACTS_TABLE, with_status, partition_by="status")


def count_rule_violations(validated: DataFrame) -> DataFrame:
    """Count the violating facts and their encounters per rule, plus a row for clean facts."""
    predicates = {
        rule: f"array_contains(broken_rules, {literal(rule)})" for rule in RULES
    }
    predicates[CLEAN] = "size(broken_rules) = 0"
    per_encounter = aggregate(
        validated,
        ["encounter_num"],
        **{rule: f"count_if({predicate})" for rule, predicate in predicates.items()},
    )
    stack_args = ", ".join(
        f"{literal(rule)}, coalesce(sum({rule}), 0), count_if({rule} > 0)"
        for rule in predicates
    )
    return per_encounter.selectExpr(
        f"stack({len(predicates)}, {stack_args}) AS (rule, fact_rows, encounters)"
    )


def _split_suspect_facts(
    facts: DataFrame, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split facts into complete groups that may violate a key or group rule, and the rest."""
    parallelism = facts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, -(-facts.count() // _SCREENED_ROWS_PER_TASK))
    flagged = with_bloom_filter_flag(facts, pairs, ["encounter_num"], "doubtful_keys")
    # Hot encounters are already flagged and filtered out here, so they cannot skew a partition.
    suspect_groups = materialize(
        _find_suspect_groups(flagged.filter("NOT doubtful_keys"), num_partitions),
        "groups",
    )
    flagged = with_bloom_filter_flag(
        flagged, suspect_groups, _GROUP_KEYS, "doubtful_group"
    )
    is_suspect = F.expr("doubtful_keys OR doubtful_group")
    return flagged.filter(is_suspect).select(facts.columns), flagged.filter(
        ~is_suspect
    ).select(facts.columns)


def _find_suspect_groups(facts: DataFrame, num_partitions: int) -> DataFrame:
    """Return the keys of groups that have no base row or may contain duplicates.

    Each fact's content hash sets one bit in its group's 64-bit mask. Duplicates set the same bit,
    so a group with as many set bits as facts has none. Hash collisions only cause false positives.
    """
    content_sql = ", ".join(
        column for column in facts.columns if column != "import_date"
    )
    projected = facts.selectExpr(
        *_GROUP_KEYS,
        f"{_IS_QUALIFIER} AS is_qualifier",
        f"tinyint(xxhash64({content_sql}) & 63) AS slot",
    )
    # Most groups contain a single fact, so map-side aggregation would only waste memory.
    groups = aggregate(
        projected.repartition(num_partitions, "encounter_num"),
        _GROUP_KEYS,
        no_base_row="min(is_qualifier)",
        may_repeat=f"bit_count(bit_or({bitsets.bit_mask('slot')})) < count(1)",
    )
    return groups.filter("no_base_row OR may_repeat").select(*_GROUP_KEYS)


def _flag_violations(facts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add a flag for each key and group rule. ``facts`` must contain complete groups."""
    encounter_flags = aggregate(
        pairs,
        ["encounter_num"],
        is_hot="max(is_hot)",
        no_visit="max(no_visit)",
        registered_patient="max(registered_patient)",
        unknown_patients="collect_set(patient_num) FILTER (WHERE no_patient AND NOT is_hot)",
    )
    # There is at most one hot encounter per max_task_rows facts.
    hot_keys = pairs.filter("is_hot").select("encounter_num").distinct()
    hot_key_count = hot_keys.count()
    if hot_key_count:
        hot_keys = (
            F.broadcast(hot_keys)
            if hot_key_count <= _MAX_BROADCAST_ENCOUNTERS
            else hot_keys
        )
        hot_facts = materialize(
            skew_safe_join(facts, hot_keys, ["encounter_num"], "left_semi"), "hot-facts"
        )
        flagged = _flag_violations_by_sort(
            skew_safe_join(facts, hot_keys, ["encounter_num"], "left_anti"),
            encounter_flags,
        )
        return flagged.unionByName(
            _flag_violations_by_join(hot_facts, pairs), allowMissingColumns=True
        )
    return _flag_violations_by_sort(facts, encounter_flags)


def _flag_violations_by_sort(facts: DataFrame, encounter_flags: DataFrame) -> DataFrame:
    """Flag violations using a window that makes duplicates adjacent and reuses the join shuffle."""
    content_sql = ", ".join(
        c for c in facts.columns if c not in (*_GROUP_KEYS, "import_date")
    )
    window_spec = f"PARTITION BY {', '.join(_GROUP_KEYS)} ORDER BY {content_sql}, import_date NULLS LAST"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return facts.join(encounter_flags, "encounter_num", "left").selectExpr(
        *facts.columns,
        "no_visit",
        "array_contains(unknown_patients, patient_num) AS no_patient",
        "registered_patient <> patient_num AS other_patient",
        f"{_NO_BASE_ROW} OVER ({window_spec} {unbounded_frame}) AS no_base_row",
        f"struct({content_sql}) <=> lag(struct({content_sql})) OVER ({window_spec}) AS repeated",
    )


def _flag_violations_by_join(facts: DataFrame, pairs: DataFrame) -> DataFrame:
    orphan_groups = aggregate(facts, _GROUP_KEYS, no_base_row=_NO_BASE_ROW).filter(
        "no_base_row"
    )
    return skew_safe_join(
        skew_safe_join(_flag_duplicates(facts), orphan_groups, _GROUP_KEYS),
        pairs,
        PAIR_KEYS,
    )


def _flag_duplicates(facts: DataFrame) -> DataFrame:
    """Flag duplicates, ignoring ``import_date`` and leaving one earliest-imported row unflagged."""
    content_columns = [column for column in facts.columns if column != "import_date"]
    deduplicated = aggregate(
        facts, content_columns, first_import="min(import_date)", copies="count(1)"
    )
    duplicates = skew_safe_join(
        facts, deduplicated.filter("copies > 1"), content_columns, "inner"
    )
    duplicate_counts = aggregate(
        duplicates,
        facts.columns,
        times="count(1) - max(int(import_date <=> first_import))",
    )
    return deduplicated.selectExpr(
        *content_columns, "first_import AS import_date", "false AS repeated"
    ).unionByName(
        repeat_rows(duplicate_counts, "times").selectExpr("*", "true AS repeated")
    )


def _find_invalid_or_hot_pairs(
    facts: DataFrame, visits: DataFrame, patients: DataFrame, max_task_rows: int
) -> DataFrame:
    """Find (encounter, patient) pairs that violate a key rule or belong to a hot encounter."""
    visit_patients = visits.selectExpr(
        "encounter_num", "patient_num AS registered_patient"
    )
    known_patients = patients.selectExpr("patient_num", "true AS is_known")
    pairs = aggregate(facts, PAIR_KEYS, n="count(1)")
    encounters = aggregate(
        pairs, ["encounter_num"], is_hot=f"sum(n) > {max_task_rows:d}"
    )
    pairs = skew_safe_join(
        pairs,
        encounters.join(visit_patients, "encounter_num", "left"),
        ["encounter_num"],
    )
    return (
        skew_safe_join(pairs, known_patients, ["patient_num"])
        .selectExpr(
            "*",
            "registered_patient IS NULL AS no_visit",
            "is_known IS NULL AS no_patient",
            "registered_patient <> patient_num AS other_patient",
        )
        .filter("is_hot OR no_visit OR no_patient OR other_patient")
    )
