"""Purge records whose consent was withdrawn after they were extracted."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from wardline.functions.text import identifier
from wardline.jobs import backfill
from wardline.jobs.extract import EXTRACT_KIND, FACT_EXPORT_TABLE, RECORD_TYPE_COLUMN
from wardline.operators.grouping import aggregate, repeat_rows
from wardline.operators.joins import skew_safe_join
from wardline.plans import consent, extract
from wardline.plans.consent import PAIR_KEYS
from wardline.session import run_concurrently
from wardline.sources.delivery import list_delivered_tables
from wardline.sources.scratch import materialize
from wardline.sources.store import TableStore
from wardline.sources.warehouse import Warehouse
from wardline.streaming import consent_gate

REMOVAL_LOG_TABLE = "removal_log"

_TABLES_WITH_PATIENT_KEY = (extract.COHORT_TABLE, extract.ENCOUNTERS_TABLE)
_TABLES_DUPLICATED_PER_PATIENT = (
    extract.INPATIENT_DIAGNOSES_TABLE,
    extract.DEPARTMENT_STAYS_TABLE,
    extract.PROCEDURES_TABLE,
)

# Partition columns of the consent-filtered tables written by other jobs.
_PARTITION_COLUMN_BY_TABLE = {
    FACT_EXPORT_TABLE: RECORD_TYPE_COLUMN,
    backfill.TABLE: backfill.MONTH_COLUMN,
    consent_gate.RESEARCH_FACTS_TABLE: consent_gate.BATCH,
}


def list_purgeable_tables(store: TableStore) -> list[str]:
    """List the stored tables that contain consent-dependent rows and are subject to purging."""
    extract_tables = [
        name
        for name in list_delivered_tables(store, EXTRACT_KIND)
        if name != extract.ATTRITION_TABLE
    ]
    return [*extract_tables, *filter(store.exists, _PARTITION_COLUMN_BY_TABLE)]


def purge_withdrawn(warehouse: Warehouse, store: TableStore) -> DataFrame:
    """Delete all stored rows now blocked by the consent register and return the removal log.

    This covers extracts (any tables and format), fact exports, monthly backfills and the consent
    gate's output. The result is the same as if they had been built with the current register.
    Only the attrition counts still describe the original extract. An extract with only detail
    tables has no patient key, so every encounter with at least one blocked patient is removed.

    The log has one row per encounter-patient pair removed by any purge, with ``blocked_since``,
    whether the encounter has no remaining patients, and the number of emergency diagnoses removed.
    It contains no pseudonyms. Removals are logged before they are applied, so a later run can
    resume an interrupted purge.
    """
    tables = list_purgeable_tables(store)
    if not tables:
        raise FileNotFoundError(
            f"{store.folder.path} holds no table that can be purged"
        )
    for table in (REMOVAL_LOG_TABLE, *tables):
        store.holding(table).recover(table)
    log_store = store.holding(REMOVAL_LOG_TABLE)
    log_df = (
        log_store.read(REMOVAL_LOG_TABLE)
        if log_store.has_changes(REMOVAL_LOG_TABLE)
        else None
    )
    last_purge_id = (
        0 if log_df is None else log_df.selectExpr("coalesce(max(purge), 0)").first()[0]
    )
    if last_purge_id:
        _apply_removals(
            store,
            tables,
            log_df.filter(f"purge = {last_purge_id}"),
            f"purge-{last_purge_id}",
        )

    change_id = f"purge-{last_purge_id + 1}"
    removals_with_id = _compute_removals(warehouse, store, tables).selectExpr(
        "*", f"{last_purge_id + 1} AS purge"
    )
    removals = materialize(removals_with_id, "removals")
    has_removals = not removals.isEmpty()
    if log_df is None:
        log_store.write(REMOVAL_LOG_TABLE, removals)
        log_store.mark_done(REMOVAL_LOG_TABLE, "created")
    elif has_removals:
        log_store.rewrite(
            REMOVAL_LOG_TABLE, log_df.unionByName(removals), change=change_id
        )
    if has_removals:
        _apply_removals(store, tables, removals, change_id)
    return log_store.read(REMOVAL_LOG_TABLE, removals.schema).drop("purge")


def _compute_removals(
    warehouse: Warehouse, store: TableStore, tables: Sequence[str]
) -> DataFrame:
    membership_table = _find_membership_table(tables)
    extract_pairs = (
        _read(store, membership_table)
        if membership_table
        else _find_blocked_detail_pairs(warehouse, store, tables)
    )
    other_pair_dfs = [
        _read(store, table).select(*PAIR_KEYS)
        for table in tables
        if table in _PARTITION_COLUMN_BY_TABLE
    ]
    pairs = extract_pairs = extract_pairs.select(*PAIR_KEYS)
    if other_pair_dfs:
        pairs = materialize(
            reduce(DataFrame.union, other_pair_dfs, extract_pairs).distinct(), "pairs"
        )
    blocked_pairs = consent.get_exclusions(pairs, warehouse).select(
        *PAIR_KEYS, "blocked_since"
    )
    blocked_pairs = materialize(blocked_pairs, "blocked")

    affected_encounters = _find_affected_encounters(pairs, blocked_pairs)
    diagnosis_count_expr = "0L"
    if extract.EMERGENCY_DIAGNOSES_TABLE in tables:
        removed_encounters = _find_affected_encounters(
            extract_pairs, blocked_pairs
        ).filter("kept = 0")
        diagnoses = _read(store, extract.EMERGENCY_DIAGNOSES_TABLE)
        diagnosis_counts = aggregate(diagnoses, ["encounter_num"], n="count(1)")
        removed_counts = diagnosis_counts.join(
            removed_encounters, "encounter_num", "left_semi"
        )
        affected_encounters = affected_encounters.join(
            removed_counts, "encounter_num", "left"
        )
        diagnosis_count_expr = "coalesce(n, 0)"
    return skew_safe_join(
        blocked_pairs, affected_encounters, ["encounter_num"]
    ).selectExpr(
        *blocked_pairs.columns,
        "kept = 0 AS encounter_gone",
        f"{diagnosis_count_expr} AS diagnoses_removed",
    )


def _find_blocked_detail_pairs(
    warehouse: Warehouse, store: TableStore, tables: Sequence[str]
) -> DataFrame:
    """Return the blocked encounter-patient pairs for encounters in the detail tables."""
    detail_dfs = [
        _read(store, table) for table in tables if table in extract.DETAIL_TABLES
    ]
    pairs = consent.get_encounter_patient_pairs(warehouse.facts)
    if not detail_dfs:
        return pairs.limit(0)
    encounters = reduce(
        DataFrame.union, (df.select("encounter_num") for df in detail_dfs)
    )
    pairs = skew_safe_join(pairs, encounters.distinct(), ["encounter_num"], "left_semi")
    return materialize(consent.get_exclusions(pairs, warehouse), "pairs")


def _apply_removals(
    store: TableStore, tables: Sequence[str], removals: DataFrame, change_id: str
) -> None:
    """Apply logged removals to each table idempotently.

    The membership table is purged last because purging the detail tables depends on it.
    """
    if store.is_done(REMOVAL_LOG_TABLE, f"{change_id}-applied"):
        return
    removed_pairs = removals.select(*PAIR_KEYS)
    membership_table = _find_membership_table(tables)
    affected_encounters = _find_affected_encounters(
        _read(store, membership_table) if membership_table else removed_pairs,
        removed_pairs,
    )

    def purge_table(table: str) -> None:
        if store.is_done(table, change_id):
            return
        if table in _PARTITION_COLUMN_BY_TABLE:
            _purge_partitions(store.holding(table), table, removed_pairs)
            return
        df = _read(store, table)
        if table in _TABLES_DUPLICATED_PER_PATIENT:
            retained_df = _drop_removed_patient_copies(df, affected_encounters)
        elif table in extract.DETAIL_TABLES:
            retained_df = skew_safe_join(
                df,
                affected_encounters.filter("kept = 0"),
                ["encounter_num"],
                "left_anti",
            )
        else:
            retained_df = skew_safe_join(df, removed_pairs, PAIR_KEYS, "left_anti")
        store.holding(table).rewrite(table, retained_df, change=change_id)

    run_concurrently(
        store.spark,
        purge_table,
        [table for table in tables if table != membership_table],
    )
    if membership_table:
        purge_table(membership_table)
    store.mark_done(REMOVAL_LOG_TABLE, f"{change_id}-applied")


def _purge_partitions(store: TableStore, table: str, removed_pairs: DataFrame) -> None:
    """Rewrite only the partitions with rows to delete, preserving backfill completion markers."""
    partition_column = _PARTITION_COLUMN_BY_TABLE[table]
    df = store.read(table)
    if partition_column not in df.columns:
        return

    def purge_partition(partition: str) -> None:
        folder = store.folder / partition
        markers = [
            name
            for name in folder.names()
            if name.startswith(backfill.COMPLETION_MARKER_PREFIX)
        ]
        store.rewrite(
            partition,
            skew_safe_join(
                store.read(partition), removed_pairs, PAIR_KEYS, "left_anti"
            ),
        )
        for marker in markers:
            (folder / marker).touch()

    affected_partitions = (
        skew_safe_join(df, removed_pairs, PAIR_KEYS, "left_semi")
        .select(partition_column)
        .distinct()
        .collect()
    )
    run_concurrently(
        store.spark,
        purge_partition,
        [f"{table}/{partition_column}={value}" for (value,) in affected_partitions],
    )


def _find_membership_table(tables: Sequence[str]) -> str | None:
    """Return the name of the extract table that maps encounters to patients, if any."""
    return next((table for table in _TABLES_WITH_PATIENT_KEY if table in tables), None)


def _read(store: TableStore, table: str) -> DataFrame:
    return store.holding(table).read(table)


def _find_affected_encounters(cohort: DataFrame, removed_pairs: DataFrame) -> DataFrame:
    """Return encounters losing cohort rows, with counts before (``had``) and after (``kept``)."""
    flagged_df = cohort.join(
        removed_pairs.selectExpr(*PAIR_KEYS, "true AS goes"), list(PAIR_KEYS), "left"
    )
    counts = aggregate(
        flagged_df, ["encounter_num"], had="count(1)", kept="count_if(goes IS NULL)"
    )
    return counts.filter("kept < had")


def _drop_removed_patient_copies(
    df: DataFrame, affected_encounters: DataFrame
) -> DataFrame:
    """Drop the removed patients' copies of detail rows that are duplicated per patient."""
    shared_encounter_df = skew_safe_join(
        df, affected_encounters.filter("kept > 0"), ["encounter_num"], "inner"
    )
    retained_counts = aggregate(
        shared_encounter_df,
        list(map(identifier, df.columns)),
        times="count(1) DIV max(had) * max(kept)",
    )
    unaffected_df = skew_safe_join(
        df, affected_encounters, ["encounter_num"], "left_anti"
    )
    return unaffected_df.unionByName(repeat_rows(retained_counts, "times"))
