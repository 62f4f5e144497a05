"""Export a study's tables and raw facts to storage."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame

from wardline.catalogue import codes
from wardline.functions.text import contains_ignoring_case, literal
from wardline.operators.joins import skew_safe_join
from wardline.operators.sieves import filter_by_keys
from wardline.plans.cohort import STANDARD_STUDY, Study
from wardline.plans.consent import PAIR_KEYS, get_encounter_patient_pairs
from wardline.plans.extract import FULL_SELECTION, Extract, Selection
from wardline.session import prepare_unsorted_write
from wardline.sources.delivery import deliver, list_delivered_tables
from wardline.sources.scratch import materialize
from wardline.sources.store import TableStore
from wardline.sources.warehouse import Warehouse

EXTRACT_KIND = "cohort extract"
FACT_EXPORT_TABLE = "cohort_facts"
RECORD_TYPE_COLUMN = "record"


def write_extract(
    warehouse: Warehouse,
    store: TableStore,
    study: Study = STANDARD_STUDY,
    selection: Selection = FULL_SELECTION,
) -> dict[str, DataFrame]:
    """Write the selected tables, replacing any previous extract, and return the stored tables.

    The tables contain no pseudonyms or consent markers. The manifest records the requested study
    and selection; see :func:`wardline.sources.delivery.deliver`.
    """
    tables = Extract(warehouse, study).tables(selection)
    return deliver(
        store, EXTRACT_KIND, tables, study=asdict(study), selection=asdict(selection)
    )


def read_extract(store: TableStore) -> dict[str, DataFrame]:
    """Read an extract's tables in any storage format. Return an empty dict if there are none."""
    return {
        name: store.holding(name).read(name)
        for name in list_delivered_tables(store, EXTRACT_KIND)
    }


def summarize_extract(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the column, row and distinct encounter counts for each table."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        has_encounter_key = "encounter_num" in df.columns
        encounter_count_expr = (
            "count(DISTINCT encounter_num)" if has_encounter_key else "bigint(NULL)"
        )
        return df.selectExpr(
            f"{literal(name)} AS table_name",
            f"{len(df.columns)} AS column_count",
            "count(1) AS row_count",
            f"{encounter_count_expr} AS encounters",
        )

    return reduce(
        DataFrame.unionByName,
        (summarize_table(name, df) for name, df in tables.items()),
    )


def export_facts(
    warehouse: Warehouse, store: TableStore, study: Study = STANDARD_STUDY
) -> DataFrame:
    """Write the raw facts for the cohort's encounter-patient pairs and return the stored table.

    Facts with a billing pseudonym are excluded, regardless of their code's case or padding. The
    output is partitioned by record type into ``record=emergency`` and ``record=billing``.
    """
    extract = Extract(warehouse, study)
    has_pseudonym = contains_ignoring_case("concept_cd", codes.BILLING_PSEUDONYM_PREFIX)
    facts = _filter_cohort_facts(extract.cohort, extract.facts)
    export_df = facts.filter(f"NOT {has_pseudonym}").selectExpr(
        "*", f"{codes.RECORD_TYPE} AS {RECORD_TYPE_COLUMN}"
    )
    export_df = prepare_unsorted_write(export_df, folders=3)
    return store.write(
        FACT_EXPORT_TABLE, export_df, partition_by=RECORD_TYPE_COLUMN
    ).drop(RECORD_TYPE_COLUMN)


def _filter_cohort_facts(cohort: DataFrame, facts: DataFrame) -> DataFrame:
    """Filter facts to cohort encounters, dropping encounter-patient pairs not in the cohort.

    There are far fewer unmatched pairs than cohort pairs, so Spark can usually broadcast them
    for the anti join.
    """
    facts = filter_by_keys(facts, cohort, "encounter_num")
    unmatched_pairs = skew_safe_join(
        get_encounter_patient_pairs(facts),
        cohort.select(*PAIR_KEYS),
        PAIR_KEYS,
        "left_anti",
    )
    return skew_safe_join(
        facts, materialize(unmatched_pairs, "strays"), PAIR_KEYS, "left_anti"
    )
