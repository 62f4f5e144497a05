"""Data quality checks, ready to run on a warehouse folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardline.plans.cohort import STANDARD_STUDY, Study
from wardline.plans.consent import PAIR_KEYS
from wardline.plans.extract import ENCOUNTERS_TABLE, Extract
from wardline.quality import consistency, currency, profiles, validation
from wardline.session import run_concurrently
from wardline.sources.scratch import materialize
from wardline.sources.store import open_store
from wardline.sources.warehouse import Warehouse


def warehouse_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the six star tables against their declared schemas and profile every column."""
    return profiles.profile_columns(Warehouse.in_folder(spark, folder).star_tables())


def fact_validation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each fact to the clean or quarantine partition and count violations per rule."""
    warehouse = Warehouse.in_folder(spark, folder)
    validated = validation.with_broken_rules(
        warehouse.facts, warehouse.visits, warehouse.patients
    )
    return validation.count_rule_violations(
        validation.write_validated(validated, open_store(spark, output))
    )


def conflicting_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Find encounters with conflicting values for a single-valued extract feature."""
    return consistency.find_conflicts(Warehouse.in_folder(spark, folder).facts)


def unlisted_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find fact codes missing from the concept hierarchy and suggest the likely intended code."""
    warehouse = Warehouse.in_folder(spark, folder)
    return consistency.find_unlisted_codes(warehouse.facts, warehouse.hierarchy)


def record_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare insurer, postcode and birth data between emergency and billing records, per site."""
    warehouse = Warehouse.in_folder(spark, folder)
    return consistency.compute_record_agreement(
        warehouse.facts, warehouse.visits, warehouse.patients
    )


def vital_unit_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each vital sign's units and value ranges, which the extract does not validate."""
    return profiles.profile_units(Warehouse.in_folder(spark, folder).facts)


def feature_completeness(
    spark: SparkSession, folder: str, study: Study = STANDARD_STUDY
) -> DataFrame:
    """Compute per-site completeness for each column of a study's wide encounter table."""
    warehouse = Warehouse.in_folder(spark, folder)
    return profiles.compute_completeness(
        Extract(warehouse, study).table(ENCOUNTERS_TABLE), warehouse.visits
    )


def small_cell_risk(
    spark: SparkSession, folder: str, study: Study = STANDARD_STUDY
) -> DataFrame:
    """Flag study rows at risk of re-identification by age band, sex and short postcode."""
    extract = Extract(Warehouse.in_folder(spark, folder), study)
    encounters = extract.encounter_table(*profiles.QUASI_IDENTIFIERS)
    return profiles.flag_small_cells(materialize(encounters, "cells"))


def load_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each site's load delay in days for emergency and billing records."""
    warehouse = Warehouse.in_folder(spark, folder)
    return currency.compute_load_delays(warehouse.facts, warehouse.visits)


def extract_changes(
    spark: SparkSession,
    folder: str,
    study: Study = STANDARD_STUDY,
    since: date | None = None,
) -> DataFrame:
    """Diff a study's encounter table against its snapshot as of ``since`` (default: study end).

    The result shows the effect of late-arriving facts and consent changes.
    """
    warehouse = Warehouse.in_folder(spark, folder)
    old, new = run_concurrently(
        spark,
        lambda snapshot: Extract(snapshot, study).table(ENCOUNTERS_TABLE),
        [warehouse.as_of(since or study.end), warehouse],
    )
    return currency.diff_tables(old, new, PAIR_KEYS)
