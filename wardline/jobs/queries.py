"""Entry points for running the batch jobs on a warehouse folder.

Each returns its stored output or a summary of it. If ``output`` is omitted, tables are written to
scratch space and exist only for the lifetime of the Spark application.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from wardline.jobs.backfill import MonthlyBackfill, summarize_by_month
from wardline.jobs.extract import export_facts, summarize_extract, write_extract
from wardline.jobs.refresh import IncrementalEncounterTable, filter_by_import_date
from wardline.jobs.release import StudyKey, build_linkage_table, release_extract
from wardline.plans.cohort import STANDARD_STUDY, Study
from wardline.plans.extract import DETAIL_TABLES, ENCOUNTERS_TABLE, Selection
from wardline.sources.store import open_store
from wardline.sources.warehouse import Warehouse

CARDIORESPIRATORY_STUDY = Study(
    start=date(2023, 1, 1),
    criteria=["diagnosis"],
    diagnosis_patterns=["ICD10GM:I%", "ICD10GM:J%", "ICD10GM:R%"],
)
"""Visits with a circulatory, respiratory or symptom diagnosis, for patients of any age."""

LOAD_CUTOFFS = (date(2023, 7, 1), date(2024, 7, 1))

# This key is not secret, so use it only for releases that stay in scratch space.
_DEMO_KEY = "a key for trial runs"


def cohort_extract_job(
    spark: SparkSession,
    folder: str,
    study: Study = STANDARD_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Store all eight tables of a study and report the size of each."""
    warehouse = Warehouse.in_folder(spark, folder)
    return summarize_extract(write_extract(warehouse, open_store(spark, output), study))


def extract_configured(
    spark: SparkSession,
    folder: str,
    study: Study = CARDIORESPIRATORY_STUDY,
    columns: Sequence[str] = ("altersgruppe", "triage", "kerntemperatur", "verbleib"),
    output: str | None = None,
) -> DataFrame:
    """Store only the encounter table, using custom study criteria and columns."""
    selection = Selection(tables=[ENCOUNTERS_TABLE], columns=columns)
    warehouse = Warehouse.in_folder(spark, folder)
    return write_extract(warehouse, open_store(spark, output), study, selection)[
        ENCOUNTERS_TABLE
    ]


def cohort_fact_export(
    spark: SparkSession,
    folder: str,
    study: Study = STANDARD_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Store all raw facts of a study's cohort, without billing pseudonyms."""
    return export_facts(
        Warehouse.in_folder(spark, folder), open_store(spark, output), study
    )


def extract_release_job(
    spark: SparkSession,
    folder: str,
    study: Study = STANDARD_STUDY,
    study_key: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Release six de-identified analysis tables and return the data owner's linkage table."""
    if output and not study_key:
        raise ValueError("a release to an output folder needs a secret study key")
    key = StudyKey(study_key or _DEMO_KEY)
    selection = Selection([ENCOUNTERS_TABLE, *DETAIL_TABLES])
    extract = write_extract(
        Warehouse.in_folder(spark, folder), open_store(spark), study, selection
    )
    release = release_extract(extract, key, open_store(spark, output))
    return build_linkage_table(extract[ENCOUNTERS_TABLE], key, release)


def extract_incremental_refresh(
    spark: SparkSession,
    folder: str,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Incrementally upsert facts into the encounter table. Each cutoff starts a new load."""
    table = IncrementalEncounterTable(open_store(spark, output))
    facts = Warehouse.in_folder(spark, folder).facts
    for load_id, (since, before) in enumerate(
        pairwise([None, *sorted(cutoffs), None]), 1
    ):
        table.merge(filter_by_import_date(facts, since, before), load_id)
    return table.read()


def extract_monthly_backfill(
    spark: SparkSession,
    folder: str,
    study: Study = STANDARD_STUDY,
    cutoffs: Sequence[date] = (date(2022, 12, 31),),
    output: str | None = None,
) -> DataFrame:
    """Backfill the encounter table by month, with one run per cutoff and one for the remainder."""
    backfill = MonthlyBackfill(
        Warehouse.in_folder(spark, folder), open_store(spark, output), study
    )
    for cutoff in (*cutoffs, None):
        backfill.run(until=cutoff)
    return summarize_by_month(backfill.read())
