"""Reports and estimates, ready to run on a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.plans import requests
from wardline.plans.cohort import STANDARD_STUDY, Study
from wardline.plans.extract import (
    DEPARTMENT_STAYS_TABLE,
    ENCOUNTERS_TABLE,
    INPATIENT_CASES_TABLE,
    PROCEDURES_TABLE,
    Extract,
    Selection,
)
from wardline.reports import diagnoses, estimates, flow, inpatient, surveillance
from wardline.reports import study as study_report
from wardline.sources.store import open_store
from wardline.sources.warehouse import Warehouse


def cohort_baseline_table(
    spark: SparkSession, folder: str, study: Study = STANDARD_STUDY
) -> DataFrame:
    """Summarize a study cohort's baseline characteristics, overall and by admission status."""
    extract = Extract(Warehouse.in_folder(spark, folder), study)
    return study_report.build_baseline_table(
        extract.encounter_table(
            *study_report.BASELINE_CATEGORIES, *study_report.BASELINE_MEASURES
        ),
        inpatients=extract.cohort.filter("p21_aufnahmedatum IS NOT NULL"),
    )


def outcomes_by_triage(
    spark: SparkSession, folder: str, study: Study = STANDARD_STUDY
) -> DataFrame:
    """Summarize a study's admissions, intensive care and length of stay by triage level."""
    selection = Selection(
        tables=[
            ENCOUNTERS_TABLE,
            INPATIENT_CASES_TABLE,
            DEPARTMENT_STAYS_TABLE,
            PROCEDURES_TABLE,
        ],
        columns=["triagesystem", "triage"],
        case_columns=["aufnahmedatum", "entlassung_ts"],
    )
    tables = Extract(Warehouse.in_folder(spark, folder), study).tables(selection)
    return study_report.summarize_outcomes_by_triage(
        tables[ENCOUNTERS_TABLE],
        tables[INPATIENT_CASES_TABLE],
        tables[DEPARTMENT_STAYS_TABLE],
        tables[PROCEDURES_TABLE],
    )


def waiting_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute waiting times to triage, physician contact and therapy, by site and triage level."""
    warehouse = Warehouse.in_folder(spark, folder)
    return flow.compute_waiting_times(warehouse.facts, warehouse.visits)


def hourly_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Count the patients present in each emergency department at every full hour."""
    return flow.hourly_occupancy(Warehouse.in_folder(spark, folder).visits)


def return_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Find the patient's next visit after each departure and flag returns within 72 hours."""
    return flow.find_return_visits(Warehouse.in_folder(spark, folder).visits)


def department_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count inpatient transitions between departments."""
    return inpatient.count_department_transitions(
        Warehouse.in_folder(spark, folder).facts
    )


def procedure_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Match each billed procedure to the department stay during which it took place."""
    return inpatient.match_procedures_to_stays(Warehouse.in_folder(spark, folder).facts)


def diagnosis_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each encounter's primary emergency diagnosis with its billed main diagnosis."""
    return diagnoses.compute_diagnosis_agreement(
        Warehouse.in_folder(spark, folder).facts
    )


def top_diagnoses_by_complaint(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent emergency diagnosis categories per presenting complaint."""
    return diagnoses.rank_diagnoses_by_complaint(
        Warehouse.in_folder(spark, folder).facts
    )


def diagnosis_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent pairs of billed diagnosis categories and compute their lift."""
    return diagnoses.find_diagnosis_pairs(Warehouse.in_folder(spark, folder).facts)


def fever_weekly_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Count febrile visits per site and week, flagging rates far above the rolling baseline."""
    warehouse = Warehouse.in_folder(spark, folder)
    return surveillance.compute_weekly_fever_signal(warehouse.facts, warehouse.visits)


def approx_concept_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct encounters and patients per code for feasibility analysis."""
    return estimates.estimate_concept_counts(Warehouse.in_folder(spark, folder).facts)


def approx_vital_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of each vital sign per site."""
    warehouse = Warehouse.in_folder(spark, folder)
    return estimates.estimate_vital_quantiles(warehouse.facts, warehouse.visits)


def approx_site_patients(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write an HLL sketch per site and month, then roll them up into distinct patient estimates."""
    sketches = estimates.site_month_sketches(Warehouse.in_folder(spark, folder).visits)
    stored_sketches = open_store(spark, output).write(
        estimates.SITE_MONTH_SKETCHES_TABLE, sketches
    )
    return estimates.estimate_site_patients(stored_sketches)


def approx_request_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the patient overlap between each pair of study requests."""
    warehouse = Warehouse.in_folder(spark, folder)
    screened = requests.screen_requests(warehouse, warehouse.requests)
    return estimates.estimate_request_overlap(requests.get_request_members(screened))
