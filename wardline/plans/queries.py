"""Query entry points that build cohorts and analysis tables from a warehouse folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wardline.catalogue import emergency
from wardline.operators.pivot import Feature
from wardline.plans import cohort, consent, encounters, extract, requests
from wardline.plans.cohort import STANDARD_STUDY, Study
from wardline.plans.extract import Extract
from wardline.sources.warehouse import Warehouse


def encounter_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Return every pseudonym that can identify an encounter in the consent register."""
    return consent.get_identifiers(Warehouse.in_folder(spark, folder))


def consent_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Return encounters excluded from research, flagged by the pseudonym types that block them."""
    warehouse = Warehouse.in_folder(spark, folder)
    return consent.get_exclusions(
        consent.get_encounter_patient_pairs(warehouse.facts), warehouse
    ).drop("blocked_since")


def cohort_base(
    spark: SparkSession, folder: str, study: Study = STANDARD_STUDY
) -> DataFrame:
    """Return encounters in the study period with age, sex, visit times and inpatient admission."""
    return _get_candidates(Warehouse.in_folder(spark, folder), study)


def study_cohort(
    spark: SparkSession, folder: str, study: Study = STANDARD_STUDY
) -> DataFrame:
    """Return encounters that pass the consent check and the study's age and code criteria."""
    return cohort.members(
        cohort.screen_candidates(Warehouse.in_folder(spark, folder), study)
    )


def cohort_attrition(
    spark: SparkSession, folder: str, study: Study = STANDARD_STUDY
) -> DataFrame:
    """Count the total and billed encounters remaining after each criterion."""
    return cohort.compute_attrition(
        cohort.screen_candidates(Warehouse.in_folder(spark, folder), study)
    )


def cohort_criteria_flags(
    spark: SparkSession, folder: str, study: Study = STANDARD_STUDY
) -> DataFrame:
    """Return each candidate's criterion flags and first failed criterion."""
    return cohort.explain_removals(
        cohort.screen_candidates(Warehouse.in_folder(spark, folder), study)
    )


def request_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Build each study request's cohort from its date range, minimum age and code patterns."""
    warehouse = Warehouse.in_folder(spark, folder)
    return requests.get_request_members(
        requests.screen_requests(warehouse, warehouse.requests)
    )


def request_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Return attrition counts per study request and step, for assessing feasibility."""
    warehouse = Warehouse.in_folder(spark, folder)
    screened = requests.screen_requests(warehouse, warehouse.requests)
    return requests.compute_request_attrition(screened, warehouse.requests)


def encounter_table(
    spark: SparkSession, folder: str, study: Study = STANDARD_STUDY
) -> DataFrame:
    """Return the cohort's emergency records as a wide table with 74 columns per encounter."""
    return Extract(Warehouse.in_folder(spark, folder), study).table(
        extract.ENCOUNTERS_TABLE
    )


def ed_diagnoses(
    spark: SparkSession, folder: str, study: Study = STANDARD_STUDY
) -> DataFrame:
    """Return the cohort's emergency diagnoses with their primary flag and certainty."""
    return Extract(Warehouse.in_folder(spark, folder), study).table(
        extract.EMERGENCY_DIAGNOSES_TABLE
    )


def inpatient_diagnoses(
    spark: SparkSession, folder: str, study: Study = STANDARD_STUDY
) -> DataFrame:
    """Return the cohort's billed diagnoses with type, ICD version, certainty and laterality."""
    return Extract(Warehouse.in_folder(spark, folder), study).table(
        extract.INPATIENT_DIAGNOSES_TABLE
    )


def inpatient_cases(
    spark: SparkSession, folder: str, study: Study = STANDARD_STUDY
) -> DataFrame:
    """Return the cohort's inpatient cases, from admission to discharge."""
    return Extract(Warehouse.in_folder(spark, folder), study).table(
        extract.INPATIENT_CASES_TABLE
    )


def department_stays(
    spark: SparkSession, folder: str, study: Study = STANDARD_STUDY
) -> DataFrame:
    """Return the cohort's department stays with their timestamps and intensive care flag."""
    return Extract(Warehouse.in_folder(spark, folder), study).table(
        extract.DEPARTMENT_STAYS_TABLE
    )


def inpatient_procedures(
    spark: SparkSession, folder: str, study: Study = STANDARD_STUDY
) -> DataFrame:
    """Return the cohort's billed procedures with date, catalogue version and laterality."""
    return Extract(Warehouse.in_folder(spark, folder), study).table(
        extract.PROCEDURES_TABLE
    )


def enc_demographics(
    spark: SparkSession,
    folder: str,
    study: Study = STANDARD_STUDY,
    ordered: bool = False,
) -> DataFrame:
    """Return each candidate's sex, visit times and age band, optionally sorted by encounter."""
    warehouse = Warehouse.in_folder(spark, folder)
    df = encounters.encounter_table(
        _get_candidates(warehouse, study),
        warehouse.facts,
        list(encounters.DEMOGRAPHICS),
    )
    return df.orderBy("encounter_num") if ordered else df


def enc_insurer_postcode(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit's insurer, postcode and truncated postcode from the emergency record."""
    return _build_visit_features(spark, folder, emergency.INSURER_AND_POSTCODE)


def enc_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit's referral source and mode of arrival."""
    return _build_visit_features(spark, folder, emergency.ARRIVAL)


def enc_complaint(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit's complaint code, free-text complaint and symptom duration."""
    return _build_visit_features(spark, folder, emergency.COMPLAINT)


def enc_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit's triage level and triage system."""
    return _build_visit_features(spark, folder, emergency.TRIAGE)


def enc_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit's latest readings of the six vital signs."""
    return _build_visit_features(spark, folder, emergency.VITALS)


def enc_neuro_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit's coma scale score, its three subscores and integer disability score."""
    return _build_visit_features(
        spark, folder, [*emergency.COMA_SCALE, *emergency.DISABILITY]
    )


def enc_pupils(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit's pupil size and reaction for each eye."""
    return _build_visit_features(spark, folder, emergency.PUPILS)


def enc_isolation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit's isolation status and reason."""
    return _build_visit_features(spark, folder, emergency.ISOLATION)


def enc_pathogens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit's confirmed, suspected and ruled-out resistant pathogens."""
    return _build_visit_features(spark, folder, emergency.PATHOGENS)


def enc_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit's status and timestamp for 15 laboratory and imaging examinations."""
    return _build_visit_features(spark, folder, emergency.EXAMINATIONS)


def enc_disposition(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit's discharge disposition from the emergency department."""
    return _build_visit_features(spark, folder, emergency.DISPOSITION)


def enc_process_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit's timestamps for triage, first physician contact and start of therapy."""
    return _build_visit_features(spark, folder, emergency.PROCESS_TIMES)


def _get_candidates(warehouse: Warehouse, study: Study) -> DataFrame:
    visits = cohort.filter_visits_between(warehouse.visits, study.start, study.end)
    candidates = cohort.candidates(warehouse.facts, visits, warehouse.patients)
    return candidates.selectExpr(*cohort.COHORT_COLUMNS)


def _build_visit_features(
    spark: SparkSession, folder: str, features: Iterable[Feature]
) -> DataFrame:
    warehouse = Warehouse.in_folder(spark, folder)
    return encounters.with_features(
        warehouse.visits.select("encounter_num"), warehouse.facts, features
    )
