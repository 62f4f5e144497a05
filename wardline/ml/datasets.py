"""Labelled datasets and features for models."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame

from wardline.catalogue import codes, emergency
from wardline.catalogue.groups import SITE
from wardline.functions.numbers import as_indicator
from wardline.functions.times import age_in_years
from wardline.operators.joins import skew_safe_join
from wardline.operators.ordered import RunningAggregate, with_running_aggregates
from wardline.operators.pivot import Feature
from wardline.plans.consent import get_permitted_encounters
from wardline.plans.encounters import with_features
from wardline.sources.statements import run_query_file
from wardline.sources.warehouse import Warehouse

FEVER_QUERY = Path(__file__).with_name("labelled_temperatures.sql")

ADMITTED = Feature("admitted", codes.INPATIENT_ADMISSION, "1")
"""1 if the encounter has an inpatient admission, with or without a date; otherwise null."""

_RECORDED_FEATURES = ("transport", "cedis", "triage", *codes.VITAL_SIGNS)
ADMISSION_FEATURES = ("age_in_years", "sex_cd", *_RECORDED_FEATURES)


def build_fever_dataset(warehouse: Warehouse) -> DataFrame:
    """Return every Celsius temperature with its fever label.

    Consent is not checked because the rows contain no identifiers. To restrict them anyway, pass a
    warehouse whose facts have been filtered to a cohort.
    """
    return run_query_file(
        warehouse,
        FEVER_QUERY,
        temperature_code=codes.VITAL_SIGNS["kerntemperatur"],
        fever_from=codes.FEVER_THRESHOLD_CELSIUS,
    )


def build_admission_dataset(warehouse: Warehouse) -> DataFrame:
    """Return the site, features and ``admitted`` for each visit with facts and full consent."""
    warehouse.star_tables()
    visits = warehouse.visits.join(
        get_permitted_encounters(warehouse), "encounter_num", "left_semi"
    )
    features = [*emergency.features(*_RECORDED_FEATURES), ADMITTED]
    visit_features = with_features(visits, warehouse.facts, features)
    return skew_safe_join(
        visit_features, warehouse.patients, ["patient_num"]
    ).selectExpr(
        "encounter_num",
        f"{SITE} AS site",
        f"{age_in_years('birth_date', 'start_date')} AS age_in_years",
        "sex_cd",
        *_RECORDED_FEATURES,
        f"{as_indicator('admitted = 1')} AS admitted",
    )


def get_vitals_and_outcome(facts: DataFrame, visits: DataFrame) -> DataFrame:
    """Return every visit with its site, vital signs and ``admitted``."""
    visit_sites = visits.selectExpr("encounter_num", f"{SITE} AS site")
    return with_features(visit_sites, facts, [*emergency.VITALS, ADMITTED]).fillna(
        0, ["admitted"]
    )


def get_vitals_at_physician_contact(facts: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the latest vital signs as of first physician contact, to avoid data leakage."""
    contact_feature = emergency.FEATURES["start_arztkontakt_ts"].named("contact_ts")
    contacts = with_features(
        visits.select("encounter_num"), facts, [contact_feature]
    ).filter("contact_ts IS NOT NULL")
    readings = facts.filter(codes.VITAL_SIGN.condition).filter("nval_num IS NOT NULL")
    prior_readings = skew_safe_join(
        readings, contacts, ["encounter_num"], "inner"
    ).filter("start_date <= contact_ts")
    return with_features(contacts, prior_readings, emergency.VITALS)


def compute_visit_history(facts: DataFrame, visits: DataFrame) -> DataFrame:
    """Count the patient's visits and admissions in the 365 days before each dated visit.

    Each visit increments the patient's running counts at its start and decrements them 365 days
    later, so the cost is linear even for the placeholder record shared by unidentified patients.
    """
    dated_visits = with_features(
        visits.filter("start_date IS NOT NULL"), facts, [ADMITTED]
    )
    # On timestamp ties, the counts are read before they are updated.
    events_sql = """stack(3,
        0, start_date,
        1, start_date,
        -1, start_date + INTERVAL 365 DAYS) AS (change, time)"""
    timeline = dated_visits.selectExpr(
        "encounter_num", "patient_num", "admitted", events_sql
    ).selectExpr("*", "change <> 0 AS is_change")
    aggregates = {
        "visits_365d": RunningAggregate("sum", "change"),
        "admissions_365d": RunningAggregate("sum", "change * admitted"),
        "previous_start": RunningAggregate("max", "if(change = 1, time, NULL)"),
    }
    order_by = ["time", "is_change", "encounter_num"]
    history = with_running_aggregates(timeline, ["patient_num"], order_by, **aggregates)
    return history.filter("NOT is_change").select(
        "encounter_num", "patient_num", *aggregates
    )
