"""Emergency department patient flow: waiting times, occupancy and return visits."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardline.catalogue import emergency
from wardline.catalogue.groups import SITE, label_nulls
from wardline.functions.text import literal
from wardline.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    start_of_hour,
    micros_between,
)
from wardline.operators.grouping import aggregate
from wardline.operators.ordered import (
    RunningAggregate,
    compute_exact_quantiles,
    with_running_aggregates,
)
from wardline.plans.encounters import with_features

# Maps each visit stage to its timestamp column.
STAGES = {
    "triage": "triage_ts",
    "physician": "start_arztkontakt_ts",
    "therapy": "start_therapie_ts",
}

MAX_VISIT_DAYS = 7
"""Longer visits are treated as records that were never closed."""


def compute_waiting_times(facts: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of the minutes from arrival to each stage."""
    enriched_visits = with_features(
        visits, facts, emergency.features("triage", *STAGES.values())
    )
    stack_args = ", ".join(
        f"{literal(stage)}, {micros_between('start_date', ts_column)}"
        for stage, ts_column in STAGES.items()
    )
    waits = enriched_visits.selectExpr(
        f"{SITE} AS site",
        f"{label_nulls('triage')} AS triage",
        f"stack({len(STAGES)}, {stack_args}) AS (stage, wait)",
    ).filter("wait >= 0")
    group_keys = ["site", "triage", "stage"]
    return compute_exact_quantiles(
        waits, group_keys, "wait", median=0.5, p90=0.9
    ).selectExpr(
        *group_keys,
        "n AS visits",
        f"median / {MICROS_PER_MINUTE} AS median_minutes",
        f"p90 / {MICROS_PER_MINUTE} AS p90_minutes",
    )


def hourly_occupancy(visits: DataFrame) -> DataFrame:
    """Count active visits per site at each full hour, and those active for over four hours."""
    max_micros = MAX_VISIT_DAYS * MICROS_PER_DAY
    closed_visits = visits.filter(
        f"{micros_between('start_date', 'end_date')} BETWEEN 1 AND {max_micros}"
    )
    first_hour = start_of_hour("start_date")
    num_hours = f"int({micros_between(first_hour, 'end_date')} DIV {MICROS_PER_HOUR})"
    visit_hours = (
        closed_visits.selectExpr(
            "*", f"{first_hour} AS first", f"explode(sequence(0, {num_hours})) AS hours"
        )
        .selectExpr(
            "*", f"{SITE} AS site", "first + make_dt_interval(0, hours) AS hour_ts"
        )
        .filter("start_date <= hour_ts AND hour_ts < end_date")
    )
    return aggregate(
        visit_hours,
        ["site", "hour_ts"],
        present="count(1)",
        over_four_hours="count_if(start_date + INTERVAL 4 HOURS < hour_ts)",
    )


def find_return_visits(visits: DataFrame) -> DataFrame:
    """For each completed visit, find the patient's first visit that starts after it ends.

    Arrivals and departures form one timeline per patient, scanned in reverse chronological order.
    """
    timeline = visits.selectExpr(
        "patient_num",
        "encounter_num",
        "stack(2, false, start_date, true, if(end_date >= start_date, end_date, NULL))"
        " AS (is_departure, time)",
    ).filter("time IS NOT NULL")
    departures = with_running_aggregates(
        timeline,
        ["patient_num"],
        ["time", "is_departure", "encounter_num"],
        descending=True,
        next=RunningAggregate(
            "min", "if(is_departure, NULL, struct(time, encounter_num))"
        ),
    ).filter("is_departure")
    gap_micros = micros_between("time", "next.time")
    return departures.selectExpr(
        "encounter_num",
        "patient_num",
        "next.encounter_num AS next_encounter_num",
        f"{gap_micros} / {MICROS_PER_HOUR} AS gap_hours",
        f"({gap_micros} <= {72 * MICROS_PER_HOUR}) IS TRUE AS within_72h",
    )
