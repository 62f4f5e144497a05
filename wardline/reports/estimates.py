"""Approximate aggregates using mergeable, bounded-size sketches (HLL, KLL and Theta)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardline.catalogue import codes
from wardline.catalogue.groups import SITE, TOTAL_LABEL
from wardline.functions.text import Sql
from wardline.operators.grouping import aggregate
from wardline.operators.joins import skew_safe_join
from wardline.operators.ordered import with_position

SITE_MONTH_SKETCHES_TABLE = "site_month_sketches"
PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Distinct-count sketches with 2**14 entries have a standard error of about 0.8%.
_SKETCH_BITS = 14
# A KLL sketch of this size has a rank error of at most about 0.15%.
_QUANTILE_SKETCH_SIZE = 2000
# Readings are scaled to integers so the KLL sketch preserves their full decimal precision.
_UNITS_PER_READING = 100_000


def estimate_concept_counts(facts: DataFrame) -> DataFrame:
    """Return the exact fact count and approximate distinct encounters and patients per code."""
    return aggregate(
        facts,
        ["concept_cd"],
        fact_rows="count(1)",
        encounters=_sketch_estimate_sql(
            f"hll_sketch_agg(encounter_num, {_SKETCH_BITS})"
        ),
        patients=_sketch_estimate_sql(f"hll_sketch_agg(patient_num, {_SKETCH_BITS})"),
    )


def estimate_vital_quantiles(facts: DataFrame, visits: DataFrame) -> DataFrame:
    """Estimate percentiles per vital sign and site. Each estimate is an observed reading."""
    vitals = facts.filter(codes.VITAL_SIGN.condition).filter("nval_num IS NOT NULL")
    with_location = skew_safe_join(
        vitals, visits.select("encounter_num", "location_cd"), ["encounter_num"]
    )
    readings = with_location.selectExpr(
        f"{SITE} AS site",
        "concept_cd",
        f"bigint(nval_num * {_UNITS_PER_READING}) AS units",
    )
    sketches = aggregate(
        readings,
        ["site", "concept_cd"],
        readings="count(1)",
        sketch=f"kll_sketch_agg_bigint(units, {_QUANTILE_SKETCH_SIZE})",
    )
    return sketches.selectExpr(
        "* EXCEPT (sketch)",
        *(
            f"CAST(kll_sketch_get_quantile_bigint(sketch, {quantile}D) / {_UNITS_PER_READING}BD"
            f" AS DECIMAL(18, 5)) AS {name}"
            for name, quantile in PERCENTILES.items()
        ),
    )


def site_month_sketches(visits: DataFrame) -> DataFrame:
    """Compute the visit count and an HLL sketch of patients per site and month."""
    dated_visits = visits.filter("start_date IS NOT NULL").selectExpr(
        f"{SITE} AS site",
        "year(start_date) AS year",
        "month(start_date) AS month",
        "patient_num",
    )
    return aggregate(
        dated_visits,
        ["site", "year", "month"],
        visits="count(1)",
        patients=f"hll_sketch_agg(patient_num, {_SKETCH_BITS})",
    )


def estimate_site_patients(sketches: DataFrame) -> DataFrame:
    """Roll up visits and estimated patients by month, year and overall, per site and across sites.

    Filter the sketches first to query any other set of sites or months.
    """
    periods_sql = f"format_string('%04d-%02d', year, month), format_string('%04d', year), {TOTAL_LABEL}"
    exploded = sketches.selectExpr(
        "*", f"explode(array({periods_sql})) AS period"
    ).selectExpr(
        f"explode(array(site, {TOTAL_LABEL})) AS site", "period", "visits", "patients"
    )
    return aggregate(
        exploded,
        ["site", "period"],
        visits="sum(visits)",
        patients=_sketch_estimate_sql("hll_union_agg(patients)"),
    )


def estimate_request_overlap(members: DataFrame) -> DataFrame:
    """Estimate the patient union and intersection sizes for each pair of non-empty requests.

    Each request is aggregated into one Theta sketch, which avoids a patient-level self-join.
    """
    sketches = aggregate(
        members, ["request_id"], sketch=f"theta_sketch_agg(patient_num, {_SKETCH_BITS})"
    )
    indexed = with_position(sketches, [], ["request_id"])
    sketches_a = indexed.selectExpr(
        "request_id AS request_a", "sketch AS a", "position"
    )
    sketches_b = indexed.filter("position > 0").selectExpr(
        "request_id AS request_b",
        "sketch AS b",
        "explode(sequence(0, position - 1)) AS position",
    )
    union_size_sql = f"theta_sketch_estimate(theta_union(a, b, {_SKETCH_BITS}))"
    return skew_safe_join(sketches_b, sketches_a, ["position"], "inner").selectExpr(
        "request_a",
        "request_b",
        f"{union_size_sql} AS either_patients",
        f"least(theta_sketch_estimate(theta_intersection(a, b)), {union_size_sql}) AS shared_patients",
    )


def _sketch_estimate_sql(sketch: Sql) -> Sql:
    """Build SQL for an HLL estimate. The self-union makes it independent of insertion order."""
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"
