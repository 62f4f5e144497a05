"""Study report tables computed from an extract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardline.catalogue import codes
from wardline.catalogue.groups import TOTAL_LABEL, label_nulls
from wardline.functions.numbers import safe_divide
from wardline.functions.text import literal
from wardline.functions.times import MICROS_PER_DAY, micros_between
from wardline.operators.grouping import aggregate, with_group_aggregates
from wardline.operators.joins import skew_safe_join
from wardline.sources.scratch import materialize

BASELINE_CATEGORIES = ("geschlecht", "altersgruppe", "triage", "transport")
BASELINE_MEASURES = tuple(codes.VITAL_SIGNS)


def build_baseline_table(
    encounters: DataFrame,
    inpatients: DataFrame,
    categories: Sequence[str] = BASELINE_CATEGORIES,
    measures: Sequence[str] = BASELINE_MEASURES,
) -> DataFrame:
    """Summarize a cohort overall and stratified by whether the encounter is in ``inpatients``.

    Each category produces one row per level. Each measure produces one row with its mean and sample
    standard deviation. ``share`` is ``n`` divided by the arm's total row count.
    """
    admitted = inpatients.selectExpr(
        "encounter_num", "'inpatient' AS own_arm"
    ).distinct()
    stack_args = [
        *(
            f"{literal(name)}, {label_nulls(name)}, true, double(NULL)"
            for name in categories
        ),
        *(
            f"{literal(name)}, '(measured)', {name} IS NOT NULL, double({name})"
            for name in measures
        ),
    ]
    unpivoted = (
        skew_safe_join(encounters, admitted, ["encounter_num"])
        .selectExpr(
            "*", "explode(array('all', coalesce(own_arm, 'outpatient'))) AS arm"
        )
        .selectExpr(
            "arm",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (variable, level, counts, value)",
        )
    )
    summary = aggregate(
        unpivoted,
        ["arm", "variable", "level"],
        n="count_if(counts)",
        cells="count(1)",
        mean_value="avg(value)",
        sd_value="stddev_samp(value)",
    )
    summary = with_group_aggregates(
        materialize(summary, "baseline"), ["arm", "variable"], arm_rows="sum(cells)"
    )
    share_sql = f"{safe_divide('n', 'arm_rows')} AS share"
    return summary.selectExpr(
        "arm", "variable", "level", "n", share_sql, "mean_value", "sd_value"
    )


def summarize_outcomes_by_triage(
    encounters: DataFrame, cases: DataFrame, stays: DataFrame, procedures: DataFrame
) -> DataFrame:
    """Roll up admissions, intensive care, procedures and stay length by triage system and level."""
    stay_days = f"{micros_between('aufnahmedatum', 'entlassung_ts')} / {MICROS_PER_DAY}"
    per_encounter = encounters.selectExpr(
        "encounter_num",
        f"{label_nulls('triagesystem')} AS system",
        f"{label_nulls('triage')} AS level",
    ).dropDuplicates(["encounter_num"])
    for outcome in (
        cases.selectExpr(
            "encounter_num", "true AS admitted", f"{stay_days} AS stay_days"
        ),
        aggregate(stays, ["encounter_num"], intensive="max(intensivbett = 'Y')"),
        aggregate(procedures, ["encounter_num"], with_procedure="count(1) > 0"),
    ):
        per_encounter = per_encounter.join(outcome, "encounter_num", "left")

    rollup_sql = f"stack(3, system, level, system, {TOTAL_LABEL}, {TOTAL_LABEL}, {TOTAL_LABEL}) AS (triagesystem, triage)"
    # A placeholder row ensures the grand total appears even when the cohort is empty.
    grand_total = per_encounter.sparkSession.sql(
        f"SELECT {TOTAL_LABEL} AS triagesystem, {TOTAL_LABEL} AS triage"
    )
    return aggregate(
        per_encounter.selectExpr("*", rollup_sql).unionByName(
            grand_total, allowMissingColumns=True
        ),
        ["triagesystem", "triage"],
        encounters="count(encounter_num)",
        admitted="count_if(admitted)",
        intensive="count_if(intensive)",
        with_procedure="count_if(with_procedure)",
        mean_stay_days="avg(stay_days) FILTER (WHERE stay_days >= 0)",
    )
