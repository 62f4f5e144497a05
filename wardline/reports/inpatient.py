"""Reports on inpatient stays and procedures, based on billing records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardline.catalogue import codes
from wardline.catalogue.groups import label_nulls
from wardline.functions.numbers import safe_divide
from wardline.functions.text import literal
from wardline.operators.grouping import aggregate
from wardline.operators.intervals import with_max_covering_value
from wardline.operators.joins import skew_safe_join
from wardline.operators.ordered import RunningAggregate, with_running_aggregates


def count_department_transitions(facts: DataFrame) -> DataFrame:
    """Count transitions between consecutive department stays; ``(end)`` follows the last stay."""
    sort_keys = ["start_date", "instance_num", "department"]
    stays = (
        facts.filter(codes.DEPARTMENT_STAY.condition)
        .filter("start_date IS NOT NULL")
        .selectExpr("*", f"{label_nulls('tval_char')} AS department")
        .select("encounter_num", *sort_keys)
        .distinct()
    )
    next_stay = RunningAggregate("min", f"struct({', '.join(sort_keys)})")
    with_next_stay = with_running_aggregates(
        stays, ["encounter_num"], sort_keys, descending=True, next=next_stay
    )
    transitions = with_next_stay.selectExpr(
        "department AS from_department",
        "coalesce(next.department, '(end)') AS to_department",
    )
    counts = skew_safe_join(
        aggregate(transitions, ["from_department", "to_department"], moves="count(1)"),
        aggregate(transitions, ["from_department"], moves_out="count(1)"),
        ["from_department"],
    )
    return counts.selectExpr(
        "* EXCEPT (moves_out)", f"{safe_divide('moves', 'moves_out')} AS share"
    )


def match_procedures_to_stays(facts: DataFrame) -> DataFrame:
    """Match each dated procedure to the stay containing it, using the latest if stays overlap."""
    dated_facts = facts.filter("start_date IS NOT NULL")
    procedures = dated_facts.filter(codes.PROCEDURE.condition).selectExpr(
        "encounter_num", "instance_num", "concept_cd", "start_date AS performed_at"
    )
    with_stay = with_max_covering_value(
        procedures,
        dated_facts.filter(codes.DEPARTMENT_STAY.condition),
        key="encounter_num",
        at="performed_at",
        start="start_date",
        end="end_date",
        value="struct(start_date, instance_num, concept_cd, tval_char)",
    )
    return with_stay.selectExpr(
        *procedures.columns,
        "cover.tval_char AS department",
        f"cover.concept_cd = {literal(codes.INTENSIVE_CARE_STAY)} AS intensive",
    )
