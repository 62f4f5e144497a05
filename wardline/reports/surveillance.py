"""Syndromic surveillance for fever outbreaks in emergency departments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardline.catalogue import codes
from wardline.catalogue.groups import SITE, TOTAL_LABEL
from wardline.functions.times import start_of_week
from wardline.operators.grouping import aggregate


def compute_weekly_fever_signal(
    facts: DataFrame,
    visits: DataFrame,
    baseline_weeks: int = 8,
    min_febrile: int = 3,
    factor: int = 2,
) -> DataFrame:
    """Count measured and febrile visits per site and week, and compare with a rolling baseline.

    A week raises an alarm if it has at least ``min_febrile`` febrile visits and their share is
    more than ``factor`` times that of the preceding ``baseline_weeks`` calendar weeks.
    """
    fever_flags = aggregate(
        facts.filter(codes.IS_CELSIUS_TEMPERATURE).filter("nval_num IS NOT NULL"),
        ["encounter_num"],
        is_febrile=f"max(nval_num) >= {codes.FEVER_THRESHOLD_CELSIUS}",
    )
    measured_visits = (
        visits.filter("start_date IS NOT NULL")
        .join(fever_flags, "encounter_num")
        .selectExpr(
            f"explode(array({SITE}, {TOTAL_LABEL})) AS site",
            f"{start_of_week('start_date')} AS week_start",
            "is_febrile",
        )
    )
    weekly_counts = aggregate(
        measured_visits,
        ["site", "week_start"],
        measured="count(1)",
        febrile="count_if(is_febrile)",
    )
    # Each site has only one row per week here, so the window partitions stay small.
    baseline_window = (
        "OVER (PARTITION BY site ORDER BY unix_date(week_start)"
        f" RANGE BETWEEN {7 * baseline_weeks:d} PRECEDING AND 1 PRECEDING)"
    )
    exceeds_threshold = (
        "CAST(febrile AS DECIMAL(19)) * baseline_measured"
        f" > CAST({factor:d} * baseline_febrile AS DECIMAL(19)) * measured"
    )
    return weekly_counts.selectExpr(
        "*",
        f"coalesce(sum(measured) {baseline_window}, 0) AS baseline_measured",
        f"coalesce(sum(febrile) {baseline_window}, 0) AS baseline_febrile",
    ).selectExpr("*", f"febrile >= {min_febrile:d} AND {exceeds_threshold} AS alarm")
