"""Exact evaluation metrics for binary classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardline.functions.numbers import safe_divide
from wardline.functions.text import identifier
from wardline.operators.grouping import aggregate, with_group_aggregates
from wardline.operators.ordered import (
    RunningAggregate,
    with_position,
    with_running_aggregates,
)


def compute_performance_metrics(
    scores: DataFrame, group_by: Sequence[str], label: str
) -> DataFrame:
    """Compute row count ``n``, positives, true and false positives, ``auc`` and ``brier`` per group.

    The area under the ROC curve is the fraction of (positive, negative) pairs ranked correctly by
    probability, with ties counting half. It is computed from running counts, without generating
    the pairs, and is null if either class is absent.
    """
    counts_by_probability = aggregate(
        scores,
        [*group_by, "probability"],
        positives=f"count_if({identifier(label)} = 1)",
        others=f"count_if({identifier(label)} = 0)",
        hits=f"count_if({identifier(label)} = 1 AND prediction = 1)",
        false_alarms=f"count_if({identifier(label)} = 0 AND prediction = 1)",
    )
    ranked = with_running_aggregates(
        counts_by_probability,
        group_by,
        ["probability"],
        others_below=RunningAggregate("sum", "others"),
    )
    squared_error = "positives * pow(1 - probability, 2) + others * pow(probability, 2)"
    return aggregate(
        ranked,
        group_by,
        n="sum(positives + others)",
        positives="sum(positives)",
        true_positives="sum(hits)",
        false_positives="sum(false_alarms)",
        auc=safe_divide(
            "sum(positives * (others_below + others / 2))",
            "double(sum(positives)) * sum(others)",
        ),
        brier=safe_divide(f"sum({squared_error})", "sum(positives + others)"),
    )


def compute_calibration_curve(
    scores: DataFrame, group_by: Sequence[str], label: str, key: str, bins: int = 10
) -> DataFrame:
    """Compute predicted and observed rates in equal-frequency risk bins, numbered from 1.

    Ties in probability are broken by ``key``, so bin sizes differ by at most one.
    """
    ranked = with_position(
        scores.select(*group_by, "probability", key, label),
        group_by,
        ["probability", key],
    )
    binned = with_group_aggregates(ranked, group_by, total="count(1)").selectExpr(
        "*", f"int({bins:d} * position DIV total) + 1 AS bin"
    )
    return aggregate(
        binned,
        [*group_by, "bin"],
        n="count(1)",
        positives=f"count_if({label} = 1)",
        mean_probability="avg(probability)",
        observed_rate=f"avg({label})",
    )
