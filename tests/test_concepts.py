"""Tests for rollup counts over the concept hierarchy."""

import re

import pytest

from tests.comparing import assert_same_rows
from tests.rows import make_fact, facts, table
from tests.settings import session_settings
from wardline.masterdata.concepts import compute_rollup_counts


@pytest.mark.parametrize("broadcast_limit", ["-1", "1"])
@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_rollup_partition_count_scales_with_fact_count(
    spark, tasks_per_core, broadcast_limit
):
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    edges = [
        ("A", "left"),
        ("A", "right"),
        ("left", "top"),
        ("right", "top"),
        ("top", None),
    ]
    hierarchy_df = table(
        spark, "concept_cd string, parent_cd string", [*edges, ("unused", "top")]
    )
    facts_df = facts(
        spark,
        *(make_fact("A", 100 * (n // 2), patient=n % 3) for n in range(10 * num_tasks)),
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        counts_df = compute_rollup_counts(facts_df, hierarchy_df, max_task_rows=80)
        expected_used = [
            (node, 10 * num_tasks, 5 * num_tasks, 3)
            for node in ("A", "left", "right", "top")
        ]
        assert_same_rows(counts_df, [*expected_used, ("unused", 0, 0, 0)])
    plan = counts_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(
        rf"hashpartitioning\(is_patient#\d+, word#\d+L, {num_tasks}\), \w+_BY_NUM", plan
    )
