"""The concept hierarchy, in which a code may have several parents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import bitsets
from wardline.functions.text import literal
from wardline.operators.graphs import compute_transitive_closure
from wardline.operators.grouping import aggregate
from wardline.operators.joins import is_broadcast_enabled, skew_safe_join
from wardline.operators.selectors import BASE_ROW
from wardline.sources.scratch import materialize

_BITMAP_WORD_KEYS = ("is_patient", "word")
_MAX_BROADCAST_PATHS = 1_000_000


def compute_ancestor_closure(hierarchy: DataFrame) -> DataFrame:
    """Pair each listed code with itself and each of its ancestors, with the shortest distance."""
    ancestors = compute_transitive_closure(
        hierarchy.selectExpr("concept_cd AS node", "parent_cd AS target")
    )
    self_pairs = hierarchy.selectExpr(
        "concept_cd", "concept_cd AS ancestor_cd", "0 AS distance"
    )
    return self_pairs.distinct().unionByName(ancestors.toDF(*self_pairs.columns))


def compute_rollup_counts(
    facts: DataFrame, hierarchy: DataFrame, max_task_rows: int = 5_000_000
) -> DataFrame:
    """Compute exact fact, encounter and patient counts for each node, including its descendants.

    Only base rows are counted, once per node even if several paths lead to it. Encounters and
    patients are expanded to their codes' ancestors with one task per ``max_task_rows`` output rows.
    """
    base_rows = facts.filter(f"modifier_cd = {literal(BASE_ROW)}")
    fact_counts = aggregate(base_rows, ["concept_cd"], facts="count(1)")
    paths = materialize(
        skew_safe_join(
            compute_ancestor_closure(hierarchy), fact_counts, ["concept_cd"], "inner"
        ),
        "paths",
    )
    members = base_rows.selectExpr(
        "concept_cd",
        "stack(2, false, encounter_num, true, patient_num) AS (is_patient, number)",
    )
    bitmap_words = aggregate(
        members.selectExpr("*", f"{bitsets.word('number')} AS word"),
        ["concept_cd", *_BITMAP_WORD_KEYS],
        members=f"bit_or({bitsets.bit_mask('number')})",
    )
    bit_counts = aggregate(
        _expand_to_ancestors(bitmap_words, paths, max_task_rows),
        ["ancestor_cd", *_BITMAP_WORD_KEYS],
        members="bit_count(bit_or(members))",
    )
    distinct_counts = aggregate(
        bit_counts,
        ["ancestor_cd"],
        encounters="sum(members) FILTER (WHERE NOT is_patient)",
        patients="sum(members) FILTER (WHERE is_patient)",
    )
    counts = (
        aggregate(paths, ["ancestor_cd"], fact_rows="sum(facts)")
        .join(distinct_counts, "ancestor_cd")
        .withColumnRenamed("ancestor_cd", "concept_cd")
    )
    return (
        hierarchy.select("concept_cd")
        .distinct()
        .join(counts, "concept_cd", "left")
        .fillna(0)
    )


def _expand_to_ancestors(
    bitmap_words: DataFrame, paths: DataFrame, max_task_rows: int
) -> DataFrame:
    """Replicate each bitmap word for every ancestor of its code, partitioned by bitmap word.

    The partition count is explicit because adaptive query execution would size tasks by the join
    input rather than its much larger output, which has at most two rows per fact and ancestor.
    """
    path_count, max_output_rows = paths.selectExpr(
        "count(1)", "2 * coalesce(sum(facts), 0)"
    ).first()
    spark = bitmap_words.sparkSession
    ancestors = paths.select("concept_cd", "ancestor_cd")
    n_partitions = max(
        spark.sparkContext.defaultParallelism, -(-max_output_rows // max_task_rows)
    )
    if path_count > _MAX_BROADCAST_PATHS or not is_broadcast_enabled(spark):
        return skew_safe_join(
            bitmap_words, ancestors, ["concept_cd"], "inner"
        ).repartition(n_partitions, *_BITMAP_WORD_KEYS)
    # A bitmap word has at most one row per code. Repartition before the join to avoid shuffling
    # the expanded rows.
    return skew_safe_join(
        bitmap_words.repartition(n_partitions, *_BITMAP_WORD_KEYS),
        F.broadcast(ancestors),
        ["concept_cd"],
        "inner",
    )
