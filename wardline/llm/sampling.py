"""Size-limited stratified sampling of labelled documents for training taggers."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm import corpus


@dataclass(frozen=True)
class SampleLimits:
    """Training sample limits: documents and code points per label, and number of labels."""

    rows: int
    chars: int
    labels: int = 64


def sample_per_label(
    df: DataFrame, limits: SampleLimits, texts: DataFrame | None = None
) -> pa.Table:
    """Sample distinct, untruncated texts per label from rows with ``id``, ``label`` and ``text``.

    If ``texts`` is given, ``text`` is joined from it by id. Sampling is hash-based, so it is
    independent of row order and partitioning, and it scans the texts once without shuffling them.
    Rows without a label or text are dropped, and duplicate rows count once. If every text of a
    label exceeds ``limits.chars``, the shortest is used. Raises ``ValueError`` if there are more
    than ``limits.labels`` labels.
    """
    spark = df.sparkSession
    df = df.filter("label IS NOT NULL")
    label_counts = df.groupBy("label").count().limit(limits.labels + 1).toArrow()
    if len(label_counts) > limits.labels:
        raise ValueError(
            f"there are more than {limits.labels} labels; raise SampleBound.labels"
        )
    max_candidates = 2 * limits.rows * len(label_counts)

    hash_expr = (
        "if(id IS NULL, xxhash64(text), xxhash64(id))"
        if texts is None
        else "xxhash64(id)"
    )
    candidates = df.join(F.broadcast(spark.createDataFrame(label_counts)), "label")
    candidates = candidates.filter(f"pmod({hash_expr}, count) < {limits.rows}")
    if texts is not None:
        sampled_labels = (
            candidates.distinct()
            .orderBy(F.expr(hash_expr), "label")
            .limit(max_candidates)
        )
        candidates = texts.join(F.broadcast(sampled_labels), "id")
    candidates = candidates.filter("text <> ''").selectExpr(
        "*", "xxhash64(label, text) AS rank"
    )
    candidates = corpus.stored(candidates.drop("id", "count"), "sample")

    ranked = (
        candidates.selectExpr("label", "rank", "length(text) AS chars")
        .distinct()
        .orderBy("rank")
    )
    by_label = defaultdict(list)
    for label, rank, chars in ranked.take(max_candidates):
        by_label[label].append((chars, rank))
    selected_ranks = [
        rank
        for entries in by_label.values()
        for rank in _ranks_within_limits(entries, limits)
    ]
    ranks_df = spark.createDataFrame(
        pa.table({"rank": pa.array(selected_ranks, pa.int64())})
    )
    sample = candidates.join(F.broadcast(ranks_df), "rank", "left_semi").dropDuplicates(
        ["rank"]
    )
    return sample.toArrow().sort_by("rank").drop_columns("rank")


def _ranks_within_limits(
    entries: list[tuple[int, int]], limits: SampleLimits
) -> list[int]:
    """Greedily select ``(chars, rank)`` entries within the limits and return their ranks.

    Falls back to the shortest entry if none fit.
    """
    ranks, remaining_chars = [], limits.chars
    for chars, rank in entries:
        if chars <= remaining_chars and len(ranks) < limits.rows:
            ranks.append(rank)
            remaining_chars -= chars
    return ranks or [min(entries)[1]]
