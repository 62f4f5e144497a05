"""Helpers for reading a query's shuffle metrics."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Run the query and count the rows written by all shuffles whose schema includes ``column``."""
    df.collect()
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _steps(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames()
    )


def _steps(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _steps(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _steps(node.plan())
    for index in range(node.children().size()):
        yield from _steps(node.children().apply(index))
