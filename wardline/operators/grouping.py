"""Aggregation helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.text import Sql, identifier
from wardline.operators.joins import skew_safe_join

_COPIES_PER_CHUNK = 10_000


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: Sql) -> DataFrame:
    """Group by the keys and compute one named column per aggregate expression."""
    columns = [
        F.expr(f"{measure} AS {identifier(name)}") for name, measure in measures.items()
    ]
    return rows.groupBy(*keys).agg(*columns)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], /, **measures: Sql
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this spreads a hot key across tasks."""
    return skew_safe_join(rows, aggregate(rows, keys, **measures), keys)


def repeat_rows(
    rows: DataFrame, count_col: str, number_as: str | None = None
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    A row's copies are generated in chunks distributed across tasks. If ``number_as`` is given, a
    column of that name holds the 1-based index of each copy.
    """
    chunks = rows.filter(f"{count_col} > 0").selectExpr(
        "*", f"explode(sequence(1L, {count_col}, {_COPIES_PER_CHUNK}L)) AS _first"
    )
    chunk_end = f"least({count_col}, _first + {_COPIES_PER_CHUNK - 1})"
    # Use an explicit partition count, since the chunks are tiny until they are exploded.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = (
        chunks.repartition(num_partitions)
        .selectExpr("*", f"explode(sequence(_first, {chunk_end})) AS _copy")
        .drop(count_col, "_first")
    )
    return (
        copies.withColumnRenamed("_copy", number_as)
        if number_as
        else copies.drop("_copy")
    )
