"""Point-in-interval lookups that avoid a cross join of points and intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardline.functions.text import Sql
from wardline.operators.grouping import aggregate
from wardline.operators.joins import skew_safe_join
from wardline.operators.ordered import RunningAggregate, with_running_aggregates


def with_max_covering_value(
    points: DataFrame,
    intervals: DataFrame,
    *,
    key: str,
    at: str,
    start: str,
    end: str,
    value: Sql,
) -> DataFrame:
    """Add ``cover`` to each distinct point: the maximum value of the intervals that contain it.

    An interval contains the points with the same key where ``start <= at < end``; a null end is
    unbounded. Intervals may overlap. Point times and interval starts must not be null.

    A range join would compare every point with every interval of the same key. Instead, the
    points are indexed in time order, which turns each interval into an index range. As in a
    segment tree, a range decomposes into a few aligned blocks with power-of-two sizes. A point
    lies in one block of each size, so the two sides can be equi-joined on the block. For a key
    with n points, each point and interval produces about log n rows.
    """
    indexed_events = _count_preceding_points(
        points.distinct().selectExpr(key, f"{at} AS time", "struct(*) AS point"),
        intervals.filter(f"{end} IS NULL OR {start} < {end}")
        .selectExpr(
            key, f"struct({start} AS opens, {end} AS closes, {value} AS value) AS span"
        )
        .distinct(),
        key,
    )

    # Indices start at 1. No range includes 0, so a point can skip blocks larger than its index.
    index_ranges = aggregate(
        indexed_events.filter("NOT is_point"),
        [key, "span"],
        first="min(earlier) + 1",
        stop="max(earlier) + 1",
    )
    interval_blocks = (
        index_ranges.selectExpr("*", f"explode({_levels_sql('stop - first')}) AS level")
        .selectExpr(
            key,
            "level",
            "span.value",
            "shiftright(first - 1, level) + 1 AS first_block",
            "shiftright(stop, level) - 1 AS last_block",
        )
        .filter("first_block <= last_block")
        .selectExpr(
            key, "level", "value", "explode(array(first_block, last_block)) AS block"
        )
    )
    join_keys = [key, "level", "block"]
    point_blocks = (
        indexed_events.filter("is_point")
        .selectExpr(key, "point", "earlier + 1 AS number")
        .selectExpr("*", f"explode({_levels_sql('number')}) AS level")
        .selectExpr(key, "point", "level", "shiftright(number, level) AS block")
    )
    joined_df = skew_safe_join(
        point_blocks,
        aggregate(interval_blocks, join_keys, value="max(value)"),
        join_keys,
    )
    return aggregate(joined_df, ["point"], cover="max(value)").select(
        "point.*", "cover"
    )


def _count_preceding_points(
    points: DataFrame, intervals: DataFrame, key: str
) -> DataFrame:
    """Count the points that precede each point and each interval endpoint, per key."""
    endpoints = intervals.selectExpr(
        "*", "explode(array(span.opens, span.closes)) AS time"
    )
    events = endpoints.unionByName(points, allowMissingColumns=True).selectExpr(
        "*", "time IS NULL AS is_open", "point IS NOT NULL AS is_point"
    )
    order = ["is_open", "time", "is_point", "point", "span"]
    return with_running_aggregates(
        events, [key], order, earlier=RunningAggregate("sum", "int(is_point)")
    )


def _levels_sql(upper_bound: Sql) -> Sql:
    """Return SQL for the exponents of all powers of two up to ``upper_bound``."""
    return f"sequence(0, length(bin({upper_bound})) - 1)"
