"""Running aggregates, row numbers and quantiles over groups of any size.

A window function processes each group in a single task. These operators instead range-partition
the rows into slices of roughly equal size, regardless of group boundaries. The window runs within
each slice, and a group that spans several slices is combined with its totals from preceding ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.text import Sql, identifier
from wardline.operators.grouping import aggregate, with_group_aggregates
from wardline.operators.joins import skew_safe_join
from wardline.sources.scratch import materialize


class RunningAggregate(NamedTuple):
    """A cumulative aggregate over ordered rows. A sum over no rows is 0."""

    function: Literal["sum", "min", "max"]
    value: Sql

    def combined(self, earlier: Sql, later: Sql) -> Sql:
        if self.function == "sum":
            return f"coalesce({earlier}, 0) + coalesce({later}, 0)"
        return (
            f"{'least' if self.function == 'min' else 'greatest'}({earlier}, {later})"
        )


def with_running_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    *,
    descending: bool = False,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    The order columns should be unique within a group: tied rows stay in one slice, in no
    particular order. The input is read twice, once to sample the slice boundaries.
    """
    if not group_cols:
        single_group_df = rows.selectExpr("*", "true AS _all")
        result = with_running_aggregates(
            single_group_df, ["_all"], order, descending=descending, **measures
        )
        return result.drop("_all")
    sort_keys = [F.desc(name) if descending else F.asc(name) for name in order]
    partitioned_df = rows.repartitionByRange(*group_cols, *sort_keys)
    # Range boundaries are sampled, so materialize the slices to keep them stable.
    sliced_df = materialize(
        partitioned_df.selectExpr("*", "spark_partition_id() AS _slice"), "slices"
    )
    slice_keys = ["_slice", *group_cols]

    # Only a slice's first group can start in an earlier slice, so at most one row carries into each.
    slice_totals = aggregate(
        sliced_df,
        slice_keys,
        **{name: f"{m.function}({m.value})" for name, m in measures.items()},
    )
    slice_window = _preceding_rows_window(group_cols, ["_slice"])
    preceding_totals = slice_totals.selectExpr(
        *slice_keys,
        f"count(1) {slice_window} > 0 AS _continues",
        *(
            f"{m.function}({name}) {slice_window} AS _{name}"
            for name, m in measures.items()
        ),
    ).filter("_continues")

    row_window = _preceding_rows_window(
        slice_keys, [f"{name} DESC" if descending else name for name in order]
    )
    num_partitions = max(len(sliced_df.inputFiles()), 2)
    partial_aggregates = sliced_df.repartitionById(num_partitions, "_slice").selectExpr(
        "*",
        *(
            f"{m.function}({m.value}) {row_window} AS {name}"
            for name, m in measures.items()
        ),
    )
    return skew_safe_join(
        partial_aggregates, F.broadcast(preceding_totals), slice_keys
    ).selectExpr(
        *map(identifier, rows.columns),
        *(f"{m.combined(f'_{name}', name)} AS {name}" for name, m in measures.items()),
    )


def with_position(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    *,
    descending: bool = False,
) -> DataFrame:
    """Add ``position``, the 0-based row number within each group."""
    return with_running_aggregates(
        rows,
        group_cols,
        order,
        descending=descending,
        position=RunningAggregate("sum", "1"),
    )


def compute_exact_quantiles(
    rows: DataFrame, group_cols: Sequence[str], value: str, **fractions: float
) -> DataFrame:
    """Return each group's non-null value count ``n`` and one column per named quantile.

    The quantile for fraction p is the value at 0-based position p * (n - 1) in sorted order, with
    linear interpolation. Unlike ``percentile``, no single task holds all values of a group.
    """
    histogram = aggregate(
        rows.filter(f"{value} IS NOT NULL"), [*group_cols, value], equal="count(1)"
    )
    ranked_df = with_running_aggregates(
        histogram, group_cols, [value], smaller=RunningAggregate("sum", "equal")
    )
    ranked_df = with_group_aggregates(ranked_df, group_cols, n="sum(equal)")

    def value_at_sql(position: Sql) -> Sql:
        return f"max({value}) FILTER (WHERE smaller <= {position})"

    def quantile_sql(fraction: float) -> Sql:
        position = f"({fraction}D * (n - 1))"
        lower = value_at_sql(f"floor({position})")
        upper = value_at_sql(f"ceil({position})")
        return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"

    return aggregate(
        ranked_df,
        group_cols,
        n="max(n)",
        **{name: quantile_sql(p) for name, p in fractions.items()},
    )


def _preceding_rows_window(partition_cols: Sequence[str], order: Sequence[Sql]) -> Sql:
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order)} {frame})"
