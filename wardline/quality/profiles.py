"""Data profiling for warehouse and extract tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from wardline.catalogue import codes
from wardline.catalogue.groups import SITE
from wardline.functions.numbers import safe_divide
from wardline.functions.text import identifier, literal
from wardline.operators.grouping import aggregate, with_group_aggregates
from wardline.operators.joins import skew_safe_join
from wardline.plans.consent import PAIR_KEYS

QUASI_IDENTIFIERS = ("altersgruppe", "geschlecht", "plz_kurz")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null, empty-string and distinct counts for every column.

    Columns of the same type are unpivoted into narrow (column, value) rows and aggregated together.
    Multiple ``count(DISTINCT)`` calls in one query would instead copy the full row once per column.
    """
    column_entries = []
    unpivoted_by_type = defaultdict(list)
    for table_name, df in tables.items():
        stack_args_by_type = defaultdict(list)
        for column, dtype in df.dtypes:
            stack_args_by_type[dtype].append(
                f"{len(column_entries)}, {identifier(column)}"
            )
            column_entries.append(
                f"({len(column_entries)}, {literal(table_name)}, {literal(column)})"
            )
        for dtype, stack_args in stack_args_by_type.items():
            unpivoted_by_type[dtype].append(
                df.selectExpr(
                    f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (id, value)"
                )
            )

    def count_values(dtype: str) -> DataFrame:
        value_counts = aggregate(
            reduce(DataFrame.union, unpivoted_by_type[dtype]),
            ["id", "value"],
            n="count(1)",
        )
        is_empty = "value = ''" if dtype == "string" else "false"
        return value_counts.selectExpr(
            "id", "n", "value IS NULL AS is_null", f"{is_empty} AS is_empty"
        )

    counts = aggregate(
        reduce(DataFrame.union, map(count_values, unpivoted_by_type)),
        ["id"],
        row_count="sum(n)",
        null_count="sum(n) FILTER (WHERE is_null)",
        empty_count="sum(n) FILTER (WHERE is_empty)",
        distinct_count="count_if(NOT is_null)",
    )
    all_columns = counts.sparkSession.sql(
        f"SELECT * FROM VALUES {', '.join(column_entries)} AS declared(id, table_name, column_name)"
    )
    return all_columns.join(counts, "id", "left").drop("id").fillna(0)


def profile_units(facts: DataFrame) -> DataFrame:
    """Compute reading counts and value statistics per vital sign and unit."""
    readings = facts.filter(codes.VITAL_SIGN.condition).selectExpr(
        "concept_cd", "coalesce(units_cd, '(none)') AS unit", "nval_num"
    )
    return aggregate(
        readings,
        ["concept_cd", "unit"],
        readings="count(1)",
        missing_values="count_if(nval_num IS NULL)",
        min_value="min(nval_num)",
        max_value="max(nval_num)",
        mean_value=safe_divide("sum(nval_num)", "count(nval_num)"),
    )


def compute_completeness(encounters: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute the non-null rate of each column of an encounter table, per site."""
    columns = [column for column in encounters.columns if column not in PAIR_KEYS]
    sites = visits.selectExpr("encounter_num", f"{SITE} AS site")
    # Group by column position to keep the aggregation narrow regardless of the column count.
    not_null_sql = ", ".join(f"{identifier(column)} IS NOT NULL" for column in columns)
    unpivoted = skew_safe_join(
        encounters.selectExpr("encounter_num", f"array({not_null_sql}) AS cells"),
        sites,
        ["encounter_num"],
        "inner",
    ).selectExpr("site", "posexplode(cells) AS (position, is_filled)")
    counts = aggregate(
        unpivoted,
        ["site", "position"],
        row_count="count(1)",
        filled="count_if(is_filled)",
    )
    return counts.selectExpr(
        "site",
        f"array({', '.join(map(literal, columns))})[position] AS column_name",
        "row_count",
        "filled",
        f"{safe_divide('filled', 'row_count')} AS share",
    )


def flag_small_cells(encounters: DataFrame, min_patients: int = 5) -> DataFrame:
    """Flag the rows whose age band, sex and short postcode are shared by too few patients."""
    with_cell_counts = with_group_aggregates(
        encounters,
        QUASI_IDENTIFIERS,
        cell_rows="count(1)",
        cell_patients="count(DISTINCT patient_num)",
    )
    return with_cell_counts.selectExpr(
        *PAIR_KEYS,
        "cell_rows",
        "cell_patients",
        f"cell_patients < {min_patients:d} AS at_risk",
    )
