"""Feature drift relative to a baseline year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from wardline.catalogue.groups import TOTAL_LABEL
from wardline.functions.text import Sql, identifier, literal
from wardline.operators.grouping import aggregate, with_group_aggregates
from wardline.operators.joins import skew_safe_join
from wardline.operators.ordered import RunningAggregate, with_running_aggregates
from wardline.sources.scratch import materialize

_COMPARISON_KEYS = ("site", "quarter_start", "feature")
_VALUE_COLUMNS = ("number", "category")


def compute_quarterly_drift(
    df: DataFrame, features: Sequence[str], baseline_year: int
) -> DataFrame:
    """Compare each later quarter with the baseline year, per ``site`` and across all sites.

    Rows are assigned to periods by ``start_date``. ``distance`` ranges from 0 to 1 and ignores
    nulls: it is the Kolmogorov-Smirnov statistic for numeric features and the total variation
    distance for all others. Both are exact, and are computed from histograms built in one pass.
    """
    histograms = materialize(
        _build_histograms(df, features, baseline_year), "histograms"
    )
    quarterly_counts = histograms.filter("quarter_start IS NOT NULL")
    baseline = histograms.filter("quarter_start IS NULL").drop("quarter_start")
    quarters = quarterly_counts.select("site", "quarter_start").distinct()
    baseline_by_quarter = skew_safe_join(
        baseline.withColumnRenamed("n", "baseline_n"), quarters, ["site"], "inner"
    )
    aligned_counts = aggregate(
        quarterly_counts.unionByName(baseline_by_quarter, allowMissingColumns=True),
        [*_COMPARISON_KEYS, *_VALUE_COLUMNS],
        n="nvl(sum(n), 0)",
        baseline_n="nvl(sum(baseline_n), 0)",
    )
    cumulative_counts = with_running_aggregates(
        aligned_counts,
        _COMPARISON_KEYS,
        _VALUE_COLUMNS,
        below=RunningAggregate("sum", "if(number IS NULL, 0, n)"),
        baseline_below=RunningAggregate("sum", "if(number IS NULL, 0, baseline_n)"),
    )
    has_value = "number IS NOT NULL OR category IS NOT NULL"
    sample_sizes = {
        "visits": "sum(n)",
        "filled": f"sum(if({has_value}, n, 0))",
        "baseline_visits": "sum(baseline_n)",
        "baseline_filled": f"sum(if({has_value}, baseline_n, 0))",
    }
    # Cumulative counts are zero for categories, so this reduces to a difference in proportions.
    abs_diff_sql = """abs(try_divide(below + n, filled)
        - try_divide(baseline_below + baseline_n, baseline_filled))"""
    return aggregate(
        with_group_aggregates(cumulative_counts, _COMPARISON_KEYS, **sample_sizes),
        [*_COMPARISON_KEYS, *sample_sizes],
        distance=f"""coalesce(max({abs_diff_sql}) FILTER (WHERE number IS NOT NULL),
            sum({abs_diff_sql}) FILTER (WHERE category IS NOT NULL) / 2)""",
    )


def _build_histograms(
    df: DataFrame, features: Sequence[str], baseline_year: int
) -> DataFrame:
    """Count each value, including null, as ``n``. Baseline rows have a null ``quarter_start``."""

    def build_stack_args(feature: str) -> Sql:
        if isinstance(df.schema[feature].dataType, NumericType):
            return f"{literal(feature)}, double({identifier(feature)}), string(NULL)"
        return f"{literal(feature)}, double(NULL), string({identifier(feature)})"

    quarter_sql = "trunc(CAST(start_date AS DATE), 'quarter')"
    unpivoted = df.filter(f"year(start_date) >= {baseline_year:d}").selectExpr(
        "site",
        f"if(year(start_date) > {baseline_year:d}, {quarter_sql}, NULL) AS quarter_start",
        f"stack({len(features)}, {', '.join(map(build_stack_args, features))}) AS (feature, number, category)",
    )
    site_counts = aggregate(
        unpivoted, [*_COMPARISON_KEYS, *_VALUE_COLUMNS], n="count(1)"
    )
    with_totals = site_counts.selectExpr(
        "* EXCEPT (site)", f"explode(array(site, {TOTAL_LABEL})) AS site"
    )
    return aggregate(with_totals, [*_COMPARISON_KEYS, *_VALUE_COLUMNS], n="sum(n)")
