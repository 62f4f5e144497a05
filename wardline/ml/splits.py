"""Train/test splits and cross-validation fold assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardline.functions.text import Sql, identifier
from wardline.operators.grouping import aggregate
from wardline.operators.joins import skew_safe_join
from wardline.operators.ordered import with_position
from wardline.sources.scratch import materialize

TEST_RATIO = 0.3
SEED = 42

_HASH_BUCKETS = 2**53


def with_test_flag(
    df: DataFrame,
    keys: Sequence[str] = (),
    test_ratio: float = TEST_RATIO,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test``, true with probability ``test_ratio`` for each row independently.

    Given keys that identify a row, the split is based on a hash of the keys and the seed, which is
    cheap and stays stable across clusters and as the table grows. Without keys, duplicate rows
    must still be sampled independently, so the split uses ``rand`` and is materialized to prevent
    task retries from moving rows between the two sets.
    """
    if not 0 <= test_ratio <= 1:
        raise ValueError(f"the test ratio must be between 0 and 1, not {test_ratio}")
    uniform_expr = _uniform_hash_sql(keys, seed) if keys else f"rand({seed:d})"
    flagged_df = df.selectExpr("*", f"{uniform_expr} < {float(test_ratio)}D AS is_test")
    return flagged_df if keys else materialize(flagged_df, "split")


def split(
    df: DataFrame,
    keys: Sequence[str] = (),
    test_ratio: float = TEST_RATIO,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return disjoint training and test sets that together contain every row."""
    flagged_df = with_test_flag(df, keys, test_ratio, seed)
    return flagged_df.filter("NOT is_test").drop("is_test"), flagged_df.filter(
        "is_test"
    ).drop("is_test")


def with_random_fold(
    df: DataFrame, keys: Sequence[str], folds: int, seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` number from 1 to ``folds``, assigned by hashing the keys."""
    return df.selectExpr(
        "*", f"int({_uniform_hash_sql(keys, seed)} * {folds:d}) + 1 AS fold"
    )


def with_grouped_fold(df: DataFrame, group_col: str, folds: int) -> DataFrame:
    """Add ``fold``, assigning whole groups to folds round-robin in descending order of size."""
    group_sizes = aggregate(df, [group_col], group_rows="count(1)")
    group_folds = with_position(
        group_sizes, [], ["group_rows", group_col], descending=True
    ).selectExpr(group_col, f"int(position % {folds:d}) + 1 AS fold")
    return skew_safe_join(df, group_folds, [group_col], "inner")


def _uniform_hash_sql(keys: Sequence[str], seed: int) -> Sql:
    """Return SQL that hashes the keys and seed to a uniform value in [0, 1)."""
    return f"(pmod(xxhash64({seed:d}L, {', '.join(map(identifier, keys))}), {_HASH_BUCKETS}) / {_HASH_BUCKETS})"
