"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.text import all_of, identifier


def skew_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed left side to an unskewed right side using null-safe equality.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle and no downstream operator relies on the join's partitioning. A plain join adjacent to
    an aggregation on the same key meets neither condition. A null-safe join uses its own
    partitioning expressions, so it meets both. Spark still broadcasts small tables as usual.
    """
    right_keys = {key: f"_other_{key}" for key in keys}
    condition = all_of(
        f"{identifier(key)} <=> {identifier(right_keys[key])}" for key in keys
    )
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_keys), F.expr(condition), how
    )
    return joined_df.drop(*right_keys.values())


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether the session enables broadcast joins. A hint would override this setting."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def filter_to_key_range(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter to the min/max range of the integer keys in ``keys_df`` to enable file skipping.

    This is only a pre-filter for a join. ``keys_df`` is evaluated eagerly, so it should be cheap
    to read.
    """
    min_key, max_key = keys_df.selectExpr(f"min({key})", f"max({key})").first()
    return df.filter(
        "false" if min_key is None else f"{key} BETWEEN {min_key} AND {max_key}"
    )
