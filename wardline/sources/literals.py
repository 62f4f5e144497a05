"""Helpers for creating DataFrames from in-memory values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame from row mappings. Types are inferred and missing keys become null."""
    rows = list(rows)
    column_names = dict.fromkeys(name for row in rows for name in row)
    if not column_names:
        raise ValueError("literal rows need at least one named value")
    columns = {name: [row.get(name) for row in rows] for name in column_names}
    return spark.createDataFrame(pa.table(columns))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema, with all fields nullable."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema.toNullable()).alias("row"))
        .select("row.*")
    )
