"""Helpers for building small test tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardline import Warehouse
from wardline.sources.schemas import SCHEMAS

NOON = "2023-06-01 12:00"


class Fact(NamedTuple):
    encounter_num: int
    patient_num: int
    concept_cd: str
    provider_id: str
    modifier_cd: str
    instance_num: int
    start_date: datetime | None
    end_date: datetime | None
    nval_num: Decimal | None
    tval_char: str | None
    units_cd: str | None
    import_date: datetime | None


def at(timestamp: str | datetime | None) -> datetime | None:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def make_fact(
    code,
    encounter=1,
    *,
    patient=1,
    provider="@",
    modifier="@",
    instance=1,
    start=NOON,
    end=None,
    number=None,
    text=None,
    unit=None,
    imported=NOON,
) -> Fact:
    value = None if number is None else Decimal(str(number))
    keys = (encounter, patient, code, provider, modifier, instance)
    return Fact(*keys, at(start), at(end), value, text, unit, at(imported))


def billed(code, encounter=1, **kwargs) -> Fact:
    return make_fact(code, encounter, provider="P21", **kwargs)


def make_visit(encounter=1, *, patient=1, start=NOON, end=None, site="ED01") -> tuple:
    return encounter, patient, at(start), at(end), site


def make_patient(number=1, *, born="1970-01-01", sex="F") -> tuple:
    return number, at(born), sex


def to_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, name_or_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame whose schema is given by a warehouse table name or a DDL string."""
    schema = SCHEMAS.get(name_or_ddl) or StructType.fromDDL(name_or_ddl)
    return spark.createDataFrame(to_arrow_table(schema, rows), schema)


def facts(spark: SparkSession, *rows: Fact) -> DataFrame:
    return table(spark, "observation_fact", rows)


def warehouse(spark: SparkSession, **tables: Iterable[tuple]) -> Warehouse:
    """Create a warehouse from the given rows; unspecified tables are empty."""
    return Warehouse(spark, lambda name: table(spark, name, tables.get(name, ())))


def write_warehouse(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write each warehouse table as a Parquet file; unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)
