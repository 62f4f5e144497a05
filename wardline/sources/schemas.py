"""Schema definitions and validation for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from wardline.functions.text import identifier

_ID = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


STAR_SCHEMA = {
    "observation_fact": _table(
        encounter_num=_ID,
        patient_num=_ID,
        concept_cd=_TEXT,
        provider_id=_TEXT,
        modifier_cd=_TEXT,
        instance_num=_ID,
        start_date=_TIME,
        end_date=_TIME,
        nval_num=DecimalType(18, 5),
        tval_char=_TEXT,
        units_cd=_TEXT,
        import_date=_TIME,
    ),
    "patient_dimension": _table(patient_num=_ID, birth_date=_TIME, sex_cd=_TEXT),
    "visit_dimension": _table(
        encounter_num=_ID,
        patient_num=_ID,
        start_date=_TIME,
        end_date=_TIME,
        location_cd=_TEXT,
    ),
    "patient_mapping": _table(patient_num=_ID, patient_ide=_TEXT),
    "encounter_mapping": _table(encounter_num=_ID, encounter_ide=_TEXT),
    "optinout_patients": _table(
        study_id=_TEXT, optinout=_TEXT, pat_ref=_TEXT, pat_psn=_TEXT, create_date=_TIME
    ),
}
"""Schemas of the six tables read by a cohort extract."""

SCHEMAS = {
    **STAR_SCHEMA,
    "concept_hierarchy": _table(concept_cd=_TEXT, parent_cd=_TEXT, name_char=_TEXT),
    "extract_requests": _table(
        request_id=_ID,
        start_date=DateType(),
        end_date=DateType(),
        min_age=IntegerType(),
        diagnosis_patterns=ArrayType(_TEXT),
        complaint_patterns=ArrayType(_TEXT),
    ),
    "model_nodes": _table(
        node_id=_ID,
        model_name=_TEXT,
        tree_id=_ID,
        feature=_TEXT,
        threshold=DoubleType(),
        missing_left=BooleanType(),
        left_id=_ID,
        right_id=_ID,
        leaf_value=DoubleType(),
    ),
}
"""Schemas of all supported warehouse tables."""


class SchemaError(ValueError):
    """Raised for an unknown table, a missing column or an incompatible column type."""


def get_declared_schema(table: str) -> StructType:
    """Return the declared schema for an unqualified or schema-qualified table name."""
    name = table.rpartition(".")[2].lower()
    if name not in SCHEMAS:
        raise SchemaError(
            f"unknown table {table}; the warehouse has {', '.join(SCHEMAS)}"
        )
    return SCHEMAS[name]


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the table's declared columns and cast them to their declared types.

    Column names are matched case-insensitively and extra columns are dropped.

    Raises:
        SchemaError: if columns are missing or have incompatible types. All are reported.
    """
    expected_schema = get_declared_schema(table)
    if df.schema == expected_schema:
        return df
    actual_fields = {field.name.lower(): field for field in df.schema}
    exprs, errors = [], []
    for expected in expected_schema:
        field, expected_type = (
            actual_fields.get(expected.name),
            expected.dataType.simpleString(),
        )
        if field is None:
            errors.append(f"column {expected.name} is missing")
        elif not _is_safe_cast(field.dataType, expected.dataType):
            actual_type = field.dataType.simpleString()
            errors.append(
                f"column {expected.name} is {actual_type}, not {expected_type}"
            )
        else:
            exprs.append(
                f"CAST({identifier(field.name)} AS {expected_type}) AS {expected.name}"
            )
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
    return df.selectExpr(*exprs)


def _is_safe_cast(source: DataType, target: DataType) -> bool:
    """Return whether casting from ``source`` to ``target`` preserves the meaning of values."""
    if isinstance(source, NullType):
        return True
    if isinstance(target, ArrayType):
        return isinstance(source, ArrayType) and _is_safe_cast(
            source.elementType, target.elementType
        )
    if isinstance(target, IntegralType):
        is_integral_decimal = isinstance(source, DecimalType) and source.scale == 0
        return is_integral_decimal or isinstance(source, IntegralType)
    type_families = (
        (NumericType,),
        (StringType, VarcharType, CharType),
        (TimestampNTZType, TimestampType, DateType),
        (BooleanType,),
    )
    return any(
        isinstance(source, family) and isinstance(target, family)
        for family in type_families
    )
