"""Entry points for running stored SQL queries and scripts against a warehouse directory."""

from __future__ import annotations

from datetime import date
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.text import literal
from wardline.operators.grouping import aggregate
from wardline.plans.cohort import STANDARD_STUDY
from wardline.sources.files import PathLike
from wardline.sources.statements import run_query_file, run_and_store_script
from wardline.sources.store import open_store
from wardline.sources.warehouse import Warehouse

MEASUREMENT_USAGE_SQL_PATH = Path(__file__).with_name("measurement_usage.sql")
FEVER_SCRIPT_PATH = Path(__file__).with_name("fever_script.sql")


def run_stored_query(
    spark: SparkSession,
    folder: str,
    path: PathLike = MEASUREMENT_USAGE_SQL_PATH,
    start: date = STANDARD_STUDY.start,
    end: date = STANDARD_STUDY.end,
) -> DataFrame:
    """Run a query file with ``:start`` and ``:end`` bound. Defaults to the LOINC usage query."""
    return run_query_file(
        Warehouse.in_folder(spark, folder), path, start=start, end=end
    )


def run_stored_script(
    spark: SparkSession,
    folder: str,
    script: PathLike = FEVER_SCRIPT_PATH,
    start: date = STANDARD_STUDY.start,
    end: date = STANDARD_STUDY.end,
    output: str | None = None,
) -> DataFrame:
    """Write a SQL script's tables and summarize each by site. Defaults to the fever script."""
    warehouse = Warehouse.in_folder(spark, folder)
    store = open_store(spark, output)
    column_types = {
        "site": "STRING",
        "encounter_num": "BIGINT",
        "temperature": "DECIMAL(28, 5)",
    }

    def select_summary_columns(table_name: str, df: DataFrame) -> DataFrame:
        cast_exprs = (
            f"CAST({column if column in df.columns else 'NULL'} AS {dtype}) AS {column}"
            for column, dtype in column_types.items()
        )
        return df.selectExpr(f"{literal(table_name)} AS table_name", *cast_exprs)

    tables = run_and_store_script(warehouse, script, store, start=start, end=end)
    return aggregate(
        reduce(DataFrame.union, map(select_summary_columns, tables, tables.values())),
        ["table_name", "site"],
        row_count="count(1)",
        encounters="count(DISTINCT encounter_num)",
        mean_temperature="double(sum(temperature)) / nullif(count(temperature), 0)",
    )
