"""Read warehouse tables from files, a catalog or a database."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.times import timestamp_ntz_literal
from wardline.session import run_concurrently
from wardline.sources.database import Database
from wardline.sources.files import Location, PathLike
from wardline.sources.schemas import (
    STAR_SCHEMA,
    SchemaError,
    conform_to_schema,
    get_declared_schema,
)


class Warehouse:
    """Expose the clinical star schema as DataFrames that conform to their declared schemas.

    Tables are loaded and validated lazily, so a job requires only the tables it reads.
    """

    def __init__(self, spark: SparkSession, load_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = load_table
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: PathLike, file_format: str = "parquet"
    ) -> Warehouse:
        """Create a warehouse from self-describing files; see :func:`resolve_table_path`."""

        def load_table(table: str) -> DataFrame:
            return spark.read.load(
                resolve_table_path(spark, folder, table, file_format), file_format
            )

        return cls(spark, load_table)

    @classmethod
    def in_catalog(cls, spark: SparkSession, schema: str | None = None) -> Warehouse:
        """Create a warehouse from catalog tables or views. Unqualified names use ``schema``."""
        return cls(spark, lambda table: spark.table(_qualify_table_name(table, schema)))

    @classmethod
    def in_database(
        cls, spark: SparkSession, database: Database, schema: str | None = None
    ) -> Warehouse:
        """Create a warehouse from a relational database.

        Every scan queries the database again, so copy large tables first.
        """
        return cls(
            spark,
            lambda table: database.read_table(
                spark, _qualify_table_name(table, schema)
            ),
        )

    def replacing(self, **overrides: DataFrame) -> Warehouse:
        """Return a warehouse with the given tables overridden, e.g. with validated facts."""

        def load_table(table: str) -> DataFrame:
            unqualified_name = table.rpartition(".")[2]
            return (
                overrides[unqualified_name]
                if unqualified_name in overrides
                else self.table(table)
            )

        return Warehouse(self.spark, load_table)

    def reopened(self) -> Warehouse:
        """Return a warehouse with refreshed file listings, for use in long-running jobs."""
        return Warehouse(self.spark, self._open_table)

    def as_of(self, cutoff: date) -> Warehouse:
        """Return a snapshot excluding facts and consent entries added at or after ``cutoff``.

        Rows with a null timestamp are kept. Other tables have no history and are not filtered.
        """

        def filter_before_cutoff(df: DataFrame, column: str) -> DataFrame:
            return df.filter(
                f"{column} < {timestamp_ntz_literal(cutoff)} OR {column} IS NULL"
            )

        return self.replacing(
            observation_fact=filter_before_cutoff(self.facts, "import_date"),
            optinout_patients=filter_before_cutoff(
                self.consent_register, "create_date"
            ),
        )

    def table(self, name: str) -> DataFrame:
        """Return a table by its unqualified or schema-qualified name."""
        name = name.lower()
        if name not in self._tables:
            get_declared_schema(name)
            self._tables[name] = conform_to_schema(self._open_table(name), name)
        return self._tables[name]

    def star_tables(self) -> dict[str, DataFrame]:
        """Return all six star schema tables, loading and validating them concurrently for speed."""
        run_concurrently(
            self.spark, self.table, sorted(STAR_SCHEMA.keys() - self._tables.keys())
        )
        return {name: self.table(name) for name in STAR_SCHEMA}

    @property
    def facts(self) -> DataFrame:
        return self.table("observation_fact")

    @property
    def patients(self) -> DataFrame:
        return self.table("patient_dimension")

    @property
    def visits(self) -> DataFrame:
        return self.table("visit_dimension")

    @property
    def patient_mapping(self) -> DataFrame:
        return self.table("patient_mapping")

    @property
    def encounter_mapping(self) -> DataFrame:
        return self.table("encounter_mapping")

    @property
    def consent_register(self) -> DataFrame:
        return self.table("optinout_patients")

    @property
    def hierarchy(self) -> DataFrame:
        return self.table("concept_hierarchy")

    @property
    def requests(self) -> DataFrame:
        return self.table("extract_requests")

    @property
    def model_nodes(self) -> DataFrame:
        return self.table("model_nodes")


def resolve_table_path(
    spark: SparkSession, folder: PathLike, table: str, file_format: str = "parquet"
) -> str:
    """Return the path of a table stored in ``folder`` as ``name.<format>`` or ``name``.

    For ``schema.name``, search the ``schema`` subfolder first, then the folder itself.
    """
    root = Location(spark, folder)
    for stem in dict.fromkeys([table.replace(".", "/"), table.rpartition(".")[2]]):
        for candidate in (root / f"{stem}.{file_format}", root / stem):
            if candidate.exists():
                return candidate.path
    raise SchemaError(f"table {table} is not in {root.path}")


def _qualify_table_name(table: str, schema: str | None) -> str:
    return f"{schema}.{table}" if schema and "." not in table else table
