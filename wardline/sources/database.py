"""Parallel reads from a relational warehouse over JDBC."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from wardline.sources.schemas import get_declared_schema

CONNECTION_VARIABLES = ("DB_HOST", "DB_PORT", "DB_USER", "DB_PASSWORD", "DB_SCHEMA")

_HISTOGRAM_BUCKETS = 256
_UTC_PATTERN = re.compile(r"(Etc/)?(UTC|UCT|GMT([+-]?0+(:00)?)?|Universal|Zulu|Z)")
_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+)*")


class _KeyRange(NamedTuple):
    first: int
    last: int
    rows: int


@dataclass(frozen=True)
class Database:
    """A JDBC source with connection settings and limits on read parallelism.

    JDBC converts timestamps through the JVM's default time zone, which shifts some values. Reading
    timestamps therefore requires executors that run in UTC. The session time zone has no effect.

    Attributes:
        url: the JDBC URL.
        properties: connection properties, such as user and password. Excluded from ``repr``.
        rows_per_task: the target number of rows per read task.
        max_tasks: the maximum number of tasks, and therefore connections, per table.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    rows_per_task: int = 500_000
    max_tasks: int = 64

    @classmethod
    def from_environment(cls, env: Mapping[str, str] = os.environ) -> Database:
        """Configure a PostgreSQL source from the ``DB_*`` environment variables.

        ``DB_SCHEMA`` is the database name. The PostgreSQL JDBC jar must be on Spark's
        classpath.
        """
        missing = [name for name in CONNECTION_VARIABLES if name not in env]
        if missing:
            raise ValueError(f"the database connection needs {', '.join(missing)}")
        host, port, user, password, db_name = (
            env[name] for name in CONNECTION_VARIABLES
        )
        return cls(
            f"jdbc:postgresql://{host}:{int(port)}/{quote(db_name, safe='')}",
            {"user": user, "password": password, "driver": "org.postgresql.Driver"},
        )

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Run a query in the database's SQL dialect and read the result over one connection."""
        subquery = f"({sql.strip().rstrip(';')}\n) AS query_result"
        return self._read(spark, subquery)

    def read_table(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a warehouse table, range-partitioned on its first column if that is a BIGINT.

        Boundaries follow the actual key distribution, so gaps and outliers do not cause skew.
        The first and last ranges are open-ended, so every row falls in exactly one partition.
        """
        if not _TABLE_NAME_PATTERN.fullmatch(table):
            raise ValueError(f"not a table name: {table!r}")
        key = get_declared_schema(table).fields[0]
        is_bigint = key.dataType.simpleString() == "bigint"
        predicates = (
            self._range_predicates(spark, table, f'"{key.name}"') if is_bigint else None
        )
        return self._read(spark, table, predicates)

    def _read(
        self, spark: SparkSession, source: str, predicates: list[str] | None = None
    ) -> DataFrame:
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        df = spark.read.jdbc(
            self.url, source, predicates=predicates, properties=properties
        )
        if any(dtype.startswith("timestamp") for _, dtype in df.dtypes):
            _require_utc(spark)
        return df

    def _range_predicates(
        self, spark: SparkSession, table: str, key: str
    ) -> list[str] | None:
        bounds_sql = (
            f"SELECT MIN({key}) AS lo, MAX({key}) AS hi, COUNT({key}) AS n FROM {table}"
        )
        full_range = _KeyRange(*self.query(spark, bounds_sql).first())
        target_rows = max(self.rows_per_task, -(-full_range.rows // self.max_tasks))
        boundaries, row_count = [], 0
        for subrange in self._pieces(spark, table, key, full_range, target_rows):
            if row_count >= target_rows:
                boundaries.append(subrange.first)
                row_count = 0
            row_count += subrange.rows
        if not boundaries:
            return None
        return [
            f"({key} < {boundaries[0]} OR {key} IS NULL)",
            *(
                f"({key} >= {low} AND {key} < {high})"
                for low, high in pairwise(boundaries)
            ),
            f"({key} >= {boundaries[-1]})",
        ]

    def _pieces(
        self,
        spark: SparkSession,
        table: str,
        key: str,
        key_range: _KeyRange,
        target_rows: int,
    ) -> Iterator[_KeyRange]:
        """Recursively split a key range to the target size using database-side histograms."""
        if key_range.rows <= target_rows or key_range.first == key_range.last:
            yield key_range
            return
        width = (int(key_range.last) - int(key_range.first)) // _HISTOGRAM_BUCKETS + 1
        histogram_sql = f"""
            SELECT MIN(k) AS lo, MAX(k) AS hi, COUNT(*) AS n
            FROM (SELECT {key} AS k, CAST({key} AS BIGINT) / {width} AS bucket FROM {table}
                  WHERE {key} BETWEEN {key_range.first} AND {key_range.last}) AS bucketed
            GROUP BY bucket"""
        for bucket in sorted(self.query(spark, histogram_sql).collect()):
            yield from self._pieces(spark, table, key, _KeyRange(*bucket), target_rows)


def _require_utc(spark: SparkSession) -> None:
    probe_df = spark.range(spark.sparkContext.defaultParallelism)
    time_zones = probe_df.selectExpr(
        "java_method('java.time.ZoneId', 'systemDefault')"
    ).collect()
    for (zone,) in time_zones:
        if not _UTC_PATTERN.fullmatch(zone):
            raise ValueError(
                f"JDBC would shift times in {zone}; run with -Duser.timezone=UTC"
            )
