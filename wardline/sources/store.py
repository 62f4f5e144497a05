"""File-based storage for output tables, with overwrites and recoverable staged rewrites."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardline.functions.text import identifier
from wardline.sources.files import Location, PathLike
from wardline.sources.literals import create_empty_df
from wardline.sources.scratch import new_scratch_path

_log = logging.getLogger(__name__)

_READY_MARKER_PREFIX = "_ready_"

# Text formats need these options to preserve microseconds, whitespace, quotes and line breaks.
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_TEXT_FORMAT_OPTIONS = {
    "json": _MICROSECOND_TIMESTAMP_OPTIONS,
    "csv": {
        **_MICROSECOND_TIMESTAMP_OPTIONS,
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class TableStore:
    """File-based Spark tables, one per subdirectory. Each table supports one writer at a time.

    Alongside the tables, ``_claimed`` tracks the subdirectories created by jobs, with their formats
    and schemas. ``_done`` holds commit markers and ``_staged`` holds in-progress rewrites. A single
    partition can be addressed as a table named ``table/column=value``.
    """

    def __init__(
        self, spark: SparkSession, folder: PathLike, file_format: str = "parquet"
    ):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.file_format = file_format
        self.format_options = _TEXT_FORMAT_OPTIONS.get(file_format, {})

    def path(self, table: str) -> str:
        return (self.folder / table).path

    def exists(self, table: str) -> bool:
        return (self.folder / table).exists()

    def holding(self, table: str) -> TableStore:
        """Return a copy of this store that uses the table's recorded file format."""
        file_format = self._layout(table).get("format", self.file_format)
        return TableStore(self.spark, self.folder.path, file_format)

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a table with its recorded schema, or with the given schema and column order."""
        if schema is None:
            return self._load(self.path(table), self._written_schema(table))
        return self._load(self.path(table), schema).selectExpr(
            *map(identifier, schema.names)
        )

    def read_partitions(
        self, table: str, schema: StructType, column: str, values: Iterable[int]
    ) -> DataFrame:
        """Read the given partitions, skipping missing ones, without listing the whole table."""
        partition_dirs = (self.folder / table / f"{column}={value}" for value in values)
        paths = [
            partition_dir.path
            for partition_dir in partition_dirs
            if partition_dir.exists()
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        df = self._load(paths, schema, basePath=self.path(table))
        return df.selectExpr(*map(identifier, schema.names))

    def claim(self, table: str) -> str:
        """Register a table and return its path. Fail if the directory holds unmanaged files."""
        name = table.partition("/")[0]
        if not name or {".", ".."} & set(table.split("/")):
            raise ValueError(f"not a table name: {table!r}")
        marker = self._claim_marker(table)
        if not marker.exists():
            if not (self.folder / name).is_empty():
                raise FileExistsError(
                    f"{self.path(name)} holds files that no job has written"
                )
            marker.touch()
        return self.path(table)

    def write(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table and read it back. For CSV, nested columns are serialized as JSON."""
        if self.file_format == "csv":
            nested_columns = (name for name, dtype in rows.dtypes if "<" in dtype)
            rows = rows.withColumns(
                {name: F.to_json(identifier(name)) for name in nested_columns}
            )
        self.claim(table)
        self.holding(table).recover(table, partition_by)
        self._save(
            rows, self._claim_for(table, rows, partition_by), partition_by, "static"
        )
        return self.read(table, rows.schema)

    def write_partitions(self, table: str, rows: DataFrame, *partition_by: str) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._save(
            rows,
            self._claim_for(table, rows, *partition_by),
            list(partition_by),
            "dynamic",
        )

    def append(self, table: str, rows: DataFrame, partition_by: str) -> None:
        """Append rows to a partitioned table. Not idempotent: a retry writes duplicates."""
        path = self._claim_for(table, rows, partition_by)
        rows.write.save(
            path, self.file_format, "append", partition_by, **self.format_options
        )

    def rewrite(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None = None,
        change: str = "",
    ) -> None:
        """Overwrite a table, or just the affected partitions, with rows derived from that table.

        The rows are fully staged before the table is modified. After an interruption, either the
        table is unchanged or :meth:`recover` can complete the rewrite.
        """
        self.claim(table)
        change = change or uuid.uuid4().hex
        with (self.folder / "_staged" / table).staging_folder("rows") as staging_dir:
            self._save(rows, (staging_dir / "table").path, None, "static")
            (staging_dir / f"{_READY_MARKER_PREFIX}{change}").touch()
            self._publish(staging_dir, table, partition_by, change, rows.schema)

    def recover(self, table: str, partition_by: str | None = None) -> None:
        """Complete any rewrite that a previous run staged but did not commit."""
        staging_root = self.folder / "_staged" / table
        for name in staging_root.names():
            if "=" in name:
                self.recover(f"{table}/{name}")
                continue
            staging_dir = staging_root / name
            for marker in staging_dir.names():
                change = marker.removeprefix(_READY_MARKER_PREFIX)
                if marker.startswith(_READY_MARKER_PREFIX) and not self.is_done(
                    table, change
                ):
                    schema = None if partition_by else self._written_schema(table)
                    self._publish(staging_dir, table, partition_by, change, schema)
                    _log.warning(
                        "Completed %s from %s, which can now go.",
                        table,
                        staging_dir.path,
                    )

    def is_done(self, table: str, change: str) -> bool:
        return (self.folder / "_done" / table / change).exists()

    def mark_done(self, table: str, change: str) -> None:
        (self.folder / "_done" / table / change).touch()

    def has_changes(self, table: str) -> bool:
        """Return whether the table has any commit markers."""
        return not (self.folder / "_done" / table).is_empty()

    def _claim_marker(self, table: str) -> Location:
        return self.folder / "_claimed" / table.partition("/")[0]

    def _claim_for(self, table: str, rows: DataFrame, *partition_by: str | None) -> str:
        """Like :meth:`claim`, but also record the format and schema of the data files."""
        path = self.claim(table)
        data_schema = StructType(
            [field for field in rows.schema if field.name not in partition_by]
        )
        layout = {"format": self.file_format, "schema": data_schema.jsonValue()}
        if layout != self._layout(table):
            self._claim_marker(table).write_bytes(json.dumps(layout).encode())
        return path

    def _layout(self, table: str) -> dict:
        marker = self._claim_marker(table)
        return json.loads(marker.exists() and marker.read_bytes() or "{}")

    def _written_schema(self, table: str) -> StructType | None:
        layout = self._layout(table)
        return StructType.fromJson(layout["schema"]) if layout else None

    def _publish(
        self,
        staging_dir: Location,
        table: str,
        partition_by: str | None,
        change: str,
        schema: StructType | None,
    ) -> None:
        staged_df = self._load((staging_dir / "table").path, schema)
        self._save(staged_df, self.claim(table), partition_by, "dynamic")
        self.mark_done(table, change)

    def _load(
        self, path: str | list[str], schema: StructType | None, **options: str
    ) -> DataFrame:
        options |= self.format_options
        if self.file_format == "csv":
            # Override nullValue so that quoted empty strings are not read as null.
            options["nullValue"] = "\0"
        return self.spark.read.load(path, self.file_format, schema, **options)

    def _save(
        self,
        rows: DataFrame,
        path: str,
        partition_by: str | list[str] | None,
        overwrite_mode: str,
    ) -> None:
        rows.write.save(
            path,
            self.file_format,
            mode="overwrite",
            partitionBy=partition_by,
            partitionOverwriteMode=overwrite_mode,
            **self.format_options,
        )
        _log.info("Wrote %s.", path)


def open_store(spark: SparkSession, folder: PathLike | None = None) -> TableStore:
    """Open a Parquet table store in ``folder``, defaulting to a new scratch path."""
    return TableStore(spark, folder or new_scratch_path(spark, "output"))
