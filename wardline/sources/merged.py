"""Incremental upserts of partial aggregates into a bucketed table with one row per key."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardline.functions.text import Sql, identifier
from wardline.operators.grouping import aggregate
from wardline.sources.files import Location
from wardline.sources.literals import create_empty_df
from wardline.sources.scratch import temporary_table
from wardline.sources.store import TableStore

BUCKET = "bucket"


def range_bucket_expr(key_expr: Sql, span: int, num_buckets: int = 4096) -> Sql:
    """Build an expression that buckets keys in ranges of ``span``, modulo ``num_buckets``.

    With sequentially assigned keys, a batch affects only a few buckets. The modulo caps the
    partition count at ``num_buckets`` even when keys are sparse.
    """
    return f"CAST(pmod({key_expr} DIV {span}, {num_buckets}) AS INT)"


ENCOUNTER_BUCKET = range_bucket_expr("encounter_num", span=1_000_000)


@contextmanager
def bucketed_batch(
    rows: DataFrame, bucket: Sql
) -> Iterator[tuple[DataFrame, list[int]]]:
    """Materialize a batch with a bucket column and yield it with its distinct bucket IDs."""
    with temporary_table(
        rows.selectExpr("*", f"{bucket} AS {BUCKET}"), "batch"
    ) as batch:
        yield batch, [
            bucket_id for (bucket_id,) in batch.select(BUCKET).distinct().collect()
        ]


@dataclass(frozen=True)
class BucketedUpsertTable:
    """An upsert target that rewrites only the buckets affected by a batch.

    State is kept in the table itself, so late data is never dropped and no state accumulates in
    executor memory. Each batch is applied exactly once, even if it is replayed after a restart.

    Attributes:
        store, name: the target store and table name.
        schema: the schema of every batch.
        keys: the merge key columns.
        combine: the aggregate function (``max``, ``min`` or ``sum``) that merges the existing and
            incoming values of each non-key column.
        derived: additional columns, given as ``expression AS name``, computed after the merge.
        bucket: the expression that computes a row's partition from its keys.
    """

    store: TableStore
    name: str
    schema: StructType
    keys: Sequence[str]
    combine: Mapping[str, str]
    derived: Sequence[Sql] = ()
    bucket: Sql = ENCOUNTER_BUCKET

    def is_merged(self, batch_id: str) -> bool:
        """Recover any interrupted merge, then return whether the batch has been committed."""
        self.store.recover(self.name, BUCKET)
        return self.store.is_done(self.name, batch_id)

    def merge(self, updates_df: DataFrame, batch_id: str) -> None:
        """Upsert a batch into the table. ``updates_df`` must have at most one row per key."""
        if self.is_merged(batch_id):
            return
        if not self.store.has_changes(self.name):
            self.store.write(self.name, self._laid_out(updates_df), BUCKET)
            self._layout_marker.touch()
            self.store.mark_done(self.name, batch_id)
            return
        if not self._layout_marker.exists():
            raise ValueError(
                f"{self.store.path(self.name)} has other columns or buckets"
            )
        with bucketed_batch(updates_df, self.bucket) as (incoming_df, buckets):
            existing_df = self.store.read_partitions(
                self.name, self._no_rows.schema, BUCKET, buckets
            )
            merged_df = aggregate(
                existing_df.unionByName(incoming_df, allowMissingColumns=True),
                self.keys,
                **{
                    name: f"{agg}({identifier(name)})"
                    for name, agg in self.combine.items()
                },
            )
            self.store.rewrite(
                self.name, self._laid_out(merged_df), BUCKET, change=batch_id
            )

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if no batch has been committed."""
        if not self.store.has_changes(self.name):
            return self._no_rows.drop(BUCKET)
        return self.store.read(self.name, self._no_rows.schema).drop(BUCKET)

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        bucketed_df = rows.selectExpr("*", *self.derived, f"{self.bucket} AS {BUCKET}")
        return bucketed_df.hint("rebalance", BUCKET)

    @property
    def _layout_marker(self) -> Location:
        """Rows that were stored with other columns or buckets cannot be merged with these."""
        layout = f"{self.schema.simpleString()} {self.bucket}"
        return (
            self.store.folder / self.name / f"_layout_{zlib.crc32(layout.encode()):08x}"
        )

    @cached_property
    def _no_rows(self) -> DataFrame:
        return self._laid_out(create_empty_df(self.store.spark, self.schema))
