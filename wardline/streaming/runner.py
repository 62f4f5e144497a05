"""Streaming source for the fact table, with append and ``foreachBatch`` sinks."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardline.functions.text import Sql
from wardline.operators.grouping import aggregate
from wardline.sources.files import Location, PathLike
from wardline.sources.literals import create_empty_df
from wardline.sources.merged import BucketedUpsertTable
from wardline.sources.schemas import get_declared_schema
from wardline.sources.store import TableStore
from wardline.sources.warehouse import resolve_table_path

MAX_BATCH_BYTES = 256 * 2**30
"""Approximate micro-batch size limit, which bounds the work lost if a job stops mid-backlog."""

# By default Spark ignores files over a week older than the newest, which could skip restored files.
_MAX_FILE_AGE = "36500d"


def read_fact_stream(
    spark: SparkSession, folder: PathLike, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read the Parquet fact table in a warehouse folder as a streaming DataFrame."""
    parent, _, name = resolve_table_path(spark, folder, "observation_fact").rpartition(
        "/"
    )
    # Use a glob pattern so the name can match either a directory or a single file.
    pattern = re.sub(r"([\\{}\[\]*?])", r"\\\1", parent) + f"/{{{name}}}"
    schema = get_declared_schema("observation_fact")
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=max_batch_bytes, maxFileAge=_MAX_FILE_AGE)
        .parquet(pattern)
        .selectExpr(*schema.names)
    )


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a function that reads its output table."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all facts that have arrived since the last run, stop, and return the table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a query that processes new facts every ``interval`` until it is stopped."""
        return self.writer.trigger(processingTime=interval).start()

    def showing(self, transform: Callable[[DataFrame], DataFrame]) -> StreamJob:
        """Return a copy of this job that applies ``transform`` when reading its output."""
        return replace(self, read=lambda: transform(self.read()))


def build_append_job(stream_df: DataFrame, store: TableStore, name: str) -> StreamJob:
    """Build a job that appends a stream to a table using Spark's exactly-once file sink."""

    def read_output() -> DataFrame:
        if not store.exists(name):
            return create_empty_df(store.spark, stream_df.schema)
        return store.read(name, stream_df.schema)

    writer = _build_checkpointed_writer(stream_df, store, name).format(
        store.file_format
    )
    return StreamJob(
        writer.options(path=store.path(name), **store.format_options), read_output
    )


def build_encounter_upsert_job(
    facts: DataFrame,
    store: TableStore,
    name: str,
    *,
    measures: Mapping[str, Sql],
    combine: str,
    derived: Sequence[Sql],
) -> StreamJob:
    """Build a job that upserts one row of running aggregates per encounter.

    Args:
        facts: streaming DataFrame, already limited to the rows and columns the measures need.
        measures: aggregate expressions evaluated per micro-batch, keyed by output column.
        combine: ``max`` or ``min``, used to merge those aggregates across batches.
        derived: columns computed from the merged measures.
    """

    def aggregate_by_encounter(df: DataFrame) -> DataFrame:
        return aggregate(df, ["encounter_num"], **measures)

    table = BucketedUpsertTable(
        store,
        name,
        schema=aggregate_by_encounter(facts).schema,
        keys=["encounter_num"],
        combine=dict.fromkeys(measures, combine),
        derived=derived,
    )
    writer = build_foreach_batch_writer(
        facts,
        store,
        name,
        lambda batch_df, batch_id: table.merge(
            aggregate_by_encounter(batch_df), batch_id
        ),
    )
    return StreamJob(writer, table.read)


def build_foreach_batch_writer(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with each batch and an ID stable across retries.

    Spark's batch numbers reset if the checkpoint is deleted. Prefixing them with a unique stream
    ID prevents the new stream's batches from being mistaken for ones already processed.
    """
    stream_id_dir = _progress(store, name) / "identity"
    if stream_id_dir.is_empty():
        (stream_id_dir / uuid.uuid4().hex).touch()
    [stream_id] = stream_id_dir.names()
    return _build_checkpointed_writer(stream_df, store, name).foreachBatch(
        lambda batch_df, batch_number: process_batch(
            batch_df, f"{stream_id}-{batch_number}"
        )
    )


def _build_checkpointed_writer(
    stream_df: DataFrame, store: TableStore, name: str
) -> DataStreamWriter:
    return stream_df.writeStream.option(
        "checkpointLocation", _progress(store, name).path
    )


def _progress(store: TableStore, name: str) -> Location:
    """Return the checkpoint location, stored alongside the table to keep the two together."""
    return store.folder / "_progress" / name
