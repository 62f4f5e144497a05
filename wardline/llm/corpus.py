"""Shared Spark helpers for reading text columns, running Arrow UDFs and filtering documents."""

from __future__ import annotations

import ctypes
import io
import sys
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import wardline
from wardline.functions.text import identifier
from wardline.llm.arrays import chunk_texts
from wardline.operators.grouping import aggregate
from wardline.operators.joins import skew_safe_join
from wardline.sources.files import Location
from wardline.sources.scratch import materialize, new_scratch_path

Batches = Iterator[pa.RecordBatch]

ROW_KEY = ("id", "text_hash")
"""Join key for matching results back to input rows, even when IDs are null or duplicated."""

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Just below a power of two, since Arrow's buffers grow by doubling.
_BATCH_BYTES = 15 * 1024 * 1024

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def column(name: str) -> Column:
    return F.col(identifier(name))


def clean_text_column(name: str) -> Column:
    """Read a column as valid UTF-8 text, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Project documents to ``id``, ``text`` and ``text_hash``."""
    texts = documents.select(
        column(id_column).alias("id"), clean_text_column(text_column).alias("text")
    )
    return texts.withColumn("text_hash", F.xxhash64("text"))


def select_result_fields(
    documents: DataFrame, id_column: str, results: Column
) -> DataFrame:
    """Select each document's ID and expand the ``results`` struct into columns."""
    results_df = documents.select(
        column(id_column).alias("id"), results.alias("results")
    )
    return results_df.select(F.col("id").alias(id_column), "results.*")


def without_white_space(text: Column) -> Column:
    """Remove all spaces, tabs, line breaks and form feeds from a text column."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def make_batch_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that takes and returns Arrow arrays."""
    _prepare_session(SparkSession.active())

    def apply(*columns: pa.Array) -> pa.Array:
        result = func(*columns)
        _release_memory()
        return result

    apply.__name__ = getattr(func, "__name__", "apply")
    return F.arrow_udf(apply, return_type)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, chunk_bytes: int
) -> Callable[[Column], Column]:
    """Like :func:`make_batch_udf`, but pass whole texts to ``func`` in chunks of bounded size."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = list(chunk_texts(texts, chunk_bytes)) or [slice(0, 0)]
        return pa.concat_arrays(
            [func(texts[chunk].cast(pa.string())) for chunk in chunks]
        )

    return make_batch_udf(apply_in_chunks, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with this package available on the executors."""
    _prepare_session(df.sparkSession)

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    apply.__name__ = func.__name__
    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Batches], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``applyInArrow`` with this package available on the executors.

    Each group is passed to ``func`` as an iterator of batches.
    """
    _prepare_session(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)

    return df.groupBy(key).applyInArrow(apply, schema)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up its shuffle files."""
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        return materialize(df, label)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def materialize_with_row_ids(df: DataFrame, label: str) -> DataFrame:
    """Like :func:`stored`, but add a unique ``row`` ID to distinguish identical rows."""
    return stored(df.withColumn("row", F.monotonically_increasing_id()), label)


def filter_kept_rows(
    documents: DataFrame, decisions: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Drop the documents that ``decisions`` marks as not ``kept``, preserving all columns.

    ``decisions`` must have the ``ROW_KEY`` columns; unlisted documents are kept. If rows share an ID
    and text and only some are marked ``kept``, the one whose JSON encoding sorts first is retained.
    """
    key_decisions = aggregate(
        decisions, ROW_KEY, one_stays="max(kept)", all_stay="min(kept)"
    )
    keys_with_drops = stored(key_decisions.filter("NOT all_stay"), "losing")
    keyed_df = documents.select(
        column(id_column).alias("id"),
        F.xxhash64(clean_text_column(text_column)).alias("text_hash"),
        F.struct("*").alias("document"),
    )
    retained_df = skew_safe_join(keyed_df, keys_with_drops, ROW_KEY, "left_anti")
    if not (duplicate_keys := keys_with_drops.filter("one_stays")).isEmpty():
        duplicates_df = skew_safe_join(keyed_df, duplicate_keys, ROW_KEY, "left_semi")
        deduplicated_df = aggregate(
            duplicates_df, ROW_KEY, document="min_by(document, to_json(document))"
        )
        retained_df = retained_df.unionByName(deduplicated_df)
    return retained_df.select("document.*")


def _release_memory() -> None:
    """Return freed memory to the OS. Workers are reused, and their allocators would retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package and set an Arrow batch size suited to text, unless one is configured."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(_BATCH_BYTES))
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(wardline.__file__).parent
        # If the package was imported from an archive, it was already submitted with the job.
        if package_dir.is_dir():
            zip_buffer = io.BytesIO()
            with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
                for source in sorted(package_dir.rglob("*.py")):
                    archive.write(source, source.relative_to(package_dir.parent))
            target = Location(spark, new_scratch_path(spark, "library") + ".zip")
            target.write_bytes(zip_buffer.getvalue())
            sc.addPyFile(target.path)
        _shipped_app_ids.add(sc.applicationId)
