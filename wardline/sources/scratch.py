"""Scratch storage for intermediate tables in the cluster's shared checkpoint directory.

The tables survive executor loss. Each application writes to its own subdirectory, which is deleted
when the application exits.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from wardline.sources.files import Location, ManagedFolder, PathLike

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_table_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_folder_lock = threading.Lock()
_add_file_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's scratch directory."""
    return f"{_get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back to avoid recomputation.

    Unlike ``checkpoint()``, this allows downstream column pruning and gives the planner accurate
    size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    folder = Location(spark, _get_application_folder(spark)).own_folder(label)
    materialized_df = _write_and_read_back(rows, (folder / "table").path)
    _table_folders[materialized_df] = folder
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from :func:`materialize`. They cannot be read again."""
    for df in dfs:
        _table_folders.pop(df).remove()


@contextmanager
def temporary_table(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but scoped to a ``with`` block, for long-running applications."""
    materialized_df = materialize(rows, label)
    yield materialized_df
    delete_materialized(materialized_df)


def checkpoint_to_shared_folder(rows: DataFrame) -> DataFrame:
    """Checkpoint to shared storage, truncating lineage but keeping partitioning and row order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def distribute_file(spark: SparkSession, path: PathLike) -> str:
    """Distribute a file to the executors and return its ``SparkFiles`` name.

    Spark identifies these files by name only, so a copy named by content hash avoids collisions.
    """
    source = Location(spark, path)
    name = f"file-{source.sha256()}"
    staged_file = Location(spark, _get_application_folder(spark)) / name
    with _add_file_lock:
        if not staged_file.exists():
            source.copy_to(staged_file)
            spark.sparkContext.addFile(staged_file.path)
    return name


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> str:
    with _folder_lock:
        shared_dir = get_shared_folder(spark)
        key = (spark.sparkContext.applicationId, shared_dir)
        if key not in _application_folders:
            _application_folders[key] = (
                Location(spark, shared_dir).session_folder("wardline").path
            )
        return _application_folders[key]
