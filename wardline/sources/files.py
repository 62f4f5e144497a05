"""Path utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession

PathLike = str | os.PathLike


def read_file(spark: SparkSession, path: PathLike) -> bytes:
    """Read a small job resource from a Hadoop-compatible URI or a local path."""
    if urlparse(os.fspath(path)).scheme:
        return Location(spark, path).read_bytes()
    return Path(path).read_bytes()


class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self._spark = spark
        self.path = os.fspath(path)

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path.rstrip('/')}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def is_empty(self) -> bool:
        """Return whether the directory is empty or does not exist."""
        if not self.exists():
            return True
        return not self._file_system.listStatusIterator(self._hadoop_path).hasNext()

    def sha256(self) -> str:
        """Compute the file's SHA-256 hex digest without loading the whole file into memory."""
        digest_utils = getattr(
            self._spark._jvm, "org.apache.commons.codec.digest.DigestUtils"
        )
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return digest_utils.sha256Hex(stream)

    def copy_to(self, target: Location) -> None:
        """Copy a file of any size to ``target``, which must not already exist."""
        with (
            closing(self._file_system.open(self._hadoop_path)) as source,
            closing(target._file_system.create(target._hadoop_path, False)) as sink,
        ):
            source.transferTo(sink)

    def read_bytes(self) -> bytes:
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, creating parent directories as needed."""
        with closing(self._file_system.create(self._hadoop_path, True)) as stream:
            stream.write(content)

    def touch(self) -> None:
        """Write an empty marker file."""
        self.write_bytes(b"")

    def own_folder(self, prefix: str) -> ManagedFolder:
        """Create a uniquely named managed subdirectory."""
        folder = ManagedFolder(
            self._spark, (self / f"{prefix}-{uuid.uuid4().hex}").path
        )
        self._file_system.mkdirs(folder._hadoop_path)
        return folder

    def session_folder(self, prefix: str) -> Location:
        """Create a subdirectory that is deleted when the application exits."""
        folder = self.own_folder(prefix)
        self._file_system.deleteOnExit(folder._hadoop_path)
        return folder

    @contextmanager
    def staging_folder(self, prefix: str) -> Iterator[Location]:
        """Yield a new staging subdirectory that is deleted on success and kept on failure."""
        folder = self.own_folder(prefix)
        yield folder
        folder.remove()

    @cached_property
    def _hadoop_path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration())


class ManagedFolder(Location):
    """A directory created by the current run. Only these locations support deletion."""

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
