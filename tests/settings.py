"""Context managers for overriding Spark configuration and injecting failures in tests."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from wardline import TableStore


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def power_cut(table: str, *, emptying: bool = False) -> Iterator[None]:
    """Inject and expect a failure after ``table`` is written, or truncated if ``emptying`` is set."""
    original_save = TableStore._save

    def failing_save(store, df, path, *args):
        is_target = path == store.path(table)
        original_save(store, df.limit(0) if is_target and emptying else df, path, *args)
        if is_target:
            raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(TableStore, "_save", failing_save)
        yield
