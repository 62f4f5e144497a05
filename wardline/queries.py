"""The ready-made queries of all packages, by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "plans",
    "jobs",
    "quality",
    "masterdata",
    "reports",
    "ml",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Every public function of a ``queries`` module. Each needs only a session and a folder."""
    modules = (import_module(f"wardline.{package}.queries") for package in _PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
