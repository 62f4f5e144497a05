"""Deliveries: sets of related output tables described by a manifest."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from wardline.session import run_concurrently
from wardline.sources.literals import create_empty_df
from wardline.sources.store import TableStore

MANIFEST_FILE = "_manifest.json"


def deliver(
    store: TableStore, kind: str, tables: Mapping[str, DataFrame], **metadata: Any
) -> dict[str, DataFrame]:
    """Write tables concurrently, replacing any previous delivery, and return the stored tables.

    Tables found only in the previous delivery are truncated so that no stale rows remain. The
    manifest records the file format, schemas, ``metadata`` and completion status. A directory
    holds a single delivery, so writing a different ``kind`` raises ``FileExistsError``.
    """
    previous = read_manifest(store)
    if previous.get("kind", kind) != kind:
        raise FileExistsError(
            f"{store.folder.path} holds the tables of a {previous['kind']} job"
        )
    previous_names = {*previous.get("tables", ()), *previous.get("emptied", ())}
    truncated_tables = {
        name: create_empty_df(store.spark, store.holding(name).read(name).schema)
        for name in sorted(previous_names - tables.keys())
        if store.exists(name)
    }
    manifest = {
        "kind": kind,
        **metadata,
        "format": store.file_format,
        "tables": {name: dict(df.dtypes) for name, df in tables.items()},
        "emptied": list(truncated_tables),
    }
    all_tables = {**tables, **truncated_tables}
    for name in all_tables:
        store.claim(name)
    _write_manifest(store, {"complete": False, **manifest})
    stored_dfs = run_concurrently(
        store.spark, lambda name: store.write(name, all_tables[name]), all_tables
    )
    _write_manifest(store, {"complete": True, **manifest})
    return dict(zip(tables, stored_dfs))


def read_manifest(store: TableStore) -> dict[str, Any]:
    """Return the store's manifest, or an empty dict if it has none."""
    file = store.folder / MANIFEST_FILE
    return json.loads(file.read_bytes()) if file.exists() else {}


def list_delivered_tables(store: TableStore, kind: str) -> list[str]:
    """List the delivery's tables if it matches ``kind``. Raise ``ValueError`` if incomplete."""
    manifest = read_manifest(store)
    if not manifest or manifest.get("kind", kind) != kind:
        return []
    if not manifest["complete"] or "tables" not in manifest:
        raise ValueError(
            f"the {kind} in {store.folder.path} is incomplete; run its job again"
        )
    return list(manifest["tables"])


def _write_manifest(store: TableStore, manifest: Mapping[str, Any]) -> None:
    (store.folder / MANIFEST_FILE).write_bytes(
        json.dumps(manifest, default=str, indent=2).encode()
    )
