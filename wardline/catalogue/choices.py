"""Validation of caller-supplied names against allowed values."""

from __future__ import annotations

from collections.abc import Collection, Iterable


def validate_choices(
    kind: str, requested: Iterable[str], allowed: Collection[str]
) -> None:
    """Raise a ``ValueError`` listing any requested names that are not in ``allowed``."""
    unknown = [name for name in requested if name not in allowed]
    if unknown:
        raise ValueError(
            f"unknown {kind} {', '.join(unknown)}; choose from {', '.join(allowed)}"
        )
