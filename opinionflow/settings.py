"""Validation and override helpers shared by the job settings classes."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import fields, is_dataclass, replace
from typing import Any, TypeVar

Settings = TypeVar("Settings")


def require_choice(kind: str, name: Any, choices: Collection[Any]) -> None:
    """Raise ValueError if `name` is not in `choices`, to fail fast before any Spark job starts."""
    if name not in choices:
        raise ValueError(
            f"unknown {kind} {name!r}; expected one of: {', '.join(map(str, choices))}"
        )


def with_overrides(defaults: Settings, overrides: Mapping[str, Any] | None) -> Settings:
    """Copy a settings dataclass with overrides from parsed YAML or JSON, merging nested settings recursively."""
    changes = {}
    for name, value in (overrides or {}).items():
        require_choice("setting", name, [field.name for field in fields(defaults)])
        current = getattr(defaults, name)
        if is_dataclass(current):
            changes[name] = with_overrides(current, value)
        else:
            changes[name] = tuple(value) if isinstance(value, list) else value
    return replace(defaults, **changes)
