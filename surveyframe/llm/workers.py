"""What a Python worker keeps between tasks: the tables of one operator at a time."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_held: dict[Hashable, Any] = {}


def held(key: Hashable, build: Callable[[], Any]) -> Any:
    """What ``build`` returned for ``key``, as long as no other operator has used the worker since."""
    if key not in _held:
        _held.clear()
        _held[key] = build()
    return _held[key]


def let_go() -> None:
    """Forget the tables kept, before a step that needs room for its own."""
    _held.clear()
