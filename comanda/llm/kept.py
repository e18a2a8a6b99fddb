"""What a Python worker keeps from one task to the next.

Spark goes on using a worker for later steps, which would run beside whatever an earlier one left. So one
thing is kept at a time, and steps that keep nothing let go of it first."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_kept: dict[Hashable, Any] = {}


def keep(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returned when this worker last asked for ``key``, made anew if it was let go since."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def let_go() -> None:
    _kept.clear()
