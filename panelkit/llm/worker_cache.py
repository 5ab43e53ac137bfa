"""What a Python worker process keeps from task to task."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_kept: dict[Hashable, Any] = {}


def keep(key: Hashable, make: Callable[[], Any]) -> Any:
    """The object kept under ``key``, made if it is not there.

    A worker serves one job after the other, so the object of an earlier job is
    dropped first: only one is ever held.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]
