"""Tables that worker processes keep from one task to the next.

Spark reuses its worker processes for all jobs of a session, so what one operator
keeps there would stay beside the arrays of every later one. A process therefore
keeps one table at a time, and tasks that need none of it let it go.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_KEPT: dict[Hashable, Any] = {}


def keep(key: Hashable, make: Callable[[], Any]) -> Any:
    """What this process keeps under ``key``; made, in place of anything else, if new."""
    if key not in _KEPT:
        release()
        _KEPT[key] = make()
    return _KEPT[key]


def release() -> None:
    """Let go of what earlier tasks kept, and of Arrow's unused buffers."""
    if _KEPT:
        _KEPT.clear()
        gc.collect()  # tables and their owners may refer to each other
    pa.default_memory_pool().release_unused()
