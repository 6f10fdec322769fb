"""Limit Python worker memory usage. Spark reuses workers across jobs, and idle ones count against executor memory."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa

_step_caches: list = []
_trim_heap = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def step_cache(function: Callable) -> Callable:
    """Cache the function's latest result across tasks until the worker runs a different step."""
    _step_caches.append(lru_cache(maxsize=1)(function))
    return _step_caches[-1]


@contextmanager
def running(step: Callable) -> Iterator[None]:
    """Wrap a call to ``step``: clear caches on entry if the step has changed, and release freed memory on exit."""
    function = getattr(step, "func", step)
    _switch_step(getattr(function, "__qualname__", type(function).__qualname__))
    try:
        yield
    finally:
        release_freed_memory()


def release_freed_memory() -> None:
    """Release freed pages to the OS. Arrow's allocator would otherwise retain them while the worker is idle."""
    pa.default_memory_pool().release_unused()
    if _trim_heap:
        _trim_heap(0)


@lru_cache(maxsize=1)
def _switch_step(step: str) -> None:
    """Clear all step caches and release freed memory. Memoized so that it runs only when ``step`` changes."""
    for cache in _step_caches:
        cache.cache_clear()
    release_freed_memory()
