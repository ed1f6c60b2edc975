"""Memory of the Python workers, which Spark keeps for later tasks."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable

import pyarrow as pa

_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it


def release_memory() -> None:
    """Give memory that this process has freed back to the system.

    Freed arrays and buffers otherwise stay with a worker while it waits, so an
    executor adds up the largest tasks that each of its workers ever had.
    """
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)  # what Python and numpy have freed


def releasing(work: Callable) -> Callable:
    """``work`` for one group of rows; what only it needed is given back afterwards."""

    @functools.wraps(work)
    def released(key, rows):
        try:
            return work(key, rows)
        finally:
            release_memory()

    return released
