"""Memory of the Python processes that run tasks."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa


def release_freed() -> None:
    """Give memory that this process no longer uses back to the system.

    Spark keeps Python processes for later tasks. What a task has freed otherwise
    stays with its process and adds to what the next one needs. Takes a few
    milliseconds; where the C library has no such call, only Arrow's share goes.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)
