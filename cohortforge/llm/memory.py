"""Utilities for limiting the off-heap executor memory used by Python workers."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa

# Spark's default 10,000-row batch is tens of megabytes of text, and each task holds several copies off-heap.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks, and their allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
