"""Keep the Python workers of an executor small between tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def freed_after(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``run``, giving the memory it no longer uses back to the system at its end.

    Spark keeps a worker for later tasks. What one task has freed would else stay
    with the worker, beside all that other stages and the executor itself need.
    """

    def whole(batches: Batches) -> Batches:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
        if trim:
            trim(0)

    return whole
