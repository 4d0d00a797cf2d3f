"""Keep Python workers small between tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def tidy(task: Task) -> Task:
    """The task, which at its end returns the memory it no longer uses to the system.

    Spark keeps its Python workers for later tasks, and each would hold on to the most
    memory that any task took. An executor can have several workers per core.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.pythonapi, "malloc_trim", None)  # only the GNU C library has it
        if trim:
            trim(0)
    return run
