"""Memory of the Python workers, which live on between tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def releasing(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """`run`, which afterwards hands memory that Arrow keeps for later back to the system.

    An idle worker would otherwise hold the room of its largest batches while
    other work runs on the same executor.
    """
    def task(batches: Batches) -> Batches:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
    return task
