"""Arrow batches in portions, so that tasks hold little at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

PORTION_ROWS = 1000


def portions(batches: Iterator[pa.RecordBatch], rows: int = PORTION_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``rows``; what earlier batches took is given back.

    Results made per slice leave the task before the next slice is worked on.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        pa.default_memory_pool().release_unused()
