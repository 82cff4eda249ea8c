"""Small helpers for functions that turn streams of Arrow batches into others."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

# Input rows handled, and output bytes gathered, before a batch is handed on:
# bounds a worker's memory however long the texts are.
ROWS_PER_SLICE = 512
BYTES_PER_BATCH = 8 << 20


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_PER_SLICE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def rows_to_batches(rows: Iterator[tuple], schema: pa.Schema,
                    size: Callable[[tuple], int] = lambda row: 64) -> Iterator[pa.RecordBatch]:
    """Gather row tuples into batches of about ``BYTES_PER_BATCH`` by ``size(row)``."""
    pending: list[tuple] = []
    held = 0

    def flush() -> pa.RecordBatch:
        columns = zip(*pending, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    for row in rows:
        pending.append(row)
        held += size(row)
        if held >= BYTES_PER_BATCH or len(pending) >= 10_000:
            yield flush()
            pending, held = [], 0
    if pending:
        yield flush()
