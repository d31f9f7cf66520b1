"""Helpers for functions that Spark runs over Arrow batches inside its tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(batches: Iterator[pa.RecordBatch], columns: str | list[str], max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `max_bytes` of text, or of one row with longer texts."""
    for batch in batches:
        sizes = sum(pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
                    for c in ([columns] if isinstance(columns, str) else columns))
        ends = np.cumsum(sizes)
        start = 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's texts, null as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def with_columns(batch: pa.RecordBatch, new: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with columns added, or replaced where the name exists."""
    columns = dict(zip(batch.schema.names, batch.columns)) | new
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
