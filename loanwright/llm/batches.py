"""Bounded slices of Arrow batches for Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut batches into slices of about SLICE_BYTES of text (one row at least), null texts as ''.

    Only one slice of texts is held as Python strings, however many rows a batch has.
    """
    for batch in batches:
        texts, start, size = [], 0, 0
        for i, value in enumerate(batch.column(column)):
            text = value.as_py() or ""
            texts.append(text)
            size += len(text)
            if size >= SLICE_BYTES:
                yield batch.slice(start, i + 1 - start), texts
                texts, start, size = [], i + 1, 0
        if texts:
            yield batch.slice(start), texts


def arrow_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """As `text_slices`, but the texts stay in Arrow memory."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            taken = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, taken + SLICE_BYTES, "right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop
