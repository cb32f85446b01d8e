"""Convert between Arrow columns and flat NumPy arrays inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each item's start offset when concatenated, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def build_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from bytes and row offsets; the inverse of `flatten_binary_column`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def gather_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenation of all `data[start:end]` slices, and their offsets."""
    offsets = lengths_to_offsets(ends - starts)
    indices = np.repeat(starts - offsets[:-1], ends - starts)
    indices += np.arange(offsets[-1])
    return data[indices], offsets


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices, each totalling at most `limit` plus its last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `max_bytes` of `text` to bound a task's memory use."""
    for batch in batches:
        _, offsets = flatten_binary_column(batch["text"])
        yield from (
            batch[row_slice] for row_slice in chunk_by_size(np.diff(offsets), max_bytes)
        )
