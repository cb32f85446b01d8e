"""Count the words of each text that belong to passages shared with another text.

Byte-level deduplication misses passages made of short words and passages with different line
wrapping; this check detects them. A *window* is a sequence of `min_words` words, identified by a
64-bit hash computed by prefix doubling. Its *anchor* (a minimizer) is the smallest hash among its
half-length n-grams, so identical windows have the same anchor and each text has few anchors. Only
windows whose anchor occurs in another text are shuffled.

Both stages look for the hashes that are exclusive to one text and join them back to that text
alone, so texts that share a common hash are never joined with each other.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from barmill.functions.formulas import aliased_columns
from barmill.llm.batches import (
    build_binary_column,
    rebatch_by_text_size,
    flatten_binary_column,
    lengths_to_offsets,
)
from barmill.llm.scratch import scratch_tables
from barmill.operators.keyed import hint_shuffle_join
from barmill.runtime import materialize

TEXT_BYTES_AT_ONCE = 1 << 20
LONG_WORD_BYTES = 32
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def count_shared_words(df: DataFrame, min_words: int) -> DataFrame:
    """Return (doc_id, n_shared_words) for rows with a unique `doc_id` and a binary `text`.

    Texts that are absent from the result have no shared passages.
    """
    hashes_schema = "doc_id LONG, names ARRAY<LONG>"
    with scratch_tables(df.sparkSession) as write_scratch:
        anchors = write_scratch(
            df.mapInArrow(partial(_extract_anchors, min_words), hashes_schema)
        )
        candidates = _with_exclusive_hashes(
            anchors.selectExpr("doc_id", "size(names) AS n"), anchors
        )
        candidates = candidates.where("NOT n <=> size(own)")
        windows = write_scratch(
            df.join(hint_shuffle_join(candidates), "doc_id").mapInArrow(
                partial(_extract_candidate_windows, min_words),
                f"{hashes_schema}, gaps BINARY",
            )
        )
        counts = _with_exclusive_hashes(windows, windows).mapInArrow(
            partial(_count_covered_words, min_words), "doc_id LONG, n_shared_words LONG"
        )
        return materialize(write_scratch(counts))


def _with_exclusive_hashes(df: DataFrame, hashes_df: DataFrame) -> DataFrame:
    """Add `own`: the hashes in `hashes_df` that occur only in the row's text, or null if none."""
    exclusive_hashes = (
        hashes_df.selectExpr("doc_id", "explode(names) AS name")
        .groupBy("name")
        .agg(*aliased_columns(doc_id="min(doc_id)", last_id="max(doc_id)"))
        .where("doc_id = last_id")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(*aliased_columns(own="collect_list(name)"))
    )
    return df.join(hint_shuffle_join(exclusive_hashes), "doc_id", "left")


class _WordWindows:
    """The sliding word windows of a batch of texts, stored as parallel arrays.

    For each window, `row` is the index of its text, `start` is its word offset within the batch,
    `name` is its hash and `anchor` is its minimizer.
    """

    def __init__(self, texts: pa.Array, min_words: int):
        data, offsets = flatten_binary_column(texts)
        starts, ends = _find_word_bounds(data, offsets)
        word_hashes = _hash_words(data, starts, ends - starts)
        row_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
        )

        half_length = (min_words + 1) // 2
        half_hashes = _extend_runs_by_doubling(
            word_hashes, 1, half_length, _combine_hashes
        )
        window_hashes = _extend_runs_by_doubling(
            half_hashes, half_length, min_words, _combine_hashes
        )
        anchors = _extend_runs_by_doubling(
            half_hashes, 1, min_words - half_length + 1, np.minimum
        )
        self.start = np.flatnonzero(
            row_indices[: len(window_hashes)] == row_indices[min_words - 1 :]
        )
        self.row = row_indices[self.start]
        self.name, self.anchor = (
            hashes[self.start].view(np.int64) for hashes in (window_hashes, anchors)
        )

    def by_text(
        self, doc_ids: pa.Array, mask: np.ndarray, hashes: np.ndarray
    ) -> pa.RecordBatch:
        """Group the `hashes` of the windows selected by `mask` by text, omitting texts with none."""
        sizes = np.bincount(self.row[mask])
        row_indices = np.flatnonzero(sizes)
        hash_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(sizes[row_indices]), hashes[mask]
        )
        return pa.record_batch(
            {"doc_id": doc_ids.take(row_indices), "names": hash_lists}
        )


def _find_word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the words in a buffer of concatenated texts."""
    is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each word in full, using vectorised 8-byte chunks and a per-word fallback for long ones."""
    chunks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), 0, (1,)
    )
    first_chunk = chunks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = _combine_hashes(first_chunk, lengths.view(np.uint64))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = chunks[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = _combine_hashes(hashes[pending], chunk)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxh3_64_intdigest(data[starts[i] :][: lengths[i]])
    return _mix_hashes(_mix_hashes(hashes))


def _extend_runs_by_doubling(
    values: np.ndarray, length: int, target_length: int, combine: Callable
) -> np.ndarray:
    """Combine the values of sliding windows of `length` into values for windows of `target_length`."""
    while step := min(length, target_length - length):
        values = combine(values[:-step], values[step:])
        length = length + step
    return values


def _combine_hashes(former: np.ndarray, latter: np.ndarray) -> np.ndarray:
    combined = _mix_hashes(former)
    combined += latter
    return combined


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    mixed = values >> np.uint64(32)
    mixed ^= values
    mixed *= _ODD_MULTIPLIER
    return mixed


def _is_shared(hashes: pa.Array | np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    return ~np.asarray(pc.is_in(hashes, batch["own"].flatten()), bool)


def _extract_anchors(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, TEXT_BYTES_AT_ONCE):
        windows = _WordWindows(batch["text"], min_words)
        is_new_anchor = np.diff(windows.row, prepend=-1) > 0
        is_new_anchor[1:] |= windows.anchor[1:] != windows.anchor[:-1]
        yield windows.by_text(batch["doc_id"], is_new_anchor, windows.anchor)


def _extract_candidate_windows(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, TEXT_BYTES_AT_ONCE):
        windows = _WordWindows(batch["text"], min_words)
        is_candidate = _is_shared(windows.anchor, batch)
        candidates = windows.by_text(batch["doc_id"], is_candidate, windows.name)
        # Delta-encode the window starts. Most deltas are 1, so they compress well.
        gaps = np.diff(windows.start[is_candidate], prepend=0).astype(np.int32)
        offsets = (
            candidates["names"].offsets.to_numpy().astype(np.int64) * gaps.itemsize
        )
        yield candidates.append_column(
            "gaps", build_binary_column(gaps.view(np.uint8), offsets)
        )


def _count_covered_words(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the words covered by shared windows in each text, counting overlaps once."""
    for batch in batches:
        is_shared = _is_shared(batch["names"].flatten(), batch)
        row_indices = np.repeat(np.arange(len(batch)), batch["names"].value_lengths())[
            is_shared
        ]
        starts = np.cumsum(
            flatten_binary_column(batch["gaps"])[0].view(np.int32), dtype=np.int64
        )
        gaps = np.diff(starts[is_shared], prepend=0)
        n_new_words = np.where(
            np.diff(row_indices, prepend=-1) > 0, min_words, np.minimum(gaps, min_words)
        )
        counts = np.bincount(row_indices, n_new_words, len(batch)).astype(np.int64)
        yield pa.record_batch({"doc_id": batch["doc_id"], "n_shared_words": counts})
