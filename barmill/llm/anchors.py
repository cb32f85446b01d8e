"""Content-defined anchors (minimizers), which match wherever the same substring occurs."""

from collections.abc import Iterator

import numpy as np

NGRAM_BYTES = 8
POSITIONS_PER_CHUNK = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class MinimizerAnchors:
    """Map each position to its anchor: the lowest-hash n-gram start in a `stride`-position window.

    An anchor depends only on the window's `stride + NGRAM_BYTES - 1` bytes. Anchor i is located at
    `place[i]` in text `row[i]` and covers the positions from `first[i]` up to but excluding
    `first[i + 1]`. Prose has about one anchor per `stride / 2` bytes, and text with a shorter
    period has one per period.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, stride: int):
        self._data, self._offsets = data, offsets
        self.place, self.first = _compute_minimizers(data, stride)
        self.row = np.searchsorted(offsets, self.place, "right") - 1
        # Anchors near the end of a text depend on the next text, so they cannot delimit a phrase.
        in_bounds = self.serving(stride + NGRAM_BYTES - 1)
        starts_phrase = in_bounds[:-1] & in_bounds[1:] & (self.row[:-1] == self.row[1:])
        self.phrase_length = np.append(np.diff(self.place) * starts_phrase, 0)

    def of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of each position's anchor."""
        return np.searchsorted(self.first, positions, "right") - 1

    def serving(self, length: int) -> np.ndarray:
        """Return a mask of anchors that cover the start of a `length`-byte span in their text."""
        starts = self._offsets[self.row]
        ends = self._offsets[self.row + 1]
        return (self.first[1:] > starts) & (self.first[:-1] <= ends - length)

    def periodic_runs(self, min_length: int) -> Iterator[tuple[int, int, int]]:
        """Yield (first anchor, last anchor, period) for each run of one repeated phrase.

        Runs shorter than `min_length` bytes are skipped.
        """
        boundaries = np.flatnonzero(np.diff(self.phrase_length, prepend=0))
        for i in np.flatnonzero(np.diff(self.place[boundaries]) >= min_length):
            first = boundaries[i]
            last = boundaries[i + 1]
            period = self.phrase_length[boundaries[i]]
            run = self._data[self.place[first] : self.place[last]]
            if period and np.array_equal(run[period:], run[:-period]):
                yield first, last, period


def _compute_minimizers(data: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray]:
    n_windows = len(data) - stride - NGRAM_BYTES + 2
    window_start_chunks, position_chunks = [], []
    for chunk_start in range(0, n_windows, POSITIONS_PER_CHUNK):
        n_grams = min(POSITIONS_PER_CHUNK, n_windows - chunk_start) + stride - 1
        keys = np.ndarray(n_grams, "<u8", data, chunk_start, (1,)) * _HASH_MULTIPLIER
        keys &= ~_POSITION_MASK
        keys |= np.arange(n_grams, dtype=np.uint64)
        window_size = 1
        while step := min(window_size, stride - window_size):
            keys = np.minimum(keys[:-step], keys[step:])
            window_size += step
        boundaries = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
        window_start_chunks.append(chunk_start + boundaries)
        position_chunks.append(
            chunk_start + (keys[boundaries] & _POSITION_MASK).astype(np.int64)
        )
    positions = np.concatenate(position_chunks)
    window_starts = np.concatenate(window_start_chunks)
    is_distinct = np.diff(positions, prepend=-1) > 0
    return positions[is_distinct], np.append(window_starts[is_distinct], n_windows)
