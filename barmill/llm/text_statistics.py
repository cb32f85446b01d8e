"""Exact word, line and character counts, vectorized over batches of full texts."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from barmill.llm.batches import rebatch_by_text_size, flatten_binary_column

TEXT_BYTES_AT_ONCE = 1 << 19
WINDOW_WORDS = 5
SHORT_WORD_CHARS = 3
SYMBOLS = "#*$%&|<>"
PUNCTUATION = "".join(char for char in string.punctuation if char not in SYMBOLS)

COUNT_COLUMNS = (
    "n_words",  # tokens delimited by ASCII whitespace
    "word_chars",  # code points in words
    "n_symbols",
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    "n_repeat_words",  # words in repeated windows, including the first occurrence
    "n_lines",  # non-blank lines
    "n_short_words",
    "n_shouted_words",  # multi-character words with uppercase letters and no lowercase ones
    "n_digits",
    "n_punctuation",
)


def compute_text_counts(df: DataFrame) -> DataFrame:
    """Replace the `text` column, which must be valid and non-null, with COUNT_COLUMNS."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, TEXT_BYTES_AT_ONCE):
            passthrough_columns = {
                name: batch[name] for name in batch.column_names if name != "text"
            }
            yield pa.record_batch(passthrough_columns | counts(batch["text"]))

    count_fields = (StructField(name, LongType()) for name in COUNT_COLUMNS)
    return df.mapInArrow(
        process_batches, StructType([*df.drop("text").schema, *count_fields])
    )


def counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute every count in COUNT_COLUMNS for each text."""
    data, offsets = flatten_binary_column(texts)
    words, word_rows = _flatten_non_blank_parts(pc.ascii_split_whitespace(texts))
    lines, line_rows = _flatten_non_blank_parts(pc.split_pattern(texts, "\n"))

    def count_per_text(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)).astype(np.int64)

    def count_chars(charset: str) -> np.ndarray:
        mask = data.tobytes().translate(
            bytes(chr(code) in charset for code in range(256))
        )
        return np.diff(np.flatnonzero(np.frombuffer(mask, bool)).searchsorted(offsets))

    word_ids = words.indices.to_numpy()
    lengths = pc.utf8_length(words.dictionary).to_numpy()
    is_all_caps = np.asarray(pc.utf8_is_upper(words.dictionary), bool) & (lengths > 1)
    distinct_lines = np.unique(line_rows << 32 | lines.indices.to_numpy())
    return {
        "n_words": count_per_text(word_rows),
        "word_chars": count_per_text(word_rows, lengths[word_ids]),
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": count_per_text(line_rows) - count_per_text(distinct_lines >> 32),
        "n_repeat_words": count_per_text(
            word_rows, _repeated_window_mask(word_ids, word_rows)
        ),
        "n_lines": count_per_text(line_rows),
        "n_short_words": count_per_text(
            word_rows, (lengths <= SHORT_WORD_CHARS)[word_ids]
        ),
        "n_shouted_words": count_per_text(word_rows, is_all_caps[word_ids]),
        "n_digits": count_chars(string.digits),
        "n_punctuation": count_chars(PUNCTUATION),
    }


def _flatten_non_blank_parts(
    split_texts: pa.ListArray,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the non-blank parts of split texts, dictionary-encoded, and the row index of each."""
    parts = split_texts.flatten()
    is_non_blank = pc.and_not(pc.not_equal(parts, ""), pc.ascii_is_space(parts))
    row_indices = split_texts.value_parent_indices().filter(is_non_blank).to_numpy()
    return parts.filter(is_non_blank).dictionary_encode(), row_indices


def _repeated_window_mask(word_ids: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in the same text."""
    is_covered = np.zeros(len(row_indices), bool)
    n_windows = len(row_indices) - WINDOW_WORDS + 1
    if n_windows < 2:
        return is_covered
    shifts = [slice(shift, shift + n_windows) for shift in range(WINDOW_WORDS)]
    in_single_text = row_indices[shifts[0]] == row_indices[shifts[-1]]
    window_rows = np.where(in_single_text, row_indices[:n_windows], -1).astype(np.int32)
    windows = np.column_stack([window_rows, *(word_ids[shift] for shift in shifts)])
    keys = pa.Array.from_buffers(
        pa.binary(windows[0].nbytes), n_windows, [None, pa.py_buffer(windows)]
    )
    window_ids = keys.dictionary_encode().indices.to_numpy()
    is_repeated = in_single_text & (np.bincount(window_ids)[window_ids] > 1)
    for shift in shifts:
        is_covered[shift] |= is_repeated
    return is_covered
