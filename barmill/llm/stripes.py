"""Phrase counting with the stripes pattern: each prefix maps to counts of the words that follow it.

Each task builds partial stripes from a few megabytes of text at a time, and the partial stripes of
a prefix are then merged by word. The empty string is a sentinel that counts the prefix's remaining
occurrences, such as those before a delimiter, so a stripe sums to the frequency of its prefix.

Each pass over the texts extends the prefixes by one word. A phrase can't be more frequent than its
prefix or suffix, so a pass counts a next word separately only if both were frequent in the previous
pass (Apriori pruning). Tasks check this with a size-bounded Bloom filter, whose false positives add
work but don't affect the counts.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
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
from barmill.llm.scratch import Materializer
from barmill.llm.skew import get_shuffle_partitions

TEXT_BYTES_AT_ONCE = 6 << 20
SEGMENTS_PER_TASK = 8
PHRASES_PER_CELL = 6
MAX_CELLS = 1 << 22

SEGMENT_KEY = ["lang", "prefix", "segment"]

# Phrases never span these delimiters.
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"
_NORMALISATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{PHRASE_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} {'.' * len(PHRASE_DELIMITERS)}".encode(),
)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_stripes(
    rows: DataFrame, max_prefix: int, min_count: int, materializer: Materializer
) -> DataFrame:
    """Build stripes for all frequent prefixes of up to `max_prefix` words, plus a few rare ones.

    `rows` must have valid, non-null `lang` and `text` columns. Each output row has lang, prefix,
    segment, the `total` count, and `extensions`: a map of next words to their counts, limited to
    counts of at least `min_count`. The stripe of a hot prefix is split by word into several segments.
    """
    segment_budget = SEGMENTS_PER_TASK * get_shuffle_partitions(rows)
    stripes = latest_stripes = materializer(
        _run_merge_pass(rows, _Prefixes(0, segment_budget), min_count)
    )
    (n_words,) = latest_stripes.selectExpr("sum(total)").first()
    for length in range(1, max_prefix + 1):
        phrases = explode_stripes(latest_stripes).withColumnRenamed("phrase", "text")
        hashes_df = materializer(
            phrases.mapInArrow(
                partial(_hash_phrases, length), "hash LONG, bits LONG, a LONG"
            )
        )
        if not (n_phrases := hashes_df.count()):
            break
        prefixes = _Prefixes.of(hashes_df, n_phrases, n_words, length, segment_budget)
        latest_stripes = materializer(_run_merge_pass(rows, prefixes, min_count))
        stripes = stripes.union(latest_stripes)
    return stripes


def explode_stripes(stripes: DataFrame) -> DataFrame:
    """Return one row per prefix and extension, with lang, phrase and the phrase frequency `a`."""
    extensions = stripes.selectExpr(
        "lang", "prefix", "explode(extensions) AS (word, a)"
    )
    return extensions.select(
        "lang", *aliased_columns(phrase="concat_ws(' ', nullif(prefix, ''), word)"), "a"
    )


@dataclass(frozen=True)
class _Prefixes:
    """Candidate prefixes of `length` words: either all, or those in the Bloom filter `cells`.

    The `spread` segments are allocated in proportion to prefix frequency, so fewer than `spread`
    prefixes are `hot`, meaning they have multiple segments.
    """

    length: int
    spread: int
    cells: np.ndarray | None = None
    hot: pa.Table | None = None

    @classmethod
    def of(
        cls,
        hashes_df: DataFrame,
        n_phrases: int,
        n_words: int,
        length: int,
        segment_budget: int,
    ) -> "_Prefixes":
        cells = np.zeros(min(n_phrases // PHRASES_PER_CELL + 1, MAX_CELLS), np.int64)
        by_cell = hashes_df.groupBy(
            *aliased_columns(cell=f"int(pmod(hash, {len(cells)}))")
        )
        cell_bits = by_cell.agg(*aliased_columns(bits="bit_or(bits)")).toArrow()
        cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"]
        segment_counts = hashes_df.select(
            "hash",
            *aliased_columns(n_segments=f"ceil(a / {n_words} * {segment_budget})"),
        )
        return cls(
            length,
            segment_budget,
            cells,
            segment_counts.where("n_segments > 1").toArrow(),
        )

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        bits = _bloom_filter_bits(hashes)
        return self.cells[hashes % len(self.cells)] & bits == bits

    def n_segments(self, hashes: np.ndarray) -> np.ndarray:
        indices = pc.index_in(hashes, self.hot["hash"].combine_chunks())
        return self.hot["n_segments"].take(indices).fill_null(1).to_numpy()


class _EncodedWords:
    """Dictionary-encoded words of a batch: `ids` index a `vocabulary` whose last entry is empty."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = flatten_binary_column(batch["text"])
        normalised = (
            np.insert(data, offsets[1:], ord("."))
            .tobytes()
            .translate(_NORMALISATION_TABLE)
        )
        data = np.frombuffer(normalised, np.uint8)
        offsets = offsets + np.arange(len(offsets))
        is_word_byte = (data != ord(" ")) & (data != ord("."))
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        words = build_binary_column(
            data[is_word_byte], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        langs = batch["lang"].cast(pa.binary()).dictionary_encode()

        self.ids = words.indices.to_numpy()
        self.vocabulary = pa.concat_arrays([words.dictionary, pa.array([b""])])
        self.word_hashes = _hash_values(self.vocabulary)
        self.langs = langs.dictionary
        self.lang_ids = np.repeat(
            langs.indices.to_numpy(), np.diff(starts.searchsorted(offsets))
        )
        self.followed = np.ones(len(starts), bool)
        clause_starts = starts.searchsorted(np.flatnonzero(data == ord(".")))
        self.followed[clause_starts[clause_starts > 0] - 1] = False

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the phrase starting at each word, and whether it spans no delimiter."""
        hashes = _hash_values(self.langs)[self.lang_ids]
        is_valid = np.ones(len(self.ids), bool)
        for shift in range(length):
            hashes ^= self.word_hashes[np.roll(self.ids, -shift)]
            hashes *= _ODD_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        for shift in range(length - 1):
            is_valid &= np.roll(self.followed, -shift)
        return hashes.view(np.int64), is_valid

    def joined(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the word ids between consecutive offsets into space-separated strings."""
        word_lists = pa.ListArray.from_arrays(
            offsets, self.vocabulary.take(ids).view(pa.string())
        )
        return pc.binary_join(word_lists, " ")


def _run_merge_pass(rows: DataFrame, prefixes: _Prefixes, min_count: int) -> DataFrame:
    """Build and merge partial stripes. They are shuffled whole; later steps need no shuffle."""
    prefixes_broadcast = rows.sparkSession.sparkContext.broadcast(vars(prefixes))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, TEXT_BYTES_AT_ONCE):
            yield _build_partial_stripes(
                _EncodedWords(batch), _Prefixes(**prefixes_broadcast.value)
            )

    schema = "lang STRING, prefix STRING, segment INT, words STRING, counts ARRAY<INT>"
    extensions_expr = "map_from_entries(collect_list(IF(word = '', NULL, (word, n))))"
    return (
        rows.mapInArrow(process_batches, schema)
        .repartition(get_shuffle_partitions(rows), *SEGMENT_KEY)
        .selectExpr(
            *SEGMENT_KEY, "inline(arrays_zip(split(words, ' '), counts)) AS (word, n)"
        )
        .groupBy(*SEGMENT_KEY, "word")
        .agg(*aliased_columns(n="sum(n)"))
        .groupBy(*SEGMENT_KEY, *aliased_columns(word=f"IF(n >= {min_count}, word, '')"))
        .agg(*aliased_columns(n="sum(n)"))
        .groupBy(*SEGMENT_KEY)
        .agg(*aliased_columns(total="sum(n)", extensions=extensions_expr))
    )


def _build_partial_stripes(words: _EncodedWords, prefixes: _Prefixes) -> pa.RecordBatch:
    """Build the stripes of one batch, each encoded as space-separated `words` and their `counts`."""
    length = prefixes.length
    if length:
        hashes, is_valid = words.phrases(length)
        is_frequent = is_valid & prefixes.may_hold(hashes)
        positions = np.flatnonzero(is_frequent)
        is_candidate = (words.followed & np.roll(is_frequent, -1))[positions]
        next_word_ids = np.where(
            is_candidate,
            np.roll(words.ids, -length)[positions],
            len(words.vocabulary) - 1,
        )
        n_segments = prefixes.n_segments(hashes[positions])
    else:
        positions = np.arange(len(words.ids))
        next_word_ids = words.ids
        n_segments = prefixes.spread
    segment_ids = words.word_hashes.view(np.int64)[next_word_ids] % n_segments

    stripe_ids = _factorize_pairs(segment_ids, words.lang_ids[positions])
    for shift in range(length):
        stripe_ids = _factorize_pairs(stripe_ids, words.ids[positions + shift])
    entries, counts = np.unique(stripe_ids << 32 | next_word_ids, return_counts=True)
    offsets = lengths_to_offsets(np.bincount(entries >> 32))
    representatives = np.empty(len(offsets) - 1, np.int64)
    representatives[stripe_ids] = np.arange(len(stripe_ids))
    prefix_word_ids = words.ids[positions[representatives, None] + np.arange(length)]
    return pa.record_batch(
        {
            "lang": words.langs.take(words.lang_ids[positions[representatives]]).view(
                pa.string()
            ),
            "prefix": words.joined(
                prefix_word_ids.ravel(), np.arange(len(offsets)) * length
            ),
            "segment": segment_ids[representatives].astype(np.int32),
            "words": words.joined(entries.astype(np.int32), offsets),
            "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
        }
    )


def _hash_phrases(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = _EncodedWords(batch).phrases(length)[0][::length]
        yield pa.record_batch(
            {"hash": hashes, "bits": _bloom_filter_bits(hashes), "a": batch["a"]}
        )


def _hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)), np.uint64
    )


def _bloom_filter_bits(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the three bits that each hash sets in its Bloom filter cell."""
    return (
        1 << (hashes >> 58 & 63) | 1 << (hashes >> 52 & 63) | 1 << (hashes >> 46 & 63)
    )


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a dense, zero-based id to each distinct pair of 32-bit integers."""
    return (
        pa.array(first << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
