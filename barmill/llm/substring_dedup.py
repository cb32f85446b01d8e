"""Exact deduplication of long substrings using a sparse suffix array.

A *window* is a substring of the minimum length. Sorting the suffix at every byte would shuffle
hundreds of times the corpus size, so only suffixes that start at anchors are ranked:

1. Texts are split into phrases at their anchors, and prefix doubling ranks sequences of phrases.
2. All windows with the same anchor share a middle section, in which equal windows have the same
   anchors. Two overlapping ranks and a few bytes identify that section. If unranked, it is unique.
3. Where the context around a repeated middle differs, its windows are split into smaller bundles
   with a longer common substring and reranked, until each bundle is unique or a single window.

Ranks are based on byte comparisons, never hashes, so the result is exact. Suffixes deep inside a
long run of one short phrase can never become unique, so they are not ranked.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from barmill.functions.formulas import with_expr_columns, aliased_columns
from barmill.llm.anchors import NGRAM_BYTES, MinimizerAnchors
from barmill.llm.batches import (
    build_binary_column,
    rebatch_by_text_size,
    flatten_binary_column,
    gather_slices,
)
from barmill.llm.corpus import texts
from barmill.llm.prefix_doubling import compute_prefix_ranks
from barmill.llm.scratch import Materializer, scratch_tables
from barmill.llm.shared_passages import count_shared_words
from barmill.llm.skew import salted_join
from barmill.operators.keyed import hint_shuffle_join
from barmill.runtime import materialize

FANOUT = 5
TEXT_BYTES_AT_ONCE = 1 << 20
ROW_BATCH_SIZE = 1 << 14
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

# A bundle of width w groups the windows from `first` to `last`, which start up to w - 1 bytes before
# `base`. Its key identifies their common substring; only some of them include `before` and `after`.
# For adjacent bundles, the `last` of one and the `first` of the next cancel out and are null.
INITIAL_BUNDLE_KEY = ["head_rank", "tail_rank", "n_phrases", "rest"]
BUNDLE_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "head_rank", "tail_rank"], pa.int64())
    | dict.fromkeys(["first", "last", "base", "n_phrases"], pa.int32())
    | dict.fromkeys(["before", "after", "rest"], pa.binary())
)


@dataclass(frozen=True)
class _WindowParams:
    length: int
    stride: int

    @property
    def middle(self) -> int:
        """Number of bytes, starting at an anchor, that all of its windows share."""
        return self.length - self.stride + 1

    @property
    def last_probe(self) -> int:
        """Last offset in the middle section whose anchor depends only on that section."""
        return self.middle - self.stride - NGRAM_BYTES + 1

    @property
    def long_run(self) -> int:
        """Minimum bytes for a periodic run to have an interior; all its windows then repeat in it."""
        return 2 * self.length


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 400, passage_words: int | None = None
) -> DataFrame:
    """Remove duplicate substrings of at least `min_length` bytes from each document.

    Returns doc_id, n_bytes, the removed `spans` (start, end) and the remaining bytes as `kept`.

    A byte of the UTF-8 text is removed if it lies in a `min_length`-byte substring that also occurs
    elsewhere, in the same document or another, overlapping or not. All occurrences are removed, and
    span boundaries may split a character. Spans are maximal and end-exclusive.

    If `passage_words` is set, an extra `n_shared_words` column counts the words of the original text
    in passages of that many words that also occur in another document, ignoring whitespace
    differences. This does not affect what is removed.

    Null and empty texts have zero bytes. Duplicate rows count as one document, while different texts
    with the same id count as separate documents. Rows with a null id are dropped, and other columns
    are ignored. Texts are never truncated, and empty input produces empty output.
    """
    if min_length <= NGRAM_BYTES:
        raise ValueError(f"repeats must be longer than {NGRAM_BYTES} bytes")
    if passage_words is not None and passage_words < 1:
        raise ValueError("a passage must have a word")
    geometry = _WindowParams(min_length, 1)
    while (
        candidate := _WindowParams(min_length, geometry.stride * FANOUT)
    ).last_probe > 0:
        geometry = candidate

    texts_df = _assign_unique_ids(with_expr_columns(texts(docs), text="binary(text)"))
    schema = "doc_id LONG, n_bytes LONG, spans ARRAY<STRUCT<start: LONG, end: LONG>>, kept BINARY"
    annotated_df = texts_df
    if passage_words:
        shared_word_counts = count_shared_words(
            texts_df.drop("given_id"), passage_words
        )
        annotated_df = annotated_df.join(
            hint_shuffle_join(shared_word_counts), "doc_id", "left"
        )
        schema += ", n_shared_words LONG"
    with scratch_tables(docs.sparkSession) as materializer:
        long_texts_df = texts_df.where(F.length("text") >= min_length).drop("given_id")
        boundaries = materialize(
            _find_repeated_windows(long_texts_df, geometry, materializer)
        )
    annotated_df = annotated_df.join(hint_shuffle_join(boundaries), "doc_id", "left")
    return annotated_df.mapInArrow(partial(_remove_spans, min_length), schema)


def _assign_unique_ids(df: DataFrame) -> DataFrame:
    """Deduplicate rows and give each a unique `doc_id`, keeping the original id as `given_id`."""
    df = with_expr_columns(df, given_id="doc_id")
    if df.groupBy("doc_id").count().where("count > 1").isEmpty():
        return df
    return materialize(
        with_expr_columns(df.distinct(), doc_id="monotonically_increasing_id()")
    )


def _find_repeated_windows(
    df: DataFrame, geometry: _WindowParams, materializer: Materializer
) -> DataFrame:
    """Return (doc_id, edges), where edges are sweep-line events for ranges of repeated windows.

    The step is positive at the start of a range and negative just after its end.
    """
    phrases = df.mapInArrow(
        partial(_extract_phrases, geometry),
        "doc_id LONG, start INT, end INT, phrase BINARY",
    )
    levels = compute_prefix_ranks(phrases, geometry.middle - NGRAM_BYTES, materializer)
    min_phrases = -(-geometry.last_probe // geometry.stride)
    ranks = (
        reduce(
            DataFrame.union,
            (
                with_expr_columns(level_df, level=str(n))
                for n, level_df in enumerate(levels)
            ),
        )
        .where(col("level") >= min_phrases.bit_length() - 1)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(*aliased_columns(ranks="collect_list(struct(level, start, rank))"))
    )
    ranked_df = df.join(hint_shuffle_join(ranks), "doc_id")
    bundles = materializer(
        ranked_df.mapInArrow(
            partial(_build_bundles, geometry), from_arrow_schema(BUNDLE_SCHEMA)
        )
    )

    def to_events(windows: DataFrame, sign: int) -> DataFrame:
        events_expr = f"stack(2, first, {sign}, last + 1, {-sign}) AS (at, step)"
        return windows.selectExpr("doc_id", events_expr).where("at IS NOT NULL")

    unique_window_events = [
        to_events(windows, -1)
        for windows in _find_unique_windows(bundles, geometry.stride, materializer)
    ]
    return (
        reduce(DataFrame.union, unique_window_events, to_events(bundles, 1))
        .groupBy("doc_id", "at")
        .agg(*aliased_columns(step="sum(step)"))
        .where("step != 0")
        .groupBy("doc_id")
        .agg(*aliased_columns(edges="sort_array(collect_list(struct(at, step)))"))
    )


def _window_range_exprs(width: int) -> dict[str, str]:
    return {
        "first": "base - length(before)",
        "last": f"base - {width - 1} + length(after)",
    }


def _find_unique_windows(
    bundles: DataFrame, width: int, materializer: Materializer
) -> Iterator[DataFrame]:
    """Yield (doc_id, first, last) of bundles whose common substring is unique, at decreasing widths.

    Identical bundles are aggregated into one row, whose position is irrelevant: its windows are
    known duplicates, and it is retained only for other bundles to match against.
    """
    key_cols = INITIAL_BUNDLE_KEY
    bundles = with_expr_columns(bundles.where("base IS NOT NULL"), n="1L")
    while True:
        variants = bundles.groupBy(*key_cols, "before", "after").agg(
            *aliased_columns(n="sum(n)", doc_id="min(doc_id)", base="min(base)")
        )
        if width == 1:
            yield with_expr_columns(
                variants.where("n = 1"), **_window_range_exprs(width)
            )
            return
        variants = materializer(variants)
        range_aggs = {
            name: f"min({expr})" for name, expr in _window_range_exprs(width).items()
        }
        candidates = materializer(
            variants.groupBy(*key_cols)
            .agg(
                *aliased_columns(
                    total="sum(n)", fewest="min(n)", doc_id="min(doc_id)", **range_aggs
                )
            )
            .where("fewest = 1")
            .withColumn("new_rank", monotonically_increasing_id())
        )
        yield candidates.where("total = 1")
        duplicate_keys = candidates.where("total > 1").select(*key_cols, "new_rank")
        bundles = _split_bundles(
            salted_join(variants, duplicate_keys, key_cols, "doc_id, base").drop(
                *key_cols
            ),
            width,
        )
        key_cols, width = ["rank", "n_before", "rest"], width // FANOUT


def _split_bundles(bundles: DataFrame, width: int) -> DataFrame:
    """Split each bundle into FANOUT children, moving each child's common bytes into its key."""
    child_width = width // FANOUT
    children = with_expr_columns(
        bundles, n_before=f"explode(sequence(0, {width - child_width}, {child_width}))"
    )
    return (
        with_expr_columns(
            children,
            n_after=f"{width - child_width} - n_before",
            spare="length(before) - n_before",
        )
        .where("spare >= 0 AND length(after) >= n_after")
        .select(
            "doc_id",
            "n",
            "n_before",
            *aliased_columns(
                rank="new_rank",
                base="base - n_before",
                rest="concat(substr(before, spare + 1, n_before), substr(after, 1, n_after))",
                before=f"substr(before, greatest(spare - {child_width - 2}, 1), least(spare, {child_width - 1}))",
                after=f"substr(after, n_after + 1, {child_width - 1})",
            ),
        )
    )


def _extract_phrases(
    geometry: _WindowParams, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, TEXT_BYTES_AT_ONCE):
        data, offsets = flatten_binary_column(batch["text"])
        anchors = MinimizerAnchors(data, offsets, geometry.stride)
        keep_mask = anchors.phrase_length > 0
        for first, last, period in anchors.periodic_runs(geometry.long_run):
            # Keep one period of windows for other texts to match, plus those extending past the run.
            margin = geometry.length // period + 2
            keep_mask[first + margin : last - margin] = False
        for anchor_idx in _split_into_chunks(np.flatnonzero(keep_mask)):
            row_idx = anchors.row[anchor_idx]
            start = anchors.place[anchor_idx]
            end = start + anchors.phrase_length[anchor_idx]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "start": (start - offsets[row_idx]).astype(np.int32),
                    "end": (end - offsets[row_idx]).astype(np.int32),
                    "phrase": build_binary_column(*gather_slices(data, start, end)),
                }
            )


def _build_bundles(
    geometry: _WindowParams, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a bundle per anchor with a ranked middle, and a null-key bundle per long periodic run."""
    for batch in rebatch_by_text_size(batches, TEXT_BYTES_AT_ONCE):
        data, offsets = flatten_binary_column(batch["text"])
        anchors = MinimizerAnchors(data, offsets, geometry.stride)
        for first, last, _ in anchors.periodic_runs(geometry.long_run):
            row_idx = anchors.row[first]
            start, end = anchors.place[[first, last]] - offsets[row_idx]
            run = {
                "doc_id": batch["doc_id"][row_idx],
                "first": start,
                "last": end - geometry.length,
            }
            yield pa.RecordBatch.from_pylist([run], BUNDLE_SCHEMA)

        lookup_ranks = _make_rank_lookup(batch["ranks"], offsets)
        for anchor_idx in _split_into_chunks(
            np.flatnonzero(anchors.serving(geometry.length))
        ):
            end_anchor_idx = anchors.of(anchors.place[anchor_idx] + geometry.last_probe)
            level = np.frexp(end_anchor_idx - anchor_idx)[1] - 1
            head_rank = lookup_ranks(anchors.place[anchor_idx], level)
            tail_rank = lookup_ranks(
                anchors.place[end_anchor_idx - (1 << level)], level
            )
            is_ranked = (head_rank >= 0) & (tail_rank >= 0)
            anchor_idx = anchor_idx[is_ranked]
            end_anchor_idx = end_anchor_idx[is_ranked]
            row_idx = anchors.row[anchor_idx]
            base = anchors.place[anchor_idx]
            first = np.maximum(anchors.first[anchor_idx], offsets[row_idx])
            last = np.minimum(
                anchors.first[anchor_idx + 1] - 1,
                offsets[row_idx + 1] - geometry.length,
            )
            shared_end = base + geometry.middle
            is_adjacent = first == np.roll(last, 1) + 1
            columns = {
                "doc_id": batch["doc_id"].take(row_idx),
                "first": pa.array(
                    first - offsets[row_idx], pa.int32(), mask=is_adjacent
                ),
                "last": pa.array(
                    last - offsets[row_idx], pa.int32(), mask=np.roll(is_adjacent, -1)
                ),
                "base": base - offsets[row_idx],
                "before": build_binary_column(*gather_slices(data, first, base)),
                "after": build_binary_column(
                    *gather_slices(data, shared_end, last + geometry.length)
                ),
                "head_rank": head_rank[is_ranked],
                "tail_rank": tail_rank[is_ranked],
                "n_phrases": end_anchor_idx - anchor_idx,
                "rest": build_binary_column(
                    *gather_slices(data, anchors.place[end_anchor_idx], shared_end)
                ),
            }
            yield pa.record_batch(columns, schema=BUNDLE_SCHEMA)


def _make_rank_lookup(
    ranks: pa.ListArray, offsets: np.ndarray
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that maps batch positions and levels to ranks, or to -1 if unranked."""
    level, start, rank = (field.to_numpy() for field in ranks.flatten().flatten())
    lookup_keys = pa.array(
        (start + np.repeat(offsets[:-1], ranks.value_lengths())) << 8 | level
    )

    def lookup_ranks(positions: np.ndarray, levels: np.ndarray) -> np.ndarray:
        return (
            pc.take(rank, pc.index_in(positions << 8 | levels, lookup_keys))
            .fill_null(-1)
            .to_numpy()
        )

    return lookup_ranks


def _split_into_chunks(indices: np.ndarray) -> list[np.ndarray]:
    return np.split(indices, range(ROW_BATCH_SIZE, len(indices), ROW_BATCH_SIZE))


def _remove_spans(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, TEXT_BYTES_AT_ONCE):
        original_texts = batch["text"].to_pylist()
        spans = [
            _edges_to_spans(edges or [], length) for edges in batch["edges"].to_pylist()
        ]
        deduplicated_texts = [
            b"".join(
                text[start:end]
                for start, end in batched([0, *chain(*removed_spans), len(text)], 2)
            )
            for text, removed_spans in zip(original_texts, spans, strict=True)
        ]
        columns = {
            "doc_id": batch["given_id"],
            "n_bytes": pa.array(map(len, original_texts), pa.int64()),
            "spans": pa.array(spans, SPANS_TYPE),
            "kept": pa.array(deduplicated_texts, pa.binary()),
        }
        if "n_shared_words" in batch.column_names:
            columns["n_shared_words"] = batch["n_shared_words"].fill_null(0)
        yield pa.record_batch(columns)


def _edges_to_spans(edges: list[dict[str, int]], length: int) -> list[tuple[int, int]]:
    """Merge windows where the running sum of steps is positive into maximal byte spans."""
    spans: list[tuple[int, int]] = []
    depth = 0
    for edge, next_edge in pairwise(edges):
        depth += edge["step"]
        if depth:
            start = (
                spans.pop()[0] if spans and edge["at"] <= spans[-1][1] else edge["at"]
            )
            spans.append((start, next_edge["at"] - 1 + length))
    return spans
