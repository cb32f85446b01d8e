"""Pack documents into fixed-length training sequences using bounded-space best-fit bin packing."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit, struct, xxhash64
from pyspark.sql.types import StructType

from barmill.functions.formulas import with_expr_columns, aliased_columns
from barmill.llm.batches import (
    build_binary_column,
    rebatch_by_text_size,
    lengths_to_offsets,
)
from barmill.llm.corpus import select_valid_utf8_texts
from barmill.llm.skew import with_row_number_per_key
from barmill.llm.tokens import BatchEncoder
from barmill.runtime import materialize_with_metrics

TEXT_BYTES_AT_ONCE = 6 << 20
WAVES_PER_STREAM = 16
PIECE_SCHEMA = "doc_id LONG, piece INT, start LONG, length LONG, token_ids BINARY"


def cut(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Returns one row per piece: doc_id, piece, start, length and token_ids (little-endian uint32).

    Each document is encoded with the `tokenizer` definition and terminated with `eos_id`. It is not
    split if it fits into `capacity`; otherwise every piece except the first is full.

    A null or empty text produces only `eos_id`. Duplicate rows each get their own pieces. Rows with
    a null id are dropped and other columns are ignored. Texts are never truncated. Empty input
    produces empty output.
    """

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in rebatch_by_text_size(batches, TEXT_BYTES_AT_ONCE):
            encoder = encoder or BatchEncoder(tokenizer)
            token_ids, offsets = encoder.encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            row_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            piece_idx = np.arange(len(row_idx)) - lengths_to_offsets(n_pieces)[row_idx]
            end = doc_lengths[row_idx] - (n_pieces[row_idx] - 1 - piece_idx) * capacity
            start = np.maximum(end - capacity, 0)
            ids_with_eos = np.insert(token_ids, offsets[1:], eos_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "token_ids": build_binary_column(
                        ids_with_eos,
                        lengths_to_offsets(end - start) * ids_with_eos.itemsize,
                    ),
                }
            )

    return select_valid_utf8_texts(docs).mapInArrow(tokenize_and_split, PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    open_bins: int = 4096,
    seed: int = 0,
    identity: Sequence[str] = (),
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` from 1 to `capacity`.

    Pieces are hash-partitioned into independent streams, each packed online with at most
    `open_bins` open sequences. A stream is processed in waves of about that many pieces, each
    sorted by descending length, which approximates best-fit decreasing over the whole input. Only
    the columns that the caller leaves in `pieces` are shuffled.

    Wave assignment and tie-breaking use a hash of `seed`, the `identity` columns (all by default)
    and a row number that salts duplicate pieces, so the result is independent of the input
    partitioning. Other columns pass through regardless of name, except that existing `sequence_id`
    and `offset` columns are replaced. Empty input produces empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    piece_hash = xxhash64(lit(seed), struct(*(identity or ["*"])), "length").alias(
        "name"
    )
    hashed, metrics = materialize_with_metrics(
        pieces.select(struct("*").alias("piece"), "length", piece_hash),
        n_pieces="count(*)",
        n_fitting=f"count_if(length BETWEEN 1 AND {capacity})",
    )
    if metrics["n_fitting"] != metrics["n_pieces"]:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    n_waves = max(ceil(metrics["n_pieces"] / open_bins), 1)
    n_streams = ceil(n_waves / WAVES_PER_STREAM)
    salted = with_expr_columns(
        with_row_number_per_key(hashed, ["name"], ["length"], "copy"),
        draw="xxhash64(name, copy)",
    )
    wave_expr = f"pmod(draw, {n_waves})"
    sorted_pieces = (
        salted.select(
            "piece",
            "length",
            "draw",
            *aliased_columns(stream=f"{wave_expr} % {n_streams}"),
        )
        .repartition("stream")
        .sortWithinPartitions("stream", expr(wave_expr), desc("length"), "draw")
        .drop("draw")
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream, bins = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for stream, length in zip(
                batch["stream"].to_pylist(), batch["length"].to_pylist()
            ):
                if stream != current_stream:
                    current_stream = stream
                    bins = OpenBins(capacity, open_bins)
                bin_id, offset = bins.place(length)
                sequence_ids.append(bin_id * n_streams + stream)
                offsets.append(offset)
            batch = batch.append_column(
                "sequence_id", pa.array(sequence_ids, pa.int64())
            )
            yield batch.append_column("offset", pa.array(offsets, pa.int64()))

    schema = (
        StructType([*sorted_pieces.schema])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return sorted_pieces.mapInArrow(pack_partition, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def build_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token_ids and the doc_ids and offsets of its pieces."""
    parts_expr = "sort_array(collect_list(struct(offset, doc_id, token_ids)))"
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(*aliased_columns(parts=parts_expr))
        .select(
            "sequence_id",
            *aliased_columns(
                token_ids="aggregate(parts.token_ids, X'', (ids, more) -> concat(ids, more))",
                doc_ids="parts.doc_id",
                offsets="parts.offset",
            ),
        )
    )


class OpenBins:
    """Best-fit bin packer that keeps at most `limit` bins open.

    Free space is tracked in a bitset: bit n is set if some open bin has exactly n free slots.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._free_spaces = 0
        self._bins_by_space: dict[int, list[int]] = defaultdict(list)
        self._n_open = self._n_begun = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add a piece to the fullest bin with enough space and return (bin id, offset)."""
        if candidate_mask := self._free_spaces >> length << length:
            bin_id, free_space = self._take_fullest(candidate_mask)
        else:
            bin_id, free_space = self._n_begun, self._capacity
            self._n_begun += 1
        if remaining := free_space - length:
            if self._n_open == self._limit:
                self._take_fullest(self._free_spaces)
            self._bins_by_space[remaining].append(bin_id)
            self._free_spaces |= 1 << remaining
            self._n_open += 1
        return bin_id, self._capacity - free_space

    def _take_fullest(self, candidate_mask: int) -> tuple[int, int]:
        free_space = (candidate_mask & -candidate_mask).bit_length() - 1
        bin_id = self._bins_by_space[free_space].pop()
        if not self._bins_by_space[free_space]:
            self._free_spaces ^= 1 << free_space
        self._n_open -= 1
        return bin_id, free_space
