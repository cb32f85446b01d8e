"""Test token ids against the reference tokenizer, and sequence packing with a round trip."""

import random
from collections import defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barmill.llm import packing
from barmill.llm.tokens import BatchEncoder, read_tokenizer
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    collect_sorted_tuples,
    with_ids,
)

TOKENIZER_JSON = read_tokenizer("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
ENCODER = BatchEncoder(TOKENIZER_JSON)
FRAGMENTS = [*"   \n\t\x1c\x85\xa0 　aéà1.,×漢😀", "'s", "'", "the", "<|endoftext|>"]


def reference_token_ids(text, tokenizer=REFERENCE_TOKENIZER):
    return tokenizer.encode(text, add_special_tokens=False).ids


def batch_token_ids(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_encoding_distinct_words_matches_full_text_encoding(texts):
    assert batch_token_ids(ENCODER, texts) == [
        reference_token_ids(text) for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer_json = read_tokenizer("word_bpe_49k.json")
    texts = ["Some  WORDS here", "", prose(1, 50)]
    expected = [
        reference_token_ids(text, Tokenizer.from_str(tokenizer_json)) for text in texts
    ]
    assert batch_token_ids(BatchEncoder(tokenizer_json), texts) == expected


def test_documents_round_trip_through_packed_sequences(spark):
    boundary_rows = [
        (1, "a" + " a" * 254),
        (2, "a" + " a" * 255),
        (3, "a" + " a" * 510),
    ]
    rows = [
        *make_edge_case_rows(5000),
        *boundary_rows,
        *((n, prose(n, n % 130)) for n in range(10, 900)),
    ]
    placements = packing.pack_pieces(
        packing.cut(documents(spark, rows), TOKENIZER_JSON, 256), 256, open_bins=50
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4").tolist()
        for row in packing.build_sequences(placements).collect()
    }
    actual = sorted(
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in placements.collect()
    )
    expected = []
    for doc_id, text in with_ids(rows):
        ids = [*reference_token_ids(text), 0]
        bounds = [0, *reversed(range(len(ids), 0, -256))]
        expected += [
            (doc_id, n, a, ids[a:b]) for n, (a, b) in enumerate(zip(bounds, bounds[1:]))
        ]
    assert actual == sorted(expected)
    n_tokens = sum(len(piece[3]) for piece in expected)
    assert sum(map(len, sequences.values())) == n_tokens
    assert max(map(len, sequences.values())) == 256
    assert len(sequences) <= 1.06 * ceil(n_tokens / 256)


def test_selects_best_fit_bin_and_evicts_fullest():
    bins = packing.OpenBins(capacity=10, limit=2)
    assert [bins.place(length) for length in (6, 8, 1)] == [(0, 0), (1, 0), (1, 8)]
    assert bins.place(7) == (2, 0)
    assert bins.place(1) == (2, 7)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 5))
def test_placement_matches_brute_force_best_fit(lengths, limit):
    bins, open_bins, next_bin_id = packing.OpenBins(12, limit), [], 0
    for step, length in enumerate(lengths):
        # Each open bin is (free space, negated step of its last placement, bin id).
        best = min(
            (entry for entry in open_bins if entry[0] >= length),
            default=(12, 0, next_bin_id),
        )
        assert bins.place(length) == (best[2], 12 - best[0])
        next_bin_id = max(next_bin_id, best[2] + 1)
        open_bins = sorted(set(open_bins) - {best})
        if best[0] > length:
            open_bins = [
                *open_bins[len(open_bins) == limit :],
                (best[0] - length, -step, best[2]),
            ]


def test_packing_depends_on_seed_but_not_on_partitioning_or_column_names(spark):
    pieces = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS name",
        "1 + name % 7 * 9 AS length",
        "1 AS stream",
        "2 AS draw",
    )
    placements = collect_sorted_tuples(
        packing.pack_pieces(pieces.repartition(2), 64, open_bins=20)
    )
    repartitioned = pieces.repartition(3).selectExpr("*", "'stale' AS offset")
    assert (
        collect_sorted_tuples(packing.pack_pieces(repartitioned, 64, open_bins=20))
        == placements
    )
    assert [row[:4] for row in placements] == collect_sorted_tuples(pieces)
    assert (
        collect_sorted_tuples(packing.pack_pieces(pieces, 64, open_bins=20, seed=1))
        != placements
    )


def test_no_bin_overflows():
    rng = random.Random(1)
    bins = packing.OpenBins(100, 8)
    bin_sizes = defaultdict(int)
    for length in rng.choices(range(1, 101), k=5000):
        bin_id, offset = bins.place(length)
        assert offset == bin_sizes[bin_id] <= 100 - length
        bin_sizes[bin_id] += length


def test_invalid_utf8_is_decoded_as_replacement_character(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    (piece,) = packing.cut(docs, TOKENIZER_JSON).collect()
    assert np.frombuffer(piece.token_ids, "<u4").tolist() == [
        *reference_token_ids("a\ufffd"),
        0,
    ]


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.pack_pieces(spark.sql("SELECT 9 AS length"), capacity=8)


def test_empty_input(spark):
    assert (
        packing.pack_pieces(packing.cut(documents(spark, []), TOKENIZER_JSON)).collect()
        == []
    )
