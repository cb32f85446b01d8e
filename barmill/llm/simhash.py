"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

If two fingerprints differ in at most d bits, at least one of their m segments differs in at most
d // m bits. Fingerprints are therefore bucketed by each segment, every bucket probes the small
Hamming ball around its value, and only the resulting candidate pairs are compared in full.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, combinations, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from xxhash import xxh64_intdigest

from barmill.functions.formulas import with_expr_columns, aliased_columns
from barmill.llm.components import connected_components, compute_spanning_edges
from barmill.llm.corpus import ROW_KEY, row_hash, take, texts
from barmill.llm.skew import salted_join
from barmill.runtime import materialize

BITS = 64
HASH_SEED = 42
TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,250000}\S*")
SHINGLE_BATCH_SIZE = 1 << 16
TILE_SIZE = 256
LINK_BATCH_SIZE = 1 << 19


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, segments: int = 2
) -> DataFrame:
    """Cluster near duplicates, returning doc_id, fingerprint (64-bit long) and component_id per row.

    Fingerprints are linked if their Hamming distance is at most `max_distance`, and each connected
    component is labelled with its smallest id. No link is missed for any supported number of
    `segments` (2, 4 or 8).

    Null and blank texts have fingerprint zero, which is matched like any other. Duplicate rows are
    preserved, and different texts are not linked just because they share an id. Rows with a null id
    are dropped and other columns are ignored. Texts are never truncated, and empty input produces
    empty output.
    """
    with_roots = _assign_component_roots(docs, shingle_words, max_distance, segments)
    with_roots = materialize(with_roots.drop("row_hash"))
    component_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    labelled = salted_join(with_roots, component_ids, ["root"], "doc_id")
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, segments: int = 2
) -> DataFrame:
    """Keep one row with the smallest id per `find_near_duplicates` component, with all columns."""
    representatives = (
        _assign_component_roots(docs, shingle_words, max_distance, segments)
        .groupBy("root")
        .agg(F.min(struct(*ROW_KEY)).alias("first"))
    )
    return take(
        docs, representatives.select("first.*", lit(1).alias("copies")), row_hash()
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return doc_id, SimHash fingerprint and row_hash for each row.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles
    are ASCII-lowercased word n-grams; a text shorter than `shingle_words` forms a single shingle.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = batch["text"].cast(pa.large_binary())
            fingerprints = [
                _compute_simhash(text.as_py(), shingle_words) for text in encoded
            ]
            yield batch.set_column(1, "fingerprint", pa.array(fingerprints, pa.int64()))

    schema = "doc_id LONG, fingerprint LONG, row_hash LONG"
    return texts(docs, row_hash()).mapInArrow(fingerprint_batches, schema)


def _assign_component_roots(
    docs: DataFrame, shingle_words: int, max_distance: int, segments: int
) -> DataFrame:
    """Compute fingerprints and add `root`, the smallest fingerprint in each row's component."""
    if segments not in (2, 4, 8):
        raise ValueError("a fingerprint is cut into 2, 4 or 8 segments")
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    nodes = materialize(fingerprints.select("fingerprint").distinct())
    # A retried task may emit different links, so materialize them before a shuffle can mix attempts.
    roots = connected_components(
        materialize(_build_links(nodes, max_distance, segments))
    )
    roots = roots.withColumnRenamed("node", "fingerprint")
    with_roots = salted_join(fingerprints, roots, ["fingerprint"], "doc_id", "left")
    return with_expr_columns(with_roots, root="coalesce(root, fingerprint)")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in TEXT_CHUNK_PATTERN.finditer(text)
    )
    first_shingle = list(islice(words, shingle_words))
    word_iters = tee(chain(first_shingle, words), len(first_shingle))
    shifted = (
        islice(word_iter, shift, None) for shift, word_iter in enumerate(word_iters)
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hash_batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _build_links(nodes: DataFrame, max_distance: int, segments: int) -> DataFrame:
    """Return enough (node, parent) links to connect all fingerprints within `max_distance`."""
    segment_bits = BITS // segments
    bit_flips = chain.from_iterable(
        combinations(range(segment_bits), n)
        for n in range(max_distance // segments + 1)
    )
    masks_sql = ", ".join(f"{sum(1 << bit for bit in bits)}L" for bits in bit_flips)
    tiles = materialize(_split_buckets_into_tiles(nodes, segments))
    # Hamming distance is symmetric, so each bucket only probes itself and smaller buckets.
    probes = (
        tiles.selectExpr("*", f"explode(array({masks_sql})) AS flipped")
        .where("bucket ^ flipped <= bucket")
        .select(
            "segment", *aliased_columns(bucket="bucket ^ flipped", probing="members")
        )
    )
    within_distance = f"bit_count(a ^ b) BETWEEN 1 AND {max_distance}"
    return (
        salted_join(tiles, probes, ["segment", "bucket"], "tile", rows_per_salt=1)
        .where(f"exists(probing, a -> exists(members, b -> {within_distance}))")
        .select("probing", "members")
        .hint("rebalance")
        .mapInArrow(
            partial(_verify_candidate_links, max_distance), "node LONG, parent LONG"
        )
    )


def _split_buckets_into_tiles(nodes: DataFrame, segments: int) -> DataFrame:
    """Bucket fingerprints by each segment, splitting large buckets into tiles of about TILE_SIZE."""
    segment_bits = BITS // segments
    entries = with_expr_columns(
        nodes.selectExpr("*", f"explode(sequence(0, {segments - 1})) AS segment"),
        bucket=f"shiftrightunsigned(fingerprint, segment * {segment_bits}) & {(1 << segment_bits) - 1}L",
    )
    large_buckets = (
        entries.groupBy("segment", "bucket").count().where(col("count") > TILE_SIZE)
    )
    with_sizes = salted_join(
        entries, large_buckets, ["segment", "bucket"], "fingerprint", "left"
    )
    tile_sql = f"pmod(xxhash64(fingerprint), ceil(coalesce(count, 1) / {TILE_SIZE}))"
    return (
        with_expr_columns(with_sizes, tile=tile_sql)
        .groupBy("segment", "bucket", "tile")
        .agg(*aliased_columns(members="collect_list(fingerprint)"))
    )


def _verify_candidate_links(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare tile pairs exhaustively and emit a spanning forest instead of every matching pair."""

    def build_spanning_forest(links: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(compute_spanning_edges(*np.hstack(links))), ["node", "parent"]
        )

    links, n_links = [], 0
    for batch in batches:
        for probing, members in zip(batch["probing"], batch["members"], strict=True):
            left = probing.values.to_numpy()
            right = members.values.to_numpy()
            left_idx, right_idx = np.nonzero(
                np.bitwise_count(_pairwise_xor(left, right)) <= max_distance
            )
            links.append(np.stack([left[left_idx], right[right_idx]]))
            n_links += len(left_idx)
            if n_links >= LINK_BATCH_SIZE:
                yield build_spanning_forest(links)
                links, n_links = [], 0
    if links:
        yield build_spanning_forest(links)


def _pairwise_xor(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # View as unsigned, because np.bitwise_count uses the absolute value of signed integers.
    return (left[:, None] ^ right).view(np.uint64)
