"""Split a corpus into shards of nearly equal byte size using sampled range splitters.

A record's sort key is a seeded hash of its text followed by its id, which randomises the corpus
order and keeps duplicate texts adjacent. The keys are partitioned into many ranges of similar size.
Each range is a unit of work, and a shard is a sequence of consecutive ranges.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import groupby, pairwise
from math import inf

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pandas_udf, struct

from barmill.functions.formulas import with_expr_columns, literal, aliased_columns
from barmill.llm.batches import lengths_to_offsets
from barmill.llm.corpus import texts
from barmill.llm.skew import get_shuffle_partitions
from barmill.runtime import materialize

HASH_DIGITS = 16
RANGES_PER_SHARD = 128
RANGES_PER_TASK = 4
SAMPLES_PER_RANGE = 16
MAX_RANGE_SIZE_FACTOR = 2


def shard(
    docs: DataFrame,
    n_shards: int = 8,
    seed: int = 0,
    split_above: float = inf,
    carried: Sequence[Column | str] = ("text",),
) -> DataFrame:
    """Assign each row to a shard and a position within it.

    The output columns are doc_id, the `carried` columns, size (UTF-8 bytes plus 1), shard and slot
    (zero-based).

    By default, duplicate texts go to the same shard even if that skews shard sizes. Set
    `split_above` to favour balance: duplicates whose total size exceeds that fraction of a shard
    may then span adjacent shards, while all others stay together. The `carried` columns are derived
    from `text` and shuffled once, by range rather than by shard. The number of ranges and samples
    depends on the shard and shuffle partition counts, not on the data.

    A null text is treated as empty and has size 1. Each duplicate row gets its own slot. Small
    inputs may leave some shards empty. Rows with a null id are dropped and other columns are
    ignored. Texts are never truncated, and empty input produces empty output.
    """
    key_sql = (
        f"concat({_to_hex_sql(f'xxhash64({seed}L, text)')}, {_to_hex_sql('doc_id')})"
    )
    records = with_expr_columns(
        texts(docs), size="octet_length(text) + 1L", key=key_sql
    )
    key_stats = materialize(
        records.groupBy("key").agg(
            *aliased_columns(size="sum(size)", n_rows="count(*)")
        )
    )
    n_ranges = max(
        RANGES_PER_SHARD * n_shards, RANGES_PER_TASK * get_shuffle_partitions(docs)
    )
    splitters, ranges = _compute_balanced_ranges(key_stats, n_ranges)
    assignments = docs.sparkSession.createDataFrame(
        _assign_ranges_to_shards(ranges, n_shards, split_above),
        "range INT, shard INT, first_slot LONG",
    )
    row_number = F.row_number().over(Window.partitionBy("range").orderBy("key"))
    return (
        records.select(struct("doc_id", *carried, "size").alias("record"), "key")
        .withColumn("range", _range_index(splitters))
        .join(broadcast(assignments), "range")
        .select("record", "shard", (col("first_slot") + row_number - 1).alias("slot"))
        .select("record.*", "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `shard` to a new directory. A shard's file names sort in slot order."""
    partitioned = materialize(sharded).repartitionByRange("shard", "slot")
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _to_hex_sql(expr: str) -> str:
    return f"lpad(hex({expr}), {HASH_DIGITS}, '0')"


def _text_hash_prefix(key: str) -> str:
    return key[:HASH_DIGITS]


def _range_index(splitters: Sequence[str]) -> Column:
    splitter_array = np.array(splitters, "S")

    @pandas_udf("int")
    def find_range(keys: pd.Series) -> pd.Series:
        return pd.Series(
            splitter_array.searchsorted(keys.to_numpy().astype("S"), "right"),
            dtype="int32",
        )

    return find_range("key") if splitters else lit(0)


def _compute_balanced_ranges(
    key_stats: DataFrame, n_ranges: int
) -> tuple[list[str], list[Row]]:
    """Return splitters and exact per-range statistics. Only single-key ranges can be oversized."""
    splitters: list[str] = []
    while True:
        with_range = key_stats.withColumn("range", _range_index(splitters))
        aggregations = aliased_columns(
            size="sum(size)",
            n_rows="sum(n_rows)",
            largest="max(size)",
            low="min(key)",
            high="max(key)",
        )
        ranges = sorted(with_range.groupBy("range").agg(*aggregations).collect())
        target_size = sum(key_range.size for key_range in ranges) / n_ranges
        oversized = {
            key_range.range: key_range
            for key_range in ranges
            if key_range.size > MAX_RANGE_SIZE_FACTOR * target_size
            and key_range.low != key_range.high
        }
        if not oversized:
            return splitters, ranges

        # Sample each key with probability size / `stride`, so it represents at least `stride` bytes.
        stride = target_size / SAMPLES_PER_RANGE
        uniform_sql = f"pmod(xxhash64(key, {len(splitters)}), {1 << 53}L) / {1 << 53}L"
        sampled = key_stats.where(f"{uniform_sql} * {literal(stride)} < size")
        sampled = sampled.withColumn("range", _range_index(splitters)).select(
            "range", "key", "size"
        )
        new_splitters = set()
        for range_id, sample in groupby(
            sorted(sampled.collect()), lambda row: row.range
        ):
            if range_id in oversized:
                new_splitters |= _quantile_splitters(
                    list(sample), oversized[range_id], target_size, stride
                )
        # Always split an oversized range at its last key, so every iteration makes progress.
        new_splitters |= {
            _choose_splitter(key_range.high, key_range)
            for key_range in oversized.values()
        }
        splitters = sorted(new_splitters.union(splitters))


def _quantile_splitters(
    sample: list[Row], key_range: Row, target_size: float, stride: float
) -> set[str]:
    """Return splitters at the sampled keys where the running size crosses a `target_size` multiple."""
    quantile_ids = (
        lengths_to_offsets([max(row.size, round(stride)) for row in sample])
        // target_size
    )
    splitters = {
        _choose_splitter(sample[i].key, key_range)
        for i in np.flatnonzero(np.diff(quantile_ids))
    }
    # A text that spans several quantiles gets its own range, which the next iteration subdivides.
    hashes = [_text_hash_prefix(row.key) for row in sample]
    hot_hashes = {a for a, b in zip(hashes, hashes[SAMPLES_PER_RANGE:]) if a == b}
    return splitters | hot_hashes | {f"{text_hash}~" for text_hash in hot_hashes}


def _choose_splitter(key: str, key_range: Row) -> str:
    """Split before all duplicates of the key's text, or at the key if the range has no other text."""
    return (
        key
        if _text_hash_prefix(key_range.low) == _text_hash_prefix(key_range.high)
        else _text_hash_prefix(key)
    )


def _assign_ranges_to_shards(
    ranges: list[Row], n_shards: int, split_above: float
) -> list[tuple[int, int, int]]:
    """Return (range, shard, first slot), snapping shard boundaries to the nearest allowed edge."""
    edges = lengths_to_offsets([key_range.size for key_range in ranges])
    shard_size = edges[-1] / n_shards
    # If a text spans several ranges, those ranges contain no other text.
    text_sizes = Counter()
    for key_range in ranges:
        text_sizes[_text_hash_prefix(key_range.low)] += key_range.size
    edge_hashes = (
        (_text_hash_prefix(a.high), _text_hash_prefix(b.low))
        for a, b in pairwise(ranges)
    )
    is_unsplittable = [
        left == right and text_sizes[left] / shard_size <= split_above
        for left, right in edge_hashes
    ]

    allowed_edges = np.delete(edges, np.flatnonzero(is_unsplittable) + 1)
    shard_ids = _find_nearest(
        allowed_edges, shard_size * np.arange(1, n_shards)
    ).searchsorted(edges[:-1], "right")
    row_offsets = lengths_to_offsets([key_range.n_rows for key_range in ranges])[:-1]
    first_slots = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]
    return list(
        zip(
            (key_range.range for key_range in ranges),
            shard_ids.tolist(),
            first_slots.tolist(),
        )
    )


def _find_nearest(values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return values[np.searchsorted((values[:-1] + values[1:]) / 2, targets)]
