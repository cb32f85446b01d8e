"""Rank suffixes by distributed prefix doubling, discarding suffixes as they become unique."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lead,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StructField, StructType

from barmill.functions.formulas import with_expr_columns, aliased_columns
from barmill.llm.scratch import Materializer

POSITION_COLUMNS = ["doc_id", "start", "end"]
SECTION_SIZE_FACTOR = 16


def compute_prefix_ranks(
    phrases: DataFrame, max_bytes: int, materializer: Materializer
) -> list[DataFrame]:
    """Return (doc_id, start, end, rank) of the repeated prefixes of 2**n phrases, for each level n.

    `phrases` has doc_id, start, end and the bytes in `phrase`, and phrases must be contiguous. Two
    prefixes at the same level have equal ranks if and only if they consist of the same phrases. A
    suffix is discarded once its prefix is unique or longer than `max_bytes`, although a few unique
    ones may remain.
    """
    levels = []
    # Any phrase ordering works. Sorting by hash first means bytes are compared only on hash ties.
    ranked = _rerank(
        with_expr_columns(phrases, hash="xxhash64(phrase)"),
        ["hash", "phrase"],
        materializer,
    )
    # Long documents are sorted in sections, each overlapping the start of the next.
    section_size = SECTION_SIZE_FACTOR * max(max_bytes, 1)
    section_expr = f"explode(sequence(greatest(start - {max_bytes}, 0) DIV {section_size}, start DIV {section_size}))"
    section_window = Window.partitionBy("doc_id", "section").orderBy("start")
    while not ranked.isEmpty():
        # A fixed lead offset is safe: if a prefix of twice the length repeats, so does every prefix
        # starting between its two halves, so none of those rows has been discarded.
        second_half = lead(struct("start", "end", "rank"), 2 ** len(levels)).over(
            section_window
        )
        levels.append(ranked)
        rank_pairs = (
            with_expr_columns(ranked, section=section_expr)
            .withColumn("ahead", second_half)
            .where(f"section = start DIV {section_size}")
            .where(f"ahead.start = end AND ahead.end - start <= {max_bytes}")
            .select(
                "doc_id",
                "start",
                *aliased_columns(end="ahead.end", former="rank", latter="ahead.rank"),
            )
        )
        ranked = _rerank(rank_pairs, ["former", "latter"], materializer)
    return [*levels, ranked]


def _rerank(df: DataFrame, key: list[str], materializer: Materializer) -> DataFrame:
    """Sort by `key` and rank each row by the index of the first row with the same key.

    Range partitioning also uses the position columns, so a hot key is spread across tasks. Its
    ranks are then reconciled using the partition boundary keys, at most two per shuffle partition.
    """
    sorted_df = df.repartitionByRange(*key, "doc_id", "start").sortWithinPartitions(
        *key
    )
    indexed = sorted_df.select(
        *POSITION_COLUMNS, monotonically_increasing_id().alias("rank"), *key
    )
    schema = StructType(
        [StructField(field.name, field.dataType) for field in indexed.schema]
    )
    ranked = materializer(indexed.mapInArrow(partial(_rank_slice, key), schema))
    boundary_ranks = ranked.where("doc_id IS NULL").select(
        "rank", F.min("rank").over(Window.partitionBy(*key)).alias("first_rank")
    )
    return (
        ranked.where("doc_id IS NOT NULL")
        .join(broadcast(boundary_ranks.distinct()), "rank", "left")
        .select(*POSITION_COLUMNS, coalesce("first_rank", "rank").alias("rank"))
    )


def _rank_slice(
    key: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rank the rows of one sorted partition.

    Yields the rows that may share a key with an adjacent row, with null key columns, followed by
    the partition's first and last rows, with null position columns.
    """
    first_row = last_row = None
    for batch in filter(len, batches):
        is_same_key = np.logical_and.reduce(
            [pc.equal(batch[name][1:], batch[name][:-1]) for name in key]
        )
        ranks = np.where(np.append(False, is_same_key), 0, batch["rank"])
        if last_row and all(last_row[name].equals(batch[name][:1]) for name in key):
            ranks[0] = last_row["rank"][0].as_py()
        batch = _replace_columns(batch, rank=pa.array(np.maximum.accumulate(ranks)))
        first_row, last_row = first_row or batch.take([0]), batch[-1:]
        yield _nullify_columns(batch, key).filter(
            np.append(True, is_same_key) | np.append(is_same_key, True)
        )
    if first_row:
        yield from (
            _nullify_columns(boundary_row, POSITION_COLUMNS)
            for boundary_row in (first_row, last_row)
        )


def _replace_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        {name: columns.get(name, batch[name]) for name in batch.column_names}
    )


def _nullify_columns(batch: pa.RecordBatch, names: list[str]) -> pa.RecordBatch:
    return _replace_columns(
        batch, **{name: pa.nulls(len(batch), batch[name].type) for name in names}
    )
