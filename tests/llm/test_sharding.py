"""Check that shards are complete, balanced and deterministic."""

from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
from xxhash import xxh64_intdigest

from barmill.llm import queries
from barmill.llm.sharding import shard, write_shards
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    collect_sorted_tuples,
    with_ids,
)

HOT_KEY_TEXT = prose(0, 40)
ROWS = [
    *make_edge_case_rows(300),
    *(
        (n, prose(n // 4 + 1, 10 + n // 4 % 60) if n % 3 else HOT_KEY_TEXT)
        for n in range(6000)
    ),
]


def group_by_shard(df):
    shards = defaultdict(list)
    for row in df.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


def test_shards_are_balanced_despite_hot_key(spark):
    docs = documents(spark, ROWS)
    sharded_df = shard(docs, n_shards=8, split_above=0.1)
    assert [row[:3] for row in collect_sorted_tuples(sharded_df)] == sorted(
        (doc_id, text, len(text.encode()) + 1) for doc_id, text in with_ids(ROWS)
    )
    shards = group_by_shard(sharded_df)
    assert sorted(shards) == list(range(8))
    sizes = [sum(row.size for row in rows) for rows in shards.values()]
    assert max(sizes) <= 1.06 * min(sizes)
    assignments = {(row.text, row.shard) for rows in shards.values() for row in rows}
    assert (
        len({pair for pair in assignments if pair[0] != HOT_KEY_TEXT})
        == len(dict(assignments)) - 1
    )
    assert collect_sorted_tuples(
        shard(docs.repartition(7), n_shards=8, split_above=0.1)
    ) == collect_sorted_tuples(sharded_df)


def test_hot_key_is_not_split_across_shards_by_default(spark):
    assignments = (
        shard(documents(spark, ROWS)).select("text", "shard").distinct().collect()
    )
    assert len(assignments) == len(dict(assignments))


def test_shard_slots_matches_reference_order_and_splits_near_quantiles(spark, tmp_path):
    documents(spark, ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    actual = (
        queries.shard_slots(spark, str(tmp_path)).orderBy("shard", "slot").collect()
    )
    seed = xxh64_intdigest(bytes(8), 42)
    records = [(doc_id, text.encode()) for doc_id, text in with_ids(ROWS)]
    records.sort(
        key=lambda record: (xxh64_intdigest(record[1], seed), record[0] % 2**64)
    )
    assert [(*row[:4], row.grown_shard) for row in actual] == [
        (doc_id, len(text) + 1, crc32(text), "bytes", None) for doc_id, text in records
    ]
    end_offsets = list(accumulate(row.size for row in actual))
    misassigned_bytes = Counter()
    for row, end in zip(actual, end_offsets, strict=True):
        misassigned_bytes[row.shard] += row.size * (
            row.shard != 8 * (end - 1) // end_offsets[-1]
        )
    assert max(misassigned_bytes.values()) <= 0.02 * end_offsets[-1] / 8


def test_write_shards_preserves_slot_order_with_oversized_record(spark, tmp_path):
    rows = [*make_edge_case_rows(), *[(1, "the same row")] * 50]
    write_shards(shard(documents(spark, rows), n_shards=3), f"{tmp_path}/out")
    n_rows = 0
    for shard_dir in Path(tmp_path, "out").glob("shard=*"):
        files = sorted(shard_dir.glob("part-*"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
        n_rows += len(slots)
    assert n_rows == len(with_ids(rows))


def test_empty_input(spark):
    assert shard(documents(spark, [])).collect() == []
