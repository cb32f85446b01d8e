"""Test exact deduplication against a dictionary-based reference implementation."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest

from barmill.llm import queries
from barmill.llm.corpus import read
from barmill.llm.exact_dedup import find_duplicate_groups, drop_copies
from tests.comparison import assert_same_rows, rows_of, run_sql
from tests.llm.corpora import (
    documents,
    get_executed_plan,
    make_edge_case_rows,
    prose,
    collect_sorted_tuples,
    with_ids,
)

ROWS = [
    *make_edge_case_rows(),
    (1, "ab c"),
    (2, "a b\tc"),
    (3, "a\nb c"),
    (4, "Abc"),
    (5, "a bc"),
    *(
        (100 + n, prose(n % 40, 20) if n % 3 else "a very common text")
        for n in range(900)
    ),
]


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in with_ids(rows):
        groups[re.sub("[ \t-\r]", "", text).encode()].append((-len(text), doc_id))
    return sorted(
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            sha256(key).hexdigest(),
        )
        for key, group in groups.items()
        for _, doc_id in group
    )


@pytest.mark.parametrize("hash_bytes", [16, 0])
def test_groups_are_exact_even_if_all_hashes_collide(spark, hash_bytes):
    assert collect_sorted_tuples(
        find_duplicate_groups(documents(spark, ROWS), hash_bytes=hash_bytes)
    ) == reference_exact_dedup(ROWS)


@pytest.mark.parametrize("hash_bytes", [16, 0])
def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark, hash_bytes):
    docs = documents(spark, ROWS)
    deduplicated = drop_copies(docs, hash_bytes=hash_bytes)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_tuples(deduplicated.select("doc_id")) == sorted(
        {(row[1],) for row in reference_exact_dedup(ROWS)}
    )


def test_duplicate_candidates_and_unique_rows_share_one_scan_and_shuffle(
    spark, tiny_dir
):
    plan = get_executed_plan(drop_copies(read(spark, tiny_dir, "documents")))
    assert plan.count("FileScan") == 1
    assert "row_number(), 1, Partial" in plan


def test_empty_input(spark):
    assert find_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries.EXACT_COPY_GROUPS_SQL)
    assert_same_rows(rows_of(queries.exact_copy_groups(spark, sample_dir)), expected)
