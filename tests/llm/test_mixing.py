"""Test mixing targets against exact fractions, and budget fitting against all subset sums."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barmill.llm import queries
from barmill.llm.corpus import read
from barmill.llm.mixing import apply_mix, fit_budget, plan_mix, assign_cyclic_weights
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    collect_sorted_tuples,
)

SOURCES = ["web", "web", "web", "", "Zeta", "é", "～", "😀", None]
ROWS = [
    *make_edge_case_rows(5000),
    (8000, "tiny source", "a"),
    (8001, None, "only empty"),
    *((n, prose(n, 7 if n % 2 else n % 61), SOURCES[n % 9]) for n in range(1800)),
]


def reference_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((3, 1, 2)))
    )
    targets, budget = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [name for name in shares if shares[name] > 2 * sizes[name]]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]


def test_mix_meets_source_targets_and_is_deterministic(spark):
    docs = documents(spark, ROWS)
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    plan = plan_mix(docs, weights)
    rows = plan.collect()
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(
        (row[0], len((row[1] or "").encode().split()))
        for row in ROWS
        if row[0] is not None
    )
    sizes = Counter()
    sampled_sizes = Counter()
    copies = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        copies[row.doc_id] += row.copies
    targets = reference_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]))
        assert 0 <= row.copies <= 2
        assert abs(sampled_sizes[row.source] - row.target) <= 0.5

    plan_cols = ["doc_id", "copies"]
    rerun_plan = plan_mix(docs.repartition(5), weights)
    assert collect_sorted_tuples(rerun_plan.select(plan_cols)) == collect_sorted_tuples(
        plan.select(plan_cols)
    )
    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == copies


def test_unweighted_source_is_excluded_and_upsampling_is_capped(spark):
    docs = documents(spark, [(1, "a b", "wanted"), (2, prose(1, 50), "unlisted")])
    plan = plan_mix(docs, spark.sql("SELECT 'wanted' AS source, 1 AS weight"))
    assert collect_sorted_tuples(plan.select("doc_id", "target", "copies")) == [
        (1, 4.0, 2),
        (2, 0.0, 0),
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 3000), st.integers(1, 4), min_size=1, max_size=5),
    st.data(),
)
def test_fit_budget_finds_closest_subset_sum(histogram, data):
    subset_sums = {0}
    for length, count in histogram.items():
        subset_sums = {
            total + n * length for total in subset_sums for n in range(count + 1)
        }
    budget = data.draw(st.integers(0, max(subset_sums)))
    lengths, counts = np.array(list(histogram.items())).T
    sampled_counts = fit_budget(lengths, counts, budget, random.Random(0))
    assert ((0 <= sampled_counts) & (sampled_counts <= counts)).all()
    assert abs(lengths @ sampled_counts - budget) == min(
        abs(total - budget) for total in subset_sums
    )


def test_fit_budget_is_exact_and_preserves_length_distribution_for_large_source():
    lengths = np.arange(20_000)
    counts = 10**9 // (lengths + 1)
    budget = int(lengths @ counts) // 3
    sampled_counts = fit_budget(lengths, counts, budget, random.Random(0))
    assert lengths @ sampled_counts == budget
    assert sampled_counts[1:] / counts[1:] == pytest.approx(1 / 3, abs=0.001)


def test_query_samples_whole_documents_to_meet_reference_targets(spark, sample_dir):
    docs = {doc.doc_id: doc for doc in read(spark, sample_dir, "documents").collect()}
    actual = queries.source_mix(spark, sample_dir).collect()
    sizes = Counter()
    sampled_sizes = Counter()
    assert sorted(row.doc_id for row in actual) == sorted(docs)
    for row in actual:
        assert row.size == len(docs[row.doc_id].text.encode().split())
        assert row.taken in (0, row.size, 2 * row.size)
        sizes[docs[row.doc_id].source] += row.size
        sampled_sizes[docs[row.doc_id].source] += row.taken
    targets = reference_targets(sizes)
    for row in actual:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]))
        # Just below its cap, a source can miss its target by up to half its shortest document.
        assert abs(sampled_sizes[row.source] - row.target) <= max(row.size / 2, 1)


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, (1,)))).collect()
        == []
    )
