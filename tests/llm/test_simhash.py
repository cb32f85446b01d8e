"""Check SimHash clusters against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from barmill.llm import queries, simhash
from barmill.llm.components import connected_components
from barmill.llm.corpus import read
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    collect_sorted_tuples,
    with_ids,
)


def reference_fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def make_edited_text(seed, n_edits, rng):
    words = prose(seed, 150).split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("segments", [2, 4])
def test_components_match_pairwise_reference(spark, monkeypatch, segments):
    monkeypatch.setattr(simhash, "TILE_SIZE", 4)
    rng = random.Random(1)
    rows = [
        *make_edge_case_rows(70_000),
        *((n, make_edited_text(n % 4, n % 3, rng)) for n in range(300)),
    ]
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in with_ids(rows)
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    roots = reference_connected_components(fingerprints, edges)
    assert 10 < len(set(roots.values())) < len(set(fingerprints.values())) - 30

    clusters_df = simhash.find_near_duplicates(
        documents(spark, rows), segments=segments
    )
    assert [
        (doc_id, fingerprint % 2**64, root)
        for doc_id, fingerprint, root in collect_sorted_tuples(clusters_df)
    ] == sorted(
        (doc_id, fingerprints[doc_id], roots[doc_id]) for doc_id, _ in with_ids(rows)
    )


def test_connected_components_handles_long_paths_and_large_star_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(1000), 60)
    edges = [*zip(path, path[1:]), *((5000, leaf) for leaf in range(2000, 2600))]
    edges += [tuple(rng.sample(range(6000, 6100), 2)) for _ in range(60)]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = spark.createDataFrame(
        [(max(x), min(x)) for x in edges], "node LONG, parent LONG"
    )
    assert collect_sorted_tuples(connected_components(edges_df)) == sorted(
        pair for pair in roots.items() if len(set(pair)) > 1
    )


def test_keeps_one_row_per_cluster(spark):
    text = prose(1, 3000)
    docs = documents(
        spark, [(3, text), (3, text), (7, text.upper()[:5] + text[5:]), (9, "else")]
    )
    deduped_df = simhash.drop_near_copies(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df.select("doc_id")) == [(3,), (9,)]


def test_query_returns_hex_fingerprints(spark, tiny_dir):
    docs = read(spark, tiny_dir, "documents").collect()
    expected = sorted(
        (doc.doc_id, f"{reference_fingerprint(doc.text):016x}") for doc in docs
    )
    assert [
        row[:2]
        for row in collect_sorted_tuples(queries.near_copy_components(spark, tiny_dir))
    ] == expected


def test_empty_input(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).collect() == []
