"""Test nearest-neighbour recall and scores against a brute-force search."""

from collections import defaultdict

import numpy as np
import pytest

from barmill.llm import neighbours
from barmill.llm.dimension_scan import to_column_blocks, prune_candidate_pairs
from tests.llm.corpora import collect_sorted_tuples

SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>"


def test_recall_with_varying_norms_and_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MIN_SHARD_ROWS", 400)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 100)
    monkeypatch.setattr(neighbours, "TUNING_QUERIES", 60)
    rng = np.random.default_rng(1)
    matrix = (rng.standard_normal((3000, 80)) * rng.uniform(0.5, 2, (3000, 1))).astype(
        "f4"
    )
    matrix[::3] = matrix[0]
    df = spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    hits_by_query = defaultdict(list)
    for query_id, *hit in collect_sorted_tuples(
        neighbours.find_nearest_neighbours(df, df.where("vec_id % 10 = 0"), k=20)
    ):
        hits_by_query[query_id].append(hit)

    true_positives = 0
    for query_id in range(0, 3000, 10):
        scores = (matrix.astype(float) * matrix[query_id]).sum(axis=1)
        ground_truth = [n for n in np.argsort(-scores, kind="stable") if n != query_id][
            :20
        ]
        ranks, ids, actual_scores = zip(*hits_by_query[query_id])
        assert ranks == tuple(range(1, 21))
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        assert list(ids) == sorted(set(ids) - {query_id}, key=lambda n: (-scores[n], n))
        true_positives += len(set(ids) & set(ground_truth))
    assert true_positives / (300 * 20) >= 0.93


def test_exact_search_matches_brute_force_with_duplicate_ids(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MIN_SHARD_ROWS", 250)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 70)
    matrix = np.random.default_rng(4).integers(-3, 4, (700, 40)).astype(float)
    ids = [n % 650 for n in range(700)]
    metrics = neighbours.SearchMetrics(spark)
    df = spark.createDataFrame(list(zip(ids, matrix.tolist())), SCHEMA)
    expected = [
        (query_id, rank, vec_id, -neg_score)
        for query_id, scores in zip(ids, matrix @ matrix.T)
        for rank, (neg_score, vec_id) in enumerate(
            sorted(hit for hit in zip(-scores, ids) if hit[1] != query_id)[:5], 1
        )
    ]
    assert collect_sorted_tuples(
        neighbours.find_nearest_neighbours(df, df, 5, recall=1, effort=metrics)
    ) == sorted(expected)
    assert metrics.pairs.value == 700 * 700


def test_returns_k_results_even_if_nearest_inverted_list_is_short(spark):
    matrix = np.random.default_rng(3).standard_normal((60, 4))
    df = spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    assert (
        neighbours.find_nearest_neighbours(df, df, k=20, recall=0.01).count() == 60 * 20
    )


def test_prunes_distant_pairs_on_first_32_dimensions_and_keeps_near_pairs():
    rng = np.random.default_rng(2)
    queries = rng.standard_normal((1, 256))
    vectors = rng.standard_normal((2000, 256))
    vectors[:200] = queries + 0.5 * vectors[:200]
    rotation = np.linalg.qr(rng.standard_normal((256, 256))).Q
    thresholds = (vectors[:200] @ queries.T).min(axis=0)
    query_blocks = to_column_blocks(queries, rotation)
    blocks = to_column_blocks(vectors, rotation)
    # Make distant vectors match the query in all later blocks so they would pass a full comparison.
    for block, query_block in zip(blocks[2:], query_blocks[2:]):
        block[200:] = query_block
    _, candidate_indices, n_values_read = prune_candidate_pairs(
        query_blocks, blocks, thresholds
    )
    assert n_values_read < vectors.size / 4
    assert (candidate_indices < 200).sum() >= 199
    assert (candidate_indices >= 200).sum() < 100


def test_invalid_vectors_are_ignored(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [-1.0, 2.0]),
        (None, [9.0, 9.0]),
    ]
    df = spark.createDataFrame([*rows, *enumerate(invalid, 10)], SCHEMA)
    df = df.selectExpr("*", "'extra' AS score", "'extra' AS list", "'extra' AS x")
    assert collect_sorted_tuples(
        neighbours.find_nearest_neighbours(df, df.where("vec_id != 3"))
    ) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, 3.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, -3.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert neighbours.find_nearest_neighbours(df, df).collect() == []
