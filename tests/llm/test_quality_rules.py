"""Check text counts against plain Python, estimates against brute force, and verdicts against labels.

The low-quality texts are synthetic.
"""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barmill.llm import quality_rules, queries, robust_scatter, text_statistics
from barmill.llm.corpus import read
from tests.llm.corpora import documents, make_edge_case_rows, prose, with_ids

BASE_COUNTS = text_statistics.COUNT_COLUMNS[:5]
FRAGMENTS = [*"   \n\n\r\t\v\x1c\x85\xa0aaé#|<😀", "a b c ", "a a a ", "same\n"]
COLLIDING_COLUMN_NAMES = (
    "point group circles peers distance kept n_words centre".split()
)


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_points_df(spark, **groups: np.ndarray):
    rows = [
        (group, point) for group, points in groups.items() for point in points.tolist()
    ]
    return spark.createDataFrame(rows, "group STRING, point ARRAY<DOUBLE>").coalesce(3)


def get_scatter_matrix(estimate) -> np.ndarray:
    return np.linalg.inv(np.transpose(estimate.whitening) @ estimate.whitening)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_batch_counts_match_per_text_reference(texts):
    counts = text_statistics.counts(pa.array(["cut off", *texts], pa.string())[1:])
    assert list(zip(*(counts[name] for name in BASE_COUNTS))) == list(
        map(plain_counts, texts)
    )


def test_concentration_steps_find_minimum_determinant_subset(spark):
    rng = np.random.default_rng(1)
    samples = rng.normal(0, 6, (6, 12, 2)) @ [[1, 0.8], [0, 0.5]]
    groups = dict(
        zip("abcdef", np.round(samples * robust_scatter.GRID) / robust_scatter.GRID)
    )
    for points in groups.values():
        assert len(np.unique(points, axis=0)) == 12
        points[:3] += rng.choice([-60, 60], 2)
    factor = robust_scatter.consistency_factor(0.75, 2)

    def log_determinant(subset: np.ndarray) -> float:
        return np.linalg.slogdet(factor * np.cov(subset.T, bias=True) + np.eye(2))[1]

    estimates = robust_scatter.fit_raw_estimates(
        make_points_df(spark, **groups), 2, 0.75
    ).collect()
    assert len(estimates) == len(groups)
    for estimate in estimates:
        best_subset = min(
            map(np.array, combinations(groups[estimate.group], 9)), key=log_determinant
        )
        assert estimate.centre == pytest.approx(best_subset.mean(axis=0))
        assert estimate.log_determinant == pytest.approx(log_determinant(best_subset))


def test_multi_block_estimate_is_robust_to_outliers_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(robust_scatter, "BLOCK_POINTS", 300)
    for module in ("barmill.operators.keyed", "barmill.llm.skew"):
        monkeypatch.setattr(f"{module}.BROADCAST_ROWS", 0)
    rng = np.random.default_rng(2)
    covariance = [[100, 60, 0], [60, 64, 0], [0, 0, 25]]
    inliers = rng.multivariate_normal([5, -5, 0], covariance, 3000)
    points = np.vstack(
        [inliers, rng.normal([25, -35, 0], 2, (700, 3)), [[9, 0, 9]] * 2000]
    )
    points_df = make_points_df(spark, many=points, lone=np.ones((1, 3)))
    singleton, multi_block = sorted(
        robust_scatter.fit_robust_estimates(points_df, 3).collect()
    )
    assert (singleton.centre, singleton.whitening, singleton.n_points) == (
        [1] * 3,
        np.eye(3).tolist(),
        1,
    )
    assert (multi_block.n_points, multi_block.centre) == (
        3701,
        pytest.approx([5, -5, 0], abs=0.5),
    )
    assert get_scatter_matrix(multi_block) == pytest.approx(
        covariance + np.eye(3), rel=0.15, abs=3
    )


def test_quality_is_evaluated_within_peer_groups(spark):
    def make_pipe_delimited_text(n: int) -> str:
        return prose(n, 80 + n % 50).replace(" ", " | ")

    rows = [(n, prose(n, 80 + n % 50), "web") for n in range(100, 160)]
    rows += [(n, make_pipe_delimited_text(n), "tables") for n in range(200, 260)]
    outlier_rows = [
        (1, make_pipe_delimited_text(1), "web"),
        (2, prose(2, 99), "tables"),
    ]
    outlier_rows += [(3, prose(3, 99).upper(), "rare")]
    outlier_rows += [(1000 + n, make_pipe_delimited_text(4), "web") for n in range(300)]
    other_rows = [
        *make_edge_case_rows(),
        (1, prose(5, 99), "web"),
        (6, prose(6, 99), "rare"),
    ]
    other_rows += [(7, f"{prose(7, 9)} " * 5), (8, prose(8, 9)), (8, prose(8, 9))]
    docs = documents(spark, rows + outlier_rows + other_rows)
    docs = docs.selectExpr(
        "*",
        "string(NULL) AS lang",
        *(f"0 AS {name}" for name in COLLIDING_COLUMN_NAMES),
    )
    docs = docs.selectExpr(
        "* EXCEPT (lang)", "IF(source = 'tables', 'xx', NULL) AS lang"
    )
    verdicts_df = quality_rules.evaluate_quality(docs)
    verdicts = verdicts_df.collect()

    texts = with_ids(rows + outlier_rows + other_rows)
    assert sorted(row[:6] for row in verdicts) == sorted(
        (n, *plain_counts(t)) for n, t in texts
    )
    failed_ids = sorted(row.doc_id for row in verdicts if row.base_failed)
    assert failed_ids == [-5, 7, 8, 8, 9001, 9002, 9003, 9004, 9005]
    assert all(
        row.kept is False and row.distance is None
        for row in verdicts
        if row.base_failed
    )
    outlier_ids = sorted(
        row.doc_id for row in verdicts if not (row.kept or row.base_failed)
    )
    assert outlier_ids == sorted(row[0] for row in outlier_rows)
    peer_groups = {row.doc_id: row.peers for row in verdicts}
    assert (peer_groups[100], peer_groups[200], peer_groups[6]) == (
        '[null,"web"]',
        '["xx","tables"]',
        "[null]",
    )
    accepted_df = quality_rules.drop_rejected(docs, verdicts_df)
    assert accepted_df.columns == docs.columns
    assert [row.text for row in accepted_df.where("doc_id < 6").collect()] == [
        prose(5, 99)
    ]


def test_quality_verdicts_agree_with_unseen_labels(spark, sample_dir):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    for doc in read(spark, sample_dir, "documents").collect():
        counts = plain_counts(doc.text)
        assert verdicts[doc.doc_id][1:7] == (
            *counts,
            counts[0] < 10 or 5 * counts[4] > counts[0],
        )
    labels = read(spark, sample_dir, "labels").collect()
    pass_rates = [
        np.mean([verdicts[x.doc_id].kept for x in labels if x.quality == quality])
        for quality in (0, 1)
    ]
    assert pass_rates[0] <= 0.05 and pass_rates[1] >= 0.95


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    verdicts_df = quality_rules.evaluate_quality(
        documents(spark, rows).selectExpr("*", "'en' AS lang")
    )
    assert [row.kept for row in verdicts_df.collect()] == [False] * len(rows)
