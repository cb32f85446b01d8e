"""Tests for ranking and medians on skewed data, and for upserts and deduplication."""

import random
import statistics

import pandas as pd
import pytest

from barmill.operators import keyed, ranking
from barmill.operators.median import exact_median
from tests.builders import session_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def lopsided() -> pd.DataFrame:
    """Return skewed data: group 0 has over half the rows, and a third of all scores are equal."""
    rng = random.Random(2)
    return pd.DataFrame(
        {
            "id": row_id,
            "team": (
                rng.choice([0] * 30 + list(range(25)))
                if row_id > 2
                else 90 + row_id % 2
            ),
            "score": rng.choice(
                [1.0, round(rng.gauss(1, 0.001), 5), rng.gauss(0, 1e6)]
            ),
        }
        for row_id in range(3000)
    )


def test_row_numbers_across_partitions_match_global_sort(spark, lopsided):
    with session_settings(spark, NO_COALESCE_CONF):
        order_by = ["score DESC", "id"]
        ranked_df = ranking.numbered(
            spark.createDataFrame(lopsided), ["team"], order_by, "n"
        )
        actual = {row.id: row.n for row in ranked_df.collect()}
    sorted_pdf = lopsided.sort_values(["score", "id"], ascending=[False, True])
    assert actual == (sorted_pdf.groupby("team").cumcount() + 1).to_dict()


def test_ties_get_average_rank_across_partitions(spark, lopsided):
    with session_settings(spark, NO_COALESCE_CONF):
        ranked_df = ranking.with_average_ranks(
            spark.createDataFrame(lopsided), ["team"], n="score"
        )
        actual = {row.id: row.n for row in ranked_df.collect()}
    assert actual == lopsided.groupby("team")["score"].rank().to_dict()


@pytest.mark.parametrize("n", [3, 1200])
def test_top_n_is_correct_below_and_above_window_group_limit_threshold(
    spark, lopsided, n
):
    top_df = ranking.top_n_per_group(
        spark.createDataFrame(lopsided), ["team"], ["id DESC"], n, "place"
    )
    assert {row.id for row in top_df.collect()} == set(
        lopsided.groupby("team").tail(n)["id"]
    )


def test_only_oversized_groups_use_distributed_sort(spark, lopsided, monkeypatch):
    distributed_groups = set()
    original_numbered = ranking.numbered

    def numbered_spy(df, *args):
        distributed_groups.update(row.team for row in df.collect())
        return original_numbered(df, *args)

    monkeypatch.setattr(ranking, "numbered", numbered_spy)
    ranking.top_n_per_group(
        spark.createDataFrame(lopsided), ["team"], ["id"], 1200, "place"
    )
    assert distributed_groups == {0}


@pytest.mark.parametrize("sortable_rows", [1, 50_000])
def test_median_is_exact_regardless_of_histogram_iterations(
    spark, lopsided, sortable_rows
):
    median_df = exact_median(
        spark.createDataFrame(lopsided), ["team"], "score", "m", sortable_rows
    )
    expected = lopsided.groupby("team")["score"].agg(statistics.median).to_dict()
    assert dict(median_df.collect()) == expected


def test_upsert_and_insert_missing_merge_by_key(spark):
    target_df = spark.sql(
        "SELECT * FROM VALUES (1, 'old'), (2, 'old'), (NULL, 'odd') AS t(id, text)"
    )
    source_df = spark.sql("SELECT * FROM VALUES (2, NULL), (3, 'new') AS t(id, text)")
    expected = {1: "old", 2: None, 3: "new", None: "odd"}
    upserted_df = keyed.upsert(target_df, source_df, ["id"])
    assert dict(upserted_df.collect()) == expected
    assert keyed.upsert(upserted_df, source_df, ["id"]).count() == len(expected)
    assert (
        dict(keyed.upsert_within(target_df, source_df, ["id"], "id > 1").collect())
        == expected
    )
    assert dict(keyed.insert_missing(target_df, source_df, ["id"]).collect()) == {
        **expected,
        2: "old",
    }


def test_deduplication_preserves_nulls_in_selected_row(spark):
    versions_df = spark.sql(
        "VALUES (1, 5, 9.0D), (1, 7, NULL), (1, 7, NULL) AS t(id, seq, x)"
    )
    assert keyed.keep_last(versions_df, ["id"], "seq").collect() == [(1, 7, None)]
    assert keyed.keep_first(versions_df, ["id"], "seq").collect() == [(1, 5, 9.0)]
