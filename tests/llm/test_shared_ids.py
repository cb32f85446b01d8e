"""Check that distinct rows sharing a doc_id are evaluated independently. Toxic texts are synthetic."""

from collections import Counter

from barmill.llm import exact_dedup, mixing, simhash, toxicity
from tests.llm.corpora import documents, prose, collect_sorted_tuples


def test_drops_toxic_text_that_shares_id_with_clean_text(spark):
    def make_toxic_text(n):
        return f"{prose(n, 30)} you snork blerf"

    rows = [(n, make_toxic_text(n) if n % 4 == 0 else prose(n, 30)) for n in range(200)]
    labels = spark.range(200).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")
    model = toxicity.fit(documents(spark, rows), labels)
    docs = documents(
        spark,
        [(1, make_toxic_text(500)), (1, prose(501, 30)), (1, make_toxic_text(502))],
    )
    clean_df = toxicity.drop_toxic(docs, model)
    assert clean_df.columns == docs.columns
    assert collect_sorted_tuples(clean_df.select("doc_id", "text")) == [
        (1, prose(501, 30))
    ]


def test_exact_dedup_keeps_distinct_texts_with_shared_id(spark):
    rows = [
        (1, "copied"),
        (5, "copied"),
        (5, "own"),
        (5, "two words"),
        (5, "two  words"),
        (6, "x"),
    ]
    deduped_df = exact_dedup.drop_copies(documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert collect_sorted_tuples(deduped_df) == [
        (1, "copied"),
        (5, "own"),
        (5, "two  words"),
        (6, "x"),
    ]


def test_near_dedup_does_not_cluster_unrelated_texts_with_shared_id(spark):
    duplicated_text = prose(400, 4000)
    unrelated_text = prose(2, 50)
    docs = documents(
        spark,
        [
            (3, duplicated_text),
            (5, f"{duplicated_text} more"),
            (5, unrelated_text),
            (5, f"{unrelated_text} "),
        ],
    )
    deduped_df = simhash.drop_near_copies(docs).selectExpr("doc_id", "trim(text)")
    assert collect_sorted_tuples(deduped_df) == [
        (3, duplicated_text),
        (5, unrelated_text),
    ]


def test_apply_mix_matches_planned_row_counts(spark):
    rows = [(n % 3, prose(n % 20, 1 + n % 20), f"source{n % 7}") for n in range(90)]
    docs = documents(spark, rows)
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, (3, 1, 2)))
    planned_counts = Counter()
    for row in plan.collect():
        planned_counts[row.doc_id, row.source, row.size] += row.copies
    mixed_rows = mixing.apply_mix(docs, plan).collect()
    assert (
        Counter((row.doc_id, row.source, len(row.text.split())) for row in mixed_rows)
        == planned_counts
    )


def test_dedup_tiebreak_is_independent_of_input_order(spark):
    rows = [(1, "the same text", "b"), (1, "the same text", "a")]
    for deduplicate in (exact_dedup.drop_copies, simhash.drop_near_copies):
        for ordered_rows in (rows, rows[::-1]):
            assert collect_sorted_tuples(
                deduplicate(documents(spark, ordered_rows)).select("source")
            ) == [("a",)]
