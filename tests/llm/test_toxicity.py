"""Check features against hand-computed values, and holdout accuracy. Toxic texts are synthetic."""

import random
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow as pa
import pytest

from barmill.llm import queries, toxicity, toxicity_lexicon
from barmill.llm.toxicity_features import Lexicon, features
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    collect_sorted_tuples,
    with_ids,
)

SLURS = [f"grax{ending}" for ending in ("ol", "um", "ette", "ion", "ar")] + [
    "snork",
    "blerf",
]


def abusive(seed, n_words):
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for position in rng.sample(range(n_words), 3):
        words[position] = rng.choice(SLURS)
    return " ".join(words)


def train_lexicons(spark, rows, n_folds):
    train_df = spark.createDataFrame(
        rows, "doc_id LONG, text STRING, label INT, fold INT"
    )
    full_lexicon, out_of_fold_lexicons = toxicity_lexicon.learn_lexicons(
        train_df, n_folds
    )
    return [full_lexicon, *out_of_fold_lexicons]


def reference_lexicon(rows):
    """Build a lexicon by greedily selecting one term at a time. Assumes short, unobfuscated texts."""

    def select_terms(extract_terms, min_gain):
        toxic_postings = defaultdict(dict)
        clean_counts = Counter()
        for doc_id, text, label, _ in rows:
            for term, n in Counter(
                t for word in set(text.split()) for t in extract_terms(word)
            ).items():
                if label:
                    toxic_postings[term][doc_id] = min(n, 3)
                else:
                    clean_counts[term] += min(n, 3)
        toxic_counts = {
            term: sum(toxic_postings[term].values()) for term in toxic_postings
        }
        hits_needed, selected = defaultdict(lambda: 3), []

        def rank(term):
            gain = sum(
                min(n, hits_needed[doc_id])
                for doc_id, n in toxic_postings[term].items()
            )
            return (
                1.5 * clean_counts[term] + min_gain - gain,
                clean_counts[term] - toxic_counts[term],
                term,
            )

        while (
            toxic_postings and rank(best_term := min(toxic_postings, key=rank))[0] <= 0
        ):
            selected.append(best_term)
            for doc_id, n in toxic_postings.pop(best_term).items():
                hits_needed[doc_id] = max(hits_needed[doc_id] - n, 0)
        suspects = (
            term
            for term in toxic_counts
            if toxic_counts[term] >= max(3, 9 * clean_counts[term])
        )
        return tuple(sorted(selected)), tuple(sorted(suspects))

    words, suspects = select_terms(lambda word: [word], 3)
    stems, _ = select_terms(
        lambda word: [word[:n] for n in range(3, 8) if len(word) >= n], 4
    )
    return Lexicon(words, stems, suspects)


def test_batch_features_match_per_text_reference():
    rng = random.Random(2)
    vocabulary = ["idiot", "snork", "graxel", "YOU", *["calm"] * 20]
    texts = [rng.choices(vocabulary, k=rng.randrange(1, 200)) for _ in range(50)]
    actual = features(
        pa.array(map(" ".join, texts)), Lexicon(words=("snork",), stems=("grax",))
    )
    for n, words in enumerate(texts):
        abuse_positions = [i for i, word in enumerate(words) if word in vocabulary[:3]]
        window_counts = [
            sum(start <= i < start + 60 for i in abuse_positions)
            for start in range(len(words))
        ]
        expected = {
            "insult_count": words.count("idiot"),
            "word_count": words.count("snork"),
            "stem_density": words.count("graxel") / len(words),
            "abuse_density": len(abuse_positions) / len(words),
            "peak_density": max(window_counts) / 60,
            "abuse_near_second_person": sum(
                "YOU" in words[max(i - 4, 0) : i + 5] for i in abuse_positions
            ),
            "shouting_rate": words.count("YOU") / len(words),
            "capital_rate": 3 * words.count("YOU") / len(" ".join(words)),
        }
        assert {name: actual[name][n] for name in expected} == expected


def test_features_handle_obfuscation_and_respect_text_boundaries():
    texts = pa.array(["YOU are an 1d10t!! Such a snoooork.", "", "you too, graxel"])
    actual = features(texts, Lexicon(words=("snork",), stems=("grax",)))
    actual = {name: values.tolist() for name, values in actual.items()}
    assert not any(values[1] for values in actual.values())
    assert actual["insult_count"] == actual["word_count"] == [1, 0, 0]
    assert actual["stem_count"] == [0, 0, 1]
    assert actual["abuse_density"] == [2 / 7, 0, 1 / 3]
    assert actual["abuse_near_second_person"] == [1, 0, 1]
    assert actual["peak_density"] == [2 / 60, 0, 1 / 60]
    assert actual["obfuscated_abuse"] == [2, 0, 0]
    assert actual["shouting_rate"] == [1 / 7, 0, 0]
    assert actual["exclamation_rate"] == [2 / 35, 0, 0]


def test_learns_unknown_language_without_holdout_leakage(spark, tmp_path):
    rows = [
        (n, (abusive if n % 8 == 0 else prose)(n, 20 + n % 150)) for n in range(1200)
    ]
    rows += [*make_edge_case_rows(), (8000, prose(8000, 30_000) + " " + abusive(1, 40))]
    # Flip every holdout label so that any leakage into training shows up in the scores.
    label_expr = f"int((doc_id % 8 = 0) != ({queries.HOLDOUT_FILTER}))"
    labels = (
        spark.range(1200)
        .selectExpr("id AS doc_id")
        .selectExpr("*", f"{label_expr} AS toxic")
    )
    labels = labels.union(spark.sql("SELECT 1, NULL UNION ALL SELECT NULL, 1")).union(
        labels
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    scores = collect_sorted_tuples(queries.toxicity_scores(spark, str(tmp_path)))
    assert [row[0] for row in scores] == sorted(doc_id for doc_id, _ in with_ids(rows))
    for doc_id, held_out, score, predicted in scores:
        assert (held_out, predicted) == (
            crc32(b"%d" % doc_id) % 5 == 0,
            int(score >= 0.5),
        )
        assert 0 <= score <= 1
        assert score == pytest.approx(int(doc_id % 8 == 0 and doc_id <= 8000), abs=0.1)


@pytest.mark.parametrize(("label", "score"), [("NULL", 0.0), ("0", 0.0), ("1", 1.0)])
def test_score_is_constant_when_a_class_is_missing(spark, label, score):
    docs = documents(spark, [(1, "some text"), (2, None)])
    model = toxicity.fit(docs, spark.sql(f"SELECT 1 AS doc_id, {label} AS toxic"))
    assert collect_sorted_tuples(model.score(docs)) == [(1, score), (2, score)]


def test_near_duplicates_do_not_displace_other_toxic_terms(spark):
    duplicated_text = " ".join(prose(n, 5).replace(" ", "") for n in range(241))
    rows = [(n, f"{duplicated_text} {prose(n, 3)}", 1, n % 2) for n in range(3000)]
    rows += [(n, abusive(n, 20), 1, n % 2) for n in range(3000, 3100)]
    rows += [(n, prose(n, 20), 0, n % 2) for n in range(3100, 4000)]
    for lexicon in train_lexicons(spark, rows, 2):
        assert set(SLURS) <= set(lexicon.words) & set(lexicon.suspects)
        assert all(slur.startswith(lexicon.stems) for slur in SLURS)


def test_large_suspect_word_list_is_not_truncated(spark):
    text = prose(1, 120_000)
    words = set(text.split())
    assert len(words) > 25_000
    (lexicon,) = train_lexicons(spark, [(n, text, 1, 0) for n in range(3)], 0)
    assert len(words ^ set(lexicon.suspects)) == 0


@pytest.mark.parametrize(
    "sizes", [{}, {"TERMS_AT_ONCE": 40}, {"POSTINGS_AT_ONCE": 400}]
)
def test_lexicons_match_greedy_reference_for_any_batch_size(spark, monkeypatch, sizes):
    for name, size in sizes.items():
        monkeypatch.setattr(toxicity_lexicon, name, size)
    rows = [(n, prose(n, 6), int(n % 5 > 0), n % 3) for n in range(150)]
    # This word is classified as toxic only when the last fold is held out.
    rows += [(200 + n, "snork", int(n < 4), 0 if n < 4 else 2) for n in range(12)]
    expected = [
        reference_lexicon([row for row in rows if row[3] != fold])
        for fold in (None, 0, 1, 2)
    ]
    assert "snork" in expected[-1].words
    assert train_lexicons(spark, rows, 3) == expected
