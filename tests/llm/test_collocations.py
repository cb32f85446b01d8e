"""Test stripes and collocation mining against brute-force n-gram counts."""

import random
import re
from collections import Counter

import pytest

from barmill.llm import collocations, queries, stripes
from barmill.llm.corpus import read
from barmill.runtime import materialize
from tests.llm.corpora import make_edge_case_rows, collect_sorted_tuples

COLLIDING_COLUMN_NAMES = (
    "prefix phrase word words a l r n score rank segment total cut".split()
)
FRAGMENTS = [
    *"a a a B b c d É é 😀 x\xa0y \x1c".split(" "),
    *(
        "new york",
        "New York city",
        "the new york times company",
        "ha ha ha ha ha",
        "c\td",
    ),
    *".,;:!?\n\v\f\r",
]


def table(spark, rows):
    docs = spark.createDataFrame(rows, "lang STRING, text STRING").coalesce(3)
    return docs.selectExpr(
        "*", *(f"'extra' AS {name}" for name in COLLIDING_COLUMN_NAMES)
    )


def count_phrases(rows, max_words: int = 4) -> dict[str, Counter]:
    """Count n-grams per language; the empty tuple maps to the total word count."""
    counts = {}
    for lang, text in rows:
        lang_counts = counts.setdefault("und" if lang is None else lang, Counter())
        for clause in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = tuple(re.findall("[^ \t]+", clause))
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                lang_counts.update(words[start:end] for end in ends)
    return counts


def reference_collocations(rows, min_count: int = 30, top: int = 2000) -> list[tuple]:
    results = []
    for lang, freq in count_phrases(rows).items():
        candidates = {
            phrase for phrase, n in freq.items() if len(phrase) > 1 and n >= min_count
        }
        subsumed = {
            longer[start:end]
            for longer in candidates
            for end in range(len(longer) + 1)
            for start in range(end)
            if end - start < len(longer)
            and 100 * freq[longer] >= 80 * freq[longer[start:end]]
        }
        scored = []
        for phrase in candidates - subsumed:
            n, splits = freq[phrase], [
                (k, freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            ]
            score, split, *part_counts = min(
                (2_000_000 * n // (x + y), k, x, y) for k, x, y in splits
            )
            scored.append((" ".join(phrase), n, *part_counts, freq[()], score, split))
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        results += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return sorted(results)


def make_random_corpus() -> list[tuple]:
    rng = random.Random(1)
    langs = rng.choices(["en", "en", "fr", "", "und", None], k=150)
    rows = [(lang, " ".join(rng.choices(FRAGMENTS, k=40))) for lang in langs]
    rows += [("en", row[1]) for row in make_edge_case_rows(20_000)]
    return (
        rows
        + [("ends", "last first")] * 30
        + [("single", "word")] * 30
        + [("none", ". .")]
    )


@pytest.mark.parametrize(("max_cells", "top"), [(stripes.MAX_CELLS, 2000), (1, 7)])
def test_mining_is_exact_even_with_saturated_bloom_filter(
    spark, monkeypatch, max_cells, top
):
    monkeypatch.setattr(stripes, "MAX_CELLS", max_cells)
    monkeypatch.setattr(stripes, "TEXT_BYTES_AT_ONCE", 2000)
    actual = collocations.mine_collocations(
        table(spark, make_random_corpus()), min_count=3, top=top
    )
    assert collect_sorted_tuples(actual) == reference_collocations(
        make_random_corpus(), 3, top
    )


def test_stripes_split_skewed_prefix_and_preserve_totals_and_extensions(spark):
    rows = [("en", f"the w{n % 50} end. the") for n in range(220)]
    stripes_df = stripes.build_stripes(
        table(spark, rows).select("lang", "text"), 1, 5, materialize
    )
    segments = stripes_df.where("prefix = 'the'").collect()
    assert len(segments) > 8
    assert sum(row.total for row in segments) == 440
    extensions = sorted(entry for row in segments for entry in row.extensions.items())
    assert extensions == sorted((f"w{n}", 5) for n in range(20))


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 2**62 + 1
    left_count = 2**63 - 1
    right_count = 2**62 + 4
    counts = spark.sql(
        f"SELECT {phrase_count} AS a, {left_count} AS l, {right_count} AS r"
    )
    assert counts.selectExpr(collocations.SCORE_SQL).first()[
        0
    ] == 2_000_000 * phrase_count // (left_count + right_count)


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    expected = reference_collocations(
        read(spark, sample_dir, "documents").select("lang", "text").collect()
    )
    assert (
        expected
        and collect_sorted_tuples(queries.top_collocations(spark, sample_dir))
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", "?")]])
def test_input_without_words_returns_no_collocations(spark, rows):
    assert collocations.mine_collocations(table(spark, rows)).collect() == []
