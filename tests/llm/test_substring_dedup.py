"""Check substring deduplication against a brute-force count of all sliding windows."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pytest

from barmill.llm import queries
from barmill.llm.corpus import read
from barmill.llm.shared_passages import count_shared_words
from barmill.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    collect_sorted_tuples,
    with_ids,
)


def reference_substring_dedup(rows, length):
    windows = {
        (doc_id, text): [
            text[start : start + length] for start in range(len(text) - length + 1)
        ]
        for doc_id, text in ((doc_id, text.encode()) for doc_id, text in with_ids(rows))
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    expected = []
    for doc_id, text in windows:
        removal_mask = bytearray(len(text))
        for start, window in enumerate(windows[doc_id, text]):
            if counts[window] > 1:
                removal_mask[start : start + length] = b"\1" * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        expected.append(
            (doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], deduped_bytes)
        )
    return sorted(expected)


def reference_shared_words(rows, min_words):
    """Count the words covered by windows shared with other documents, keyed by (doc_id, n_bytes)."""
    windows = {
        (doc_id, len(text.encode())): list(
            zip(*(words[offset:] for offset in range(min_words)))
        )
        for doc_id, text in with_ids(rows)
        for words in [text.encode().split()]
    }
    doc_frequency = Counter(
        window for doc_windows in windows.values() for window in set(doc_windows)
    )

    def count_covered_words(doc_windows):
        starts = (
            start
            for start, window in enumerate(doc_windows)
            if doc_frequency[window] > 1
        )
        return len({start + offset for start in starts for offset in range(min_words)})

    return {
        doc_key: count_covered_words(doc_windows)
        for doc_key, doc_windows in windows.items()
    }


def make_overlapping_texts(length):
    """Build rows of periodic texts and of overlapping excerpts with lengths near the threshold."""
    rng = random.Random(length)
    source = prose(1, 3 * length)

    def sample_excerpt():
        size = rng.choice([length - 1, length, rng.randint(length // 2, 2 * length)])
        start = rng.randrange(len(source) - size)
        return source.encode()[start : start + size].decode(errors="ignore") + prose(
            start, 3
        )

    rows = [(n, "".join(sample_excerpt() for _ in range(n % 4))) for n in range(30)]
    shared_text = prose(2, length // 3)
    rows += [
        (100 + n, f"{prose(n, n % 9)} {shared_text} {prose(-n, n % 7)}")
        for n in range(400)
    ]
    rows += [
        (600, "a" * length),
        (601, "b" * (length + 1)),
        (602, "x" + "abc" * length + "y"),
    ]
    rows += [
        (603, "c" * (length - 1)),
        (604, "c" * (length - 1)),
        (605, prose(3, length) * 2),
    ]
    mostly_zeros = (
        "".join(rng.choices("01", [length // 4, 1], k=3 * length)) for _ in range(9)
    )
    rows += enumerate(mostly_zeros, 700)
    rows += [
        (606, "d" * 50 * length + "e"),
        (607, "d" * length + "e"),
        (608, "cab" * length),
    ]
    rows += [
        (609, f"<{prose(5, 12) * (length // 4)}>"),
        (610, (prose(5, 12) * 9)[7 : 7 + length]),
    ]
    rows += [(800 + n, prose(4, length)) for n in range(3)]
    rows += [(900, prose(6, length) + suffix) for suffix in ("one", "other")] + [
        (900, "short")
    ]
    return rows


@pytest.mark.parametrize("length", [400, 12])
def test_removes_exactly_the_bytes_in_duplicate_windows(spark, length):
    session = spark.newSession()
    # Use many partitions and Arrow batches so that runs of equal keys cross their boundaries.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    rows = [*make_edge_case_rows(20_000), *make_overlapping_texts(length)]
    assert collect_sorted_tuples(
        remove_duplicate_substrings(documents(session, rows), length)
    ) == reference_substring_dedup(rows, length)


@pytest.mark.parametrize("min_words", [51, 4])
def test_counts_shared_words_even_when_no_bytes_are_removed(spark, min_words):
    rng = random.Random(min_words)
    source = prose(1, 6 * min_words).split()
    rows = [
        *make_edge_case_rows(20_000),
        (1, f"{prose(2, min_words)} " * 2),
        (2, "ha " * 900),
    ]
    for n in range(10, 60):
        size = rng.randint(min_words - 2, min_words + 9)
        start = rng.randrange(4 * min_words)
        excerpt = rng.choice([" ", "\n", " \t"]).join(source[start : start + size])
        rows.append((n, f"{prose(n, n % 7)} {excerpt} {prose(n + 99, n % 5)}"))
    short_passage = " ".join(map(str, range(min_words)))
    rows += [(100 + n, f"{n}th {short_passage}") for n in range(300)]
    rows += [(3, "ha " * min_words), (4, "ha " * (min_words - 1))]
    rows += [(5, prose(5, min_words) + suffix) for suffix in (" one", " other")]
    actual = remove_duplicate_substrings(
        documents(spark, rows), passage_words=min_words
    ).collect()
    shared_word_counts = {
        (row.doc_id, row.n_bytes): row.n_shared_words for row in actual
    }
    assert shared_word_counts == reference_shared_words(rows, min_words)
    assert [(r.spans, r.n_shared_words) for r in actual if r.doc_id == 100] == [
        ([], min_words)
    ]


def test_single_byte_difference_distinguishes_words_of_any_length(spark):
    sizes = [*range(1, 43), 5_000]
    duplicated_words = [b"a" * size for size in sizes]
    unique_words = {
        word[:i] + b"\0" + word[i + 1 :]
        for word in duplicated_words
        for i in range(len(word))[-42:]
    }
    words = [
        *duplicated_words,
        *(b"\x0b" + word + b"\r\n" for word in duplicated_words),
        *unique_words,
    ]
    docs = spark.createDataFrame(enumerate(words), "doc_id LONG, text BINARY")
    shared_df = count_shared_words(docs, 1).where("n_shared_words > 0")
    assert collect_sorted_tuples(shared_df) == [
        (n, 1) for n in range(2 * len(duplicated_words))
    ]


def test_repeated_passages_matches_reference_on_sample(spark, tiny_dir):
    rows = read(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    shared_word_stats = {
        doc_key: (n, n > 0) for doc_key, n in reference_shared_words(rows, 51).items()
    }
    assert collect_sorted_tuples(queries.repeated_passages(spark, tiny_dir)) == [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
            spans,
            text,
        )
        + shared_word_stats[doc_id, size]
        for doc_id, size, spans, deduped_bytes in reference_substring_dedup(rows, 400)
        for text in [deduped_bytes.decode(errors="replace")]
    ]


def test_empty_input(spark):
    assert (
        remove_duplicate_substrings(documents(spark, []), passage_words=51).collect()
        == []
    )


@pytest.mark.parametrize("texts", [(None, ""), (" ", "é" * 200)])
def test_texts_shorter_than_window_have_no_shared_words(spark, texts):
    deduped_df = remove_duplicate_substrings(
        documents(spark, enumerate(texts)), passage_words=51
    )
    assert collect_sorted_tuples(deduped_df.select("doc_id", "n_shared_words")) == [
        (0, 0),
        (1, 0),
    ]
