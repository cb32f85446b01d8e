"""Learn a language-agnostic lexicon of toxic words and stems from labelled texts.

A term's *evidence* in a text is the number of distinct words it matches, capped at WORDS_PER_TEXT.
Evidence is down-weighted in clean texts longer than SHORT_TEXT_WORDS, since long texts contain
many rare words by chance.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, desc, explode, inline, lit, xxhash64

from barmill.functions.formulas import with_expr_columns, aliased_columns, sql_struct
from barmill.llm.batches import rebatch_by_text_size, chunk_by_size
from barmill.llm.scratch import scratch_tables
from barmill.llm.toxicity_features import (
    STEM_LENGTHS,
    TEXT_BYTES_AT_ONCE,
    Lexicon,
    TokenizedBatch,
)

# Maximum number of terms and postings (term-text pairs) collected per selection iteration. The rest
# are deferred to a later iteration, so these limits bound memory without affecting the lexicon.
TERMS_AT_ONCE = 20_000
POSTINGS_AT_ONCE = 2_000_000
WORDS_PER_TEXT = 3
SHORT_TEXT_WORDS = 300
# A term's gain is its toxic evidence minus CLEAN_PENALTY times its clean evidence. A single
# text is never enough to reach the minimum gain.
CLEAN_PENALTY = 1.5
MIN_WORD_GAIN = 3
MIN_STEM_GAIN = 4

_TERM_KEY = ["is_stem", "term"]
# Words and stems are selected separately for each held-out fold.
_COVER_KEY = ["left_out", "is_stem"]
_CANDIDATE_KEY = [*_COVER_KEY, "term"]
_NO_FOLD = -1


class _TermOccurrences(NamedTuple):
    is_stem: bool
    terms: pa.Array
    row: np.ndarray
    term: np.ndarray
    evidence: np.ndarray


def learn_lexicons(sample: DataFrame, n_folds: int) -> tuple[Lexicon, list[Lexicon]]:
    """Learn a full lexicon and one per held-out fold from `sample` (doc_id, text, label, fold).

    A lexicon scores its own training texts as more toxic than unseen ones, so a classifier must be
    trained on out-of-fold features to avoid target leakage.
    """
    folds = [_NO_FOLD, *range(n_folds)]
    with scratch_tables(sample.sparkSession) as store:
        candidates = store(_find_candidate_terms(sample, folds))
        eligible = candidates.where("toxic >= cost")
        postings = store(
            sample.where("label = 1")
            .withColumn("text_id", xxhash64("doc_id", "text"))
            .mapInArrow(
                _build_postings,
                "text_id LONG, fold INT, is_stem BOOLEAN, term STRING, n INT",
            )
            .join(eligible.select(_TERM_KEY), _TERM_KEY, "semi")
        )
        chosen = _select_covering_terms(eligible, postings, folds)
        suspect_terms = candidates.where("suspect").select(_CANDIDATE_KEY).collect()

    def get_terms(rows: list[tuple], *cover_key: int) -> tuple[str, ...]:
        return tuple(sorted(row[2] for row in rows if row[:2] == cover_key))

    full_lexicon, *fold_lexicons = (
        Lexicon(
            get_terms(chosen, fold, False),
            get_terms(chosen, fold, True),
            get_terms(suspect_terms, fold, False),
        )
        for fold in folds
    )
    return full_lexicon, fold_lexicons


def _find_candidate_terms(sample: DataFrame, folds: list[int]) -> DataFrame:
    """For each held-out fold, return the terms that reach the minimum gain or are `suspect`."""
    counts_schema = "term STRING, is_stem BOOLEAN, fold INT, toxic DOUBLE, clean DOUBLE"
    totals_sql = ", ".join(
        sql_struct(
            left_out=str(fold),
            toxic=f"sum(if(fold = {fold}, 0D, toxic))",
            clean=f"sum(if(fold = {fold}, 0D, clean))",
        )
        for fold in folds
    )
    term_totals = (
        sample.mapInArrow(_count_terms, counts_schema)
        .groupBy(_TERM_KEY)
        .agg(*aliased_columns(totals=f"array({totals_sql})"))
        .select(*_TERM_KEY, inline("totals"))
    )
    # Round so that results don't depend on the summation order of the clean evidence.
    return with_expr_columns(
        term_totals,
        lead="round(toxic - clean, 6)",
        cost=f"round({CLEAN_PENALTY}D * clean + if(is_stem, {MIN_STEM_GAIN}, {MIN_WORD_GAIN}), 6)",
        suspect="NOT is_stem AND toxic >= round(9 * clean, 6)",
    ).where(f"toxic >= {MIN_WORD_GAIN} AND (toxic >= cost OR suspect)")


def _extract_occurrences(batch: pa.RecordBatch) -> Iterator[_TermOccurrences]:
    """Yield the evidence per term and text, for whole words and then for each stem length."""
    tokens = TokenizedBatch(batch["text"])
    n_words = np.bincount(tokens.row, minlength=len(batch))
    discount = SHORT_TEXT_WORDS / np.maximum(n_words, SHORT_TEXT_WORDS)
    weight = np.where(batch["label"].to_numpy() == 1, 1.0, discount)
    words = tokens.plain.dictionary_encode()
    row_idx, word_idx, _ = _count_pairs(
        tokens.row, words.indices.to_numpy()[tokens.which]
    )
    yield _TermOccurrences(False, words.dictionary, row_idx, word_idx, weight[row_idx])

    lengths = pc.utf8_length(words.dictionary).to_numpy()[word_idx]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.dictionary, 0, length).dictionary_encode()
        has_stem = lengths >= length
        text_idx, stem_idx, counts = _count_pairs(
            row_idx[has_stem], stems.indices.to_numpy()[word_idx[has_stem]]
        )
        evidence = np.minimum(counts, WORDS_PER_TEXT) * weight[text_idx]
        yield _TermOccurrences(True, stems.dictionary, text_idx, stem_idx, evidence)


def _count_pairs(
    row: np.ndarray, term: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique(row.astype(np.int64) << 32 | term, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, TEXT_BYTES_AT_ONCE):
        for fold in batch["fold"].unique():
            fold_batch = batch.filter(pc.equal(batch["fold"], fold))
            for is_stem, terms, row_idx, term_idx, evidence in _extract_occurrences(
                fold_batch
            ):
                is_toxic = fold_batch["label"].to_numpy()[row_idx] == 1
                yield pa.record_batch(
                    {
                        "term": terms,
                        "is_stem": np.full(len(terms), is_stem),
                        "fold": pa.repeat(fold, len(terms)),
                        "toxic": np.bincount(
                            term_idx, evidence * is_toxic, len(terms)
                        ).astype(float),
                        "clean": np.bincount(
                            term_idx, evidence * ~is_toxic, len(terms)
                        ).astype(float),
                    }
                )


def _build_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a posting per term and toxic text. Evidence `n` is always an integer in toxic texts."""
    for batch in rebatch_by_text_size(batches, TEXT_BYTES_AT_ONCE):
        for is_stem, terms, row_idx, term_idx, evidence in _extract_occurrences(batch):
            yield pa.record_batch(
                {
                    "text_id": batch["text_id"].take(row_idx),
                    "fold": batch["fold"].take(row_idx),
                    "is_stem": np.full(len(row_idx), is_stem),
                    "term": terms.take(term_idx),
                    "n": evidence.astype(np.int32),
                }
            )


def _select_covering_terms(
    candidates: DataFrame, postings: DataFrame, folds: list[int]
) -> list[tuple]:
    """Run greedy set cover over `candidates` and return the chosen (left_out, is_stem, term) keys.

    Each iteration computes all gains in Spark and collects the postings of the top candidates.
    Gains never increase, so a choice made on the driver is exact as long as it outranks the best
    deferred candidate. The top candidate always does, and the loop runs until none are deferred.
    """
    spark, chosen = candidates.sparkSession, []
    postings = postings.withColumn("left_out", explode(lit(folds))).where(
        "fold != left_out"
    )
    while True:
        uncovered = _get_uncovered_postings(postings, chosen)
        top_candidates = (
            uncovered.groupBy(_CANDIDATE_KEY)
            .agg(*aliased_columns(adds="sum(least(n, missing))", texts="count(*)"))
            .join(candidates, _CANDIDATE_KEY)
            .select(
                *_CANDIDATE_KEY,
                "lead",
                "cost",
                "texts",
                *aliased_columns(gain="adds - cost"),
            )
            .where("gain >= 0")
            .orderBy(desc("gain"), desc("lead"), "term")
            .take(TERMS_AT_ONCE + 1)
        )
        if not top_candidates:
            return chosen
        posting_counts = np.array([row.texts for row in top_candidates[:TERMS_AT_ONCE]])
        n_fetched = next(chunk_by_size(posting_counts, POSTINGS_AT_ONCE)).stop
        deferred = (
            top_candidates[n_fetched] if n_fetched < len(top_candidates) else None
        )
        head = sorted(top_candidates[:n_fetched], key=lambda row: (-row.lead, row.term))
        indexed_head = _to_arrow_table(head).append_column(
            "number", pa.array(range(len(head)), pa.int32())
        )
        head_postings = (
            uncovered.join(
                broadcast(spark.createDataFrame(indexed_head)), _CANDIDATE_KEY
            )
            .select("number", "text_id", "n", "missing")
            .toArrow()
        )
        for cover_key in {row[:2] for row in head}:
            in_cover = np.array([row[:2] == cover_key for row in head])[
                head_postings["number"].to_numpy()
            ]
            chosen += _greedy_cover(head, head_postings.filter(in_cover), deferred)
        if deferred is None:
            return chosen


def _to_arrow_table(candidates: list[tuple]) -> pa.Table:
    return pa.table(dict(zip(_CANDIDATE_KEY, zip(*candidates))))


def _get_uncovered_postings(postings: DataFrame, chosen: list[tuple]) -> DataFrame:
    """Return the remaining terms' postings for texts not fully covered by the `chosen` terms."""
    if not chosen:
        return with_expr_columns(postings, missing=str(WORDS_PER_TEXT))
    chosen_terms = broadcast(
        postings.sparkSession.createDataFrame(_to_arrow_table(chosen))
    )
    text_key = [*_COVER_KEY, "text_id"]
    coverage = (
        postings.join(chosen_terms, _CANDIDATE_KEY)
        .groupBy(text_key)
        .agg(*aliased_columns(explained="sum(n)"))
    )
    remaining = postings.join(chosen_terms, _CANDIDATE_KEY, "anti").join(
        broadcast(coverage), text_key, "left"
    )
    return with_expr_columns(
        remaining, missing=f"{WORDS_PER_TEXT} - coalesce(explained, 0)"
    ).where("missing > 0")


def _greedy_cover(
    head: list[Row], postings: pa.Table, deferred: Row | None
) -> list[tuple]:
    """Greedily select terms by marginal gain over the toxic texts that are not yet covered.

    This skips harmless words that only appear in many near-duplicates of a toxic text. Selection
    stops once the `deferred` candidate could outrank every candidate in `head`.
    """
    term_idx = postings["number"].to_numpy()
    evidence = postings["n"].to_numpy()
    _, first_idx, text_idx = np.unique(
        postings["text_id"], return_index=True, return_inverse=True
    )
    missing = postings["missing"].to_numpy()[first_idx]
    costs = np.array([row.cost for row in head])
    chosen = []
    while len(term_idx):
        gains = (
            np.bincount(term_idx, np.minimum(evidence, missing[text_idx]), len(costs))
            - costs
        )
        gain, best = gains.max(), head[gains.argmax()]
        if gain < 0:
            break
        if deferred and (-gain, -best.lead, best.term) > (
            -deferred.gain,
            -deferred.lead,
            deferred.term,
        ):
            break
        chosen.append(best[:3])
        is_chosen = term_idx == gains.argmax()
        missing[text_idx[is_chosen]] -= evidence[is_chosen]
        is_active = (missing[text_idx] > 0) & ~is_chosen & (gains >= 0)[term_idx]
        text_idx = text_idx[is_active]
        term_idx = term_idx[is_active]
        evidence = evidence[is_active]
    return chosen
