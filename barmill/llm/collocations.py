"""Mine collocations, scoring each phrase by the Dice coefficient of its weakest split.

All counts come from the merged stripes: a phrase's frequency is an extension count in its prefix's
stripe, a part's frequency is the total of its own stripe, and the largest extension count shows
whether a phrase is merely the prefix of a longer one.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from barmill.functions.formulas import with_expr_columns, aliased_columns
from barmill.llm.scratch import scratch_tables
from barmill.llm.skew import salted_join
from barmill.llm.stripes import explode_stripes, build_stripes
from barmill.operators.ranking import top_n_per_group
from barmill.runtime import materialize

# The Dice coefficient in millionths, rounded down. Uses DECIMAL as the product may exceed 64 bits.
SCORE_SQL = "2000000 * CAST(a AS DECIMAL(19)) DIV (CAST(l AS DECIMAL(19)) + r)"


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    subsumed_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """Return each language's `top` phrases: lang, rank (from 1), phrase, a, l, r, n, score and cut.

    Texts are lower-cased (ASCII only) and split into segments at sentence-ending punctuation,
    commas and line breaks. A candidate has 2 to `max_words` words and occurs `a` times within
    segments, overlaps included, where `a` is at least `min_count`. Its weakest split (the first on
    a tie) falls after `cut` words and leaves parts that occur `l` and `r` times among the
    language's `n` words. A candidate is dropped if a longer one containing it accounts for at least
    `subsumed_percent` of its occurrences. Phrases are ranked by score descending, then frequency
    descending, then UTF-8 byte order. All counts are exact.

    Null text is treated as empty and a null `lang` as `und`. Duplicate rows are all counted; ids
    and other columns are ignored. Texts are never truncated, and empty input produces empty output.
    """
    normalized_docs = docs.select(
        make_valid_utf8(coalesce(col("lang").cast("string"), lit("und"))).alias("lang"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    )
    with scratch_tables(docs.sparkSession) as write_scratch:
        stripes = build_stripes(
            normalized_docs, max_words - 1, min_count, write_scratch
        )
        prefixes = write_scratch(
            stripes.groupBy("lang", "prefix")
            .agg(
                *aliased_columns(
                    total="sum(total)",
                    greatest="max(array_max(map_values(extensions)))",
                )
            )
            .where(f"total >= {min_count}")
        )
        candidates = explode_stripes(stripes.where("prefix != ''"))
        candidates = write_scratch(
            _drop_subsumed(candidates, prefixes, subsumed_percent)
        )
        scored = write_scratch(_score_candidates(candidates, prefixes))
        top_phrases = top_n_per_group(
            scored, ["lang"], ["score DESC", "a DESC", "phrase"], top, "rank"
        )
        output_columns = ("phrase", "a", "l", "r", "n", "score", "cut")
        return materialize(
            top_phrases.select("lang", col("rank").cast("long"), *output_columns)
        )


def _drop_subsumed(
    candidates: DataFrame, prefixes: DataFrame, subsumed_percent: int
) -> DataFrame:
    """Drop candidates with at least `subsumed_percent` of their occurrences in one longer phrase.

    Checking one-word extensions is enough, because no longer extension can be more frequent.
    """
    right_extensions = prefixes.where("greatest IS NOT NULL").select(
        "lang", *aliased_columns(phrase="prefix", longer="greatest")
    )
    left_extensions = candidates.select(
        "lang",
        *aliased_columns(phrase="substr(phrase, instr(phrase, ' ') + 1)", longer="a"),
    )
    return (
        candidates.unionByName(
            right_extensions.union(left_extensions), allowMissingColumns=True
        )
        .groupBy("lang", "phrase")
        .agg(*aliased_columns(a="max(a)", longer="coalesce(max(longer), 0)"))
        .where(
            f"100 * CAST(longer AS DECIMAL(19)) < {subsumed_percent} * CAST(a AS DECIMAL(19))"
        )
        .drop("longer")
    )


def _score_candidates(candidates: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add the score, position and counts of each candidate's weakest split.

    Parts are looked up by `reach`: a positive value selects that many leading words, a negative one
    that many trailing words, and 0 the empty prefix, whose stripe counts all words.
    """
    last_cut_sql = "size(split(phrase, ' ')) - 1"
    parts = with_expr_columns(
        candidates, reach=f"explode(sequence(-({last_cut_sql}), {last_cut_sql}))"
    )
    parts = with_expr_columns(parts, prefix="substring_index(phrase, ' ', reach)")
    totals = (
        salted_join(parts, prefixes.drop("greatest"), ["lang", "prefix"], "phrase")
        .groupBy("lang", "phrase", "a")
        .agg(*aliased_columns(totals="map_from_entries(collect_list((reach, total)))"))
    )
    splits = with_expr_columns(
        totals, n="totals[0]", cut=f"explode(sequence(1, {last_cut_sql}))"
    )
    return (
        with_expr_columns(
            splits, l="totals[cut]", r=f"totals[cut - 1 - ({last_cut_sql})]"
        )
        .groupBy("lang", "phrase", "a", "n")
        .agg(
            *aliased_columns(
                weakest=f"min(({SCORE_SQL} AS score, bigint(cut) AS cut, l, r))"
            )
        )
        .select("lang", "phrase", "a", "n", "weakest.*")
    )
