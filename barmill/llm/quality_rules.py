"""Quality filtering with two fixed rules and outlier detection within peer groups.

Typical values vary by language and source, so outlier detection uses no fixed per-statistic
thresholds. Each text's statistics are transformed into a feature vector, and a minimum covariance
determinant (MCD) estimate, which is robust to low-quality texts, is fitted per language and source.
A text is rejected if its Mahalanobis distance under that estimate is too large.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    make_valid_utf8,
    posexplode,
    sqrt,
    struct,
    to_json,
)

from barmill.functions.formulas import with_expr_columns, literal, aliased_columns
from barmill.llm import robust_scatter
from barmill.llm.corpus import ROW_KEY, select_valid_utf8_texts, row_hash, take
from barmill.llm.skew import salted_join, join_group_values
from barmill.llm.text_statistics import COUNT_COLUMNS, compute_text_counts
from barmill.runtime import materialize, materialize_with_metrics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Maps each statistic to its variance-stabilizing transform and its minimum assumed scale. Without
# that floor, a single digit would be an outlier in a source that rarely contains digits.
STATISTICS = {
    "word_length": ("ln(word_chars / n_words)", 0.05),
    "short_words": ("asin(sqrt(n_short_words / n_words))", 0.05),
    "shouted_words": ("sqrt(n_shouted_words / n_words)", 0.05),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.03),
    "digits": ("sqrt(n_digits / word_chars)", 0.08),
    "punctuation": ("sqrt(n_punctuation / word_chars)", 0.03),
    "lines": ("sqrt(n_lines / n_words)", 0.05),
    "duplicate_lines": ("sqrt(n_dup_lines / n_lines)", 0.12),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.12),
}


def evaluate_quality(
    docs: DataFrame,
    support_fraction: float = 0.6,
    significance: float = 1e-4,
    min_peers: int = 30,
) -> DataFrame:
    """Evaluate each document against the base rules and the outlier test.

    Returns one row per document: doc_id, COUNT_COLUMNS, base_failed, kept, distance, peers and
    row_hash.

    A text fails the base rules if it has fewer than MIN_WORDS words or repeats more than
    MAX_REPEAT_PERCENT of them; its distance is then null. All other texts are used to fit the
    estimates, each based on `support_fraction` of its group. A text is kept unless the p-value of
    its distance under a normal distribution is below `significance`. Its `peers` are the texts with
    the same `lang` and `source`. A group smaller than `min_peers` falls back to the language, and
    then to the whole corpus.

    Texts with identical statistics count once in an estimate, so duplicates cannot bias it. A null
    text has no words, and a null language or source forms its own group. Duplicate rows are
    preserved, and different texts with the same id are evaluated independently. Rows with a null id
    are dropped and other columns are ignored. Texts are never truncated. Empty input produces empty
    output.
    """
    group_cols = [
        make_valid_utf8(col(name).cast("string")) for name in ("lang", "source")
    ]
    peer_groups = array(
        to_json(array(*group_cols)), to_json(array(group_cols[0])), lit("[]")
    )
    text_counts = compute_text_counts(
        select_valid_utf8_texts(docs, peer_groups.alias("circles"), _row_hash())
    )
    fails_base_rules = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    feature_exprs = ", ".join(
        f"{formula} / {literal(min_scale)}"
        for formula, min_scale in STATISTICS.values()
    )
    features = with_expr_columns(
        materialize(text_counts),
        base_failed=fails_base_rules,
        point=f"IF({fails_base_rules}, NULL, array({feature_exprs}))",
    )

    points = features.where("NOT base_failed").select(
        explode("circles").alias("group"), "point"
    )
    estimates = materialize(
        robust_scatter.fit_robust_estimates(points, len(STATISTICS), support_fraction)
    )
    peer_estimates, metrics = materialize_with_metrics(
        _select_peer_estimates(features, estimates, min_peers), n="count(*)"
    )
    # Scale the row count, since one estimate is as large as several ordinary rows.
    joined = join_group_values(
        features, peer_estimates, ["circles"], metrics["n"] * len(STATISTICS), "doc_id"
    )
    squared_distance = robust_scatter.squared_mahalanobis_distance(
        *map(col, ("point", "centre", "whitening"))
    )
    max_distance = (
        robust_scatter.chi_square_quantile(1 - significance, len(STATISTICS)) ** 0.5
    )
    return joined.withColumn("distance", sqrt(squared_distance)).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        *aliased_columns(
            kept=f"NOT base_failed AND distance <= {literal(max_distance)}"
        ),
        *("distance", "peers", "row_hash"),
    )


def drop_rejected(docs: DataFrame, quality_results: DataFrame) -> DataFrame:
    """Return the rows of `docs` that `evaluate_quality` kept, deduplicated and with all columns."""
    accepted_keys = quality_results.where("kept").select(ROW_KEY).distinct()
    return take(docs, with_expr_columns(accepted_keys, copies="1"), _row_hash())


def _row_hash() -> Column:
    return row_hash(to_json(struct("lang", "source")))


def _select_peer_estimates(
    features: DataFrame, estimates: DataFrame, min_peers: int
) -> DataFrame:
    """Select the estimate of the most specific peer group with at least `min_peers` texts.

    The `circles` column lists a text's groups from narrowest to broadest; the last is the fallback.
    """
    candidates = features.select("circles").distinct()
    candidates = candidates.select(
        "circles", posexplode("circles").alias("width", "group")
    )
    narrowest_estimate = "min_by((group AS peers, centre, whitening), width)"
    return (
        salted_join(materialize(candidates), estimates, ["group"], "circles")
        .where(f"n_points >= {min_peers} OR width = size(circles) - 1")
        .groupBy("circles")
        .agg(*aliased_columns(chosen=narrowest_estimate))
        .select("circles", "chosen.*")
    )
