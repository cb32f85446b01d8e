"""Mix sources to target weights, fitting each source's word budget as a subset-sum problem."""

import random
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, regexp_count

from barmill.functions.formulas import (
    sql_array,
    with_expr_columns,
    literal,
    aliased_columns,
)
from barmill.llm.corpus import ROW_KEY, WORD_REGEX, row_hash, take, texts
from barmill.llm.skew import salted_join
from barmill.operators.keyed import hint_shuffle_join
from barmill.operators.ranking import numbered
from barmill.runtime import materialize, materialize_with_metrics

# Non-null join key that preserves the sort order of the sources, with nulls last.
SOURCE_KEY = "coalesce(concat('0', source), '1')"
# Word counts reserved for the knapsack solver, tried in order until one gives an exact fit.
RESERVE_SIZES = (1 << 11, 1 << 14, 1 << 17, 1 << 20)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return (source, weight), cycling `pattern` over sources in code point order, nulls last."""
    sources = with_expr_columns(
        texts(docs, "source").select("source").distinct(), key=SOURCE_KEY, corpus="0"
    )
    ranked_sources = numbered(materialize(sources), ["corpus"], ["key"], "place")
    weight_expr = f"{sql_array(map(float, pattern))}[(place - 1) % {len(pattern)}]"
    return ranked_sources.select("source", *aliased_columns(weight=weight_expr))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns one row per document: doc_id, source, size (in words), source_size, target (the source's
    word target), copies and row_hash.

    A total of `budget` times the corpus word count is split across sources by `weights` (source,
    weight). Each target is capped at `max_copies` times the source's size, and the excess is
    redistributed to the other sources by weight. A source is repeated in full as many times as it
    fits into its target. For the remainder, `fit_budget` decides how many documents of each length
    get an extra copy, and a hash of `seed` and the id selects them.

    A null source is treated as a regular source, and sources without a positive weight get no
    copies. Null and blank texts have size 0 and are included only in full copies of their source.
    Duplicate rows count as separate documents, and `row_hash` distinguishes different rows with the
    same id. Rows with a null id are dropped and other columns are ignored. Texts are never
    truncated. Empty input produces empty output.
    """
    doc_sizes = texts(docs, "source", row_hash(expr(SOURCE_KEY))).select(
        *ROW_KEY,
        "source",
        expr(SOURCE_KEY).alias("key"),
        regexp_count("text", lit(WORD_REGEX)).cast("long").alias("size"),
    )
    doc_sizes = materialize(doc_sizes)
    length_counts = materialize(doc_sizes.groupBy("key", "size").count())
    targets = _compute_source_targets(length_counts, weights, budget, max_copies)

    def compute_source_quotas(table: pa.Table) -> pa.Table:
        source = table.slice(0, 1).to_pylist()[0]
        full_copies, remainder = divmod(
            round(source["target"]), max(source["source_size"], 1)
        )
        rng = random.Random(f"{seed}/{source['key']}")
        quota = fit_budget(
            table["size"].to_numpy(), table["count"].to_numpy(), remainder, rng
        )
        table = table.select(["key", "size", "source_size", "target"])
        return table.append_column("whole", [[full_copies] * len(table)]).append_column(
            "quota", [quota]
        )

    # A source with n words has fewer than sqrt(2n) + 1 distinct lengths, so its group stays small.
    quotas = (
        length_counts.join(hint_shuffle_join(targets), "key")
        .groupBy("key")
        .applyInArrow(
            compute_source_quotas,
            "key STRING, size LONG, source_size LONG, target DOUBLE, whole LONG, quota LONG",
        )
    )
    hashed = with_expr_columns(doc_sizes, draw=f"xxhash64({seed}L, doc_id)")
    ranked = numbered(
        hashed, ["key", "size"], ["draw", *ROW_KEY], "place", sql_type="BIGINT"
    )
    return salted_join(materialize(ranked), quotas, ["key", "size"], "place").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        *aliased_columns(copies="whole + if(place <= quota, 1, 0)"),
        "row_hash",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` by its number of copies in `plan`, keeping all columns."""
    copy_counts = plan.groupBy(*ROW_KEY).agg(*aliased_columns(copies="sum(copies)"))
    return take(docs, copy_counts, row_hash(expr(SOURCE_KEY)))


def _compute_source_targets(
    length_counts: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's word target by water-filling.

    Raises the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    weights = weights.groupBy(*aliased_columns(key=SOURCE_KEY)).agg(
        *aliased_columns(weight="double(max(weight))")
    )
    sources = length_counts.groupBy("key").agg(
        *aliased_columns(source_size="sum(size * count)")
    )
    sources = with_expr_columns(
        sources.join(hint_shuffle_join(weights), "key", "left"),
        weight="greatest(weight, 0D)",
        cap=f"source_size * {max_copies}",
    )
    sources, metrics = materialize_with_metrics(
        sources, words="coalesce(sum(source_size), 0)"
    )
    level = 0.0
    while True:
        is_capped = f"cap <= weight * {literal(level)}"
        capped_words, uncapped_weight = sources.selectExpr(
            f"sum(if({is_capped}, cap, 0))", f"sum(if({is_capped}, 0, weight))"
        ).first()
        next_level = (
            (budget * metrics["words"] - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_level <= level:
            break
        level = next_level
    target_expr = f"least(double(cap), weight * {literal(level)})"
    return sources.select("key", "source_size", *aliased_columns(target=target_expr))


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: random.Random
) -> np.ndarray:
    """Return how many documents of each length to select, up to `counts`, to total `budget` words.

    Most of the budget is allocated proportionally, which preserves the length distribution. A
    bounded knapsack fills the remainder exactly if possible, and otherwise as closely as it can.
    """
    candidates = []
    for reserve in RESERVE_SIZES:
        selected = _allocate_proportionally(lengths, counts, max(budget - reserve, 0))
        selected += _solve_knapsack(
            lengths, counts - selected, budget - int(lengths @ selected), rng
        )
        candidates.append((abs(budget - int(lengths @ selected)), reserve, selected))
        if candidates[-1][0] == 0 or reserve >= budget:
            break
    return min(candidates)[2]


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction of every length, carrying remainders to the next shorter length."""
    fraction = budget / max(int(lengths @ counts), 1)
    selected, carry = np.zeros_like(counts), 0.0
    for i in np.argsort(-lengths)[: np.count_nonzero(lengths)]:
        carry += fraction * lengths[i] * counts[i]
        selected[i] = min(carry // lengths[i], counts[i])
        carry -= selected[i] * lengths[i]
    return selected


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: random.Random
) -> np.ndarray:
    """Return the count per length whose total is closest to `budget`.

    Uses binary splitting: each count is divided into bundles of 1, 2, 4 and so on.
    """
    max_sum = 2 * budget
    order = [i for i in np.argsort(lengths) if 0 < lengths[i] <= max_sum]
    rng.shuffle(order)
    bundles = []
    for i in order:
        remaining = min(counts[i], max_sum // lengths[i])
        n = 1
        while remaining:
            bundles.append((i, min(n, remaining)))
            remaining = remaining - min(n, remaining)
            n = 2 * n

    reachable = np.zeros(max_sum + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(max_sum + 1, np.int32)
    for bundle_idx, (i, n) in enumerate(bundles):
        if reachable[budget]:
            break
        step = lengths[i] * n
        new_sums = np.flatnonzero(reachable[:-step] & ~reachable[step:]) + step
        reachable[new_sums], last_bundle[new_sums] = True, bundle_idx

    sums = np.flatnonzero(reachable)
    total = sums[np.argmin(np.abs(sums - budget))]
    selected = np.zeros_like(counts)
    while total:
        i, n = bundles[last_bundle[total]]
        selected[i] += n
        total -= lengths[i] * n
    return selected
