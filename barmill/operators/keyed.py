"""Utilities for keyed tables: deduplication, upserts, joins and forward filling."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from barmill.functions.formulas import with_expr_columns, aliased_columns
from barmill.runtime import materialize_with_metrics

BROADCAST_ROWS = 100_000


def keep_last(rows: DataFrame, key: Sequence[str], sequence_col: str) -> DataFrame:
    """Deduplicate by key, keeping the highest `sequence_col`. Tied rows must be identical.

    Partial aggregation reduces keys with many versions before the shuffle.
    """
    return _deduplicate_by_sequence("max", rows, key, sequence_col)


def keep_first(rows: DataFrame, key: Sequence[str], sequence_col: str) -> DataFrame:
    """Deduplicate by key, keeping the lowest `sequence_col`. See `keep_last`."""
    return _deduplicate_by_sequence("min", rows, key, sequence_col)


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to prevent the DataFrame from being broadcast.

    Spark estimates size from the files. That underestimates bars, which compress to a few bytes
    each, and ignores rows generated by `explode`.
    """
    return rows.hint("merge")


def broadcast_if_small(rows: DataFrame, n_rows: int | None) -> DataFrame:
    """Hint a broadcast join if `n_rows` is known and within `BROADCAST_ROWS`, else sort-merge."""
    is_small = n_rows is not None and n_rows <= BROADCAST_ROWS
    return rows.hint("broadcast") if is_small else hint_shuffle_join(rows)


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize and count rows in one pass for reuse in joins, then apply `broadcast_if_small`."""
    materialized, metrics = materialize_with_metrics(rows, n="count(*)")
    return broadcast_if_small(materialized, metrics["n"])


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    key: list[str],
    n_incoming: int | None = None,
) -> DataFrame:
    """Insert incoming rows, fully replacing rows with the same key. Missing columns become null.

    If `n_incoming` is known and small enough to broadcast, the existing rows are not shuffled.
    """
    unmatched = existing.join(
        broadcast_if_small(incoming.select(*key), n_incoming), key, "left_anti"
    )
    return unmatched.unionByName(incoming, allowMissingColumns=True)


def get_changed_rows(
    existing: DataFrame,
    incoming: DataFrame,
    key: list[str],
    n_incoming: int | None = None,
) -> DataFrame:
    """Return the incoming rows that `upsert` would insert or change, with previous values in `old`.

    If `n_incoming` is known and small enough to broadcast, only matching existing rows are shuffled.
    """
    aligned = existing.limit(0).unionByName(incoming, allowMissingColumns=True)
    if n_incoming is not None and n_incoming <= BROADCAST_ROWS:
        existing = existing.join(
            broadcast_if_small(incoming.select(*key), n_incoming), key, "left_semi"
        )
    row_struct = f"struct({', '.join(aligned.columns)})"
    old_rows = existing.selectExpr(*key, f"{row_struct} AS old")
    return aligned.join(broadcast_if_small(old_rows, n_incoming), key, "left").where(
        f"NOT old <=> {row_struct}"
    )


def upsert_within(
    existing: DataFrame, incoming: DataFrame, key: list[str], predicate: str
) -> DataFrame:
    """Upsert, joining only existing rows that match `predicate`. All incoming keys must match it."""
    in_scope = f"({predicate}) IS TRUE"
    merged = upsert(existing.where(in_scope), incoming, key)
    return existing.where(f"NOT {in_scope}").unionByName(merged)


def get_new_rows(existing: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Return the incoming rows whose key is not in `existing`."""
    return incoming.join(hint_shuffle_join(existing), key, "left_anti")


def insert_missing(
    existing: DataFrame, incoming: DataFrame, key: list[str]
) -> DataFrame:
    """Insert incoming rows with new keys, leaving existing rows unchanged."""
    return existing.unionByName(get_new_rows(existing, incoming, key))


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, key: list[str], how: str = "left"
) -> DataFrame:
    """Join skewed rows to a lookup table that was just aggregated or windowed by the join key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. The rebalance hint adds that shuffle to `lookup`, which has one row per key.
    """
    return rows.join(lookup.hint("rebalance"), key, how)


def with_aggregates(
    rows: DataFrame, key: str, *detail_tables: DataFrame, **totals: str
) -> DataFrame:
    """Add aggregates over any matching `detail_tables` rows to `rows`, which must be unique by key.

    The tables are unioned and partially aggregated, so they need one shuffle and no join. Apart
    from the key, column names must be unique across the tables.
    """
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    passthrough_aggs = {name: f"max({name})" for name in rows.columns if name != key}
    return (
        reduce(union, detail_tables, with_expr_columns(rows, _own="true"))
        .groupBy(key)
        .agg(*aliased_columns(**passthrough_aggs | totals, _own="max(_own)"))
        .where("_own")
        .drop("_own")
    )


def forward_fill(
    rows: DataFrame, key: Sequence[str], ordinal_col: str, last_ordinal: int
) -> DataFrame:
    """Forward-fill each row until the next row with the same key, or through `last_ordinal`.

    `ordinal_col` holds date ordinals, with at most one row per key and ordinal. This turns an as-of
    join into an equi-join, which also reduces skew by spreading a hot key across ordinals.
    """
    next_ordinal = f"lead({ordinal_col}) OVER (PARTITION BY {', '.join(key)} ORDER BY {ordinal_col})"
    intervals = with_expr_columns(
        rows, until=f"coalesce({next_ordinal} - 1, {last_ordinal})"
    )
    return with_expr_columns(
        intervals, **{ordinal_col: f"explode(sequence({ordinal_col}, until))"}
    ).drop("until")


def _deduplicate_by_sequence(
    agg_func: str, rows: DataFrame, key: Sequence[str], sequence_col: str
) -> DataFrame:
    # One aggregate per column keeps the buffer fixed-size, so Spark uses hash, not sort, aggregation.
    agg_exprs = {
        name: f"{agg_func}_by({name}, {sequence_col})"
        for name in rows.columns
        if name not in key
    }
    return rows.groupBy(*key).agg(
        *aliased_columns(**{**agg_exprs, sequence_col: f"{agg_func}({sequence_col})"})
    )
