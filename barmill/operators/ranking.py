"""Skew-safe ranking within groups of any size, such as orders per account or symbols per day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc

from barmill.functions.formulas import with_expr_columns, aliased_columns
from barmill.operators.keyed import skew_safe_join, broadcast_if_small
from barmill.runtime import materialize, materialize_with_metrics

MAX_SORT_ROWS = 100_000


def top_n_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], n: int, rank: str
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in the column `rank`.

    `order` lists column names, each optionally followed by " DESC". For small `n`, Spark applies
    the limit within each task before the shuffle. Above its window group limit threshold, the
    groups are counted first, and those with more than `n` rows are ranked with `numbered`.
    """
    if n <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return _with_row_number(rows, group, order, rank).where(f"{rank} <= {n}")
    large_group_keys = rows.groupBy(*group).count().where(f"count > {n}").select(*group)
    materialized_keys, metrics = materialize_with_metrics(
        large_group_keys, n="count(*)"
    )
    if not metrics["n"]:
        return _with_row_number(rows, group, order, rank)
    large_groups, small_groups = (
        rows.join(broadcast_if_small(materialized_keys, metrics["n"]), group, how)
        for how in ("semi", "anti")
    )
    large_top_n = numbered(large_groups, group, order, rank).where(f"{rank} <= {n}")
    return _with_row_number(small_groups, group, order, rank).unionByName(large_top_n)


def numbered(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    rank: str,
    n_rows: int | None = None,
    sql_type: str = "INT",
) -> DataFrame:
    """Add a `row_number()` column without shuffling a whole group into one task.

    Rows are range-partitioned evenly. Each row number is the row's position within its group and
    partition plus the group's row count in earlier partitions, so only those counts are combined.
    A plain window is used when `n_rows` is at most MAX_SORT_ROWS. Group columns must not be null.
    """
    if n_rows is not None and n_rows <= MAX_SORT_ROWS:
        return with_expr_columns(
            _with_row_number(rows, group, order, rank), **{rank: f"{sql_type}({rank})"}
        )
    sort_keys = [_parse_sort_key(term) for term in (*group, *order)]
    sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed = _with_partition_id(
        with_expr_columns(sorted_rows, _place="monotonically_increasing_id()")
    )
    offsets = _compute_partition_offsets(
        indexed, group, "count(*)", _first="min(_place)"
    )
    row_number = f"{sql_type}(_place - _first + _shift + 1)"
    ranked = with_expr_columns(
        indexed.join(offsets, [*group, "_slice"]), **{rank: row_number}
    )
    return ranked.drop("_slice", "_place", "_shift", "_first")


def with_average_ranks(
    rows: DataFrame, group: Sequence[str], **value_cols: str
) -> DataFrame:
    """Add an ascending rank for each `rank_col=value_col` keyword; ties get their average rank.

    Only distinct values are sorted, so a very frequent value does not cause skew. `rows` is
    scanned once per rank plus once more, so it should be materialized.
    """
    ranked = rows
    for rank_col, value_col in value_cols.items():
        key = [*group, value_col]
        value_counts = _with_partition_id(
            rows.groupBy(*key)
            .agg(*aliased_columns(_n="count(*)"))
            .repartitionByRange(*key)
        )
        with_offsets = value_counts.join(
            _compute_partition_offsets(value_counts, group, "sum(_n)"),
            [*group, "_slice"],
        )
        running_count = f"sum(_n) OVER (PARTITION BY {', '.join(group)}, _slice ORDER BY {value_col})"
        average_ranks = with_offsets.select(
            *key,
            *aliased_columns(**{rank_col: f"_shift + {running_count} - (_n - 1) / 2"}),
        )
        ranked = skew_safe_join(ranked, average_ranks, key, "inner")
    return ranked


def _with_row_number(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], rank: str
) -> DataFrame:
    window = f"PARTITION BY {', '.join(group)} ORDER BY {', '.join(order)}"
    return with_expr_columns(rows, **{rank: f"row_number() OVER ({window})"})


def _parse_sort_key(term: str) -> Column:
    name, _, direction = term.partition(" ")
    return desc(name) if direction == "DESC" else asc(name)


def _with_partition_id(df: DataFrame) -> DataFrame:
    # Range partition boundaries are sampled, so all consumers must read the same materialized result.
    return materialize(with_expr_columns(df, _slice="spark_partition_id()"))


def _compute_partition_offsets(
    df: DataFrame, group: Sequence[str], size: str, **extra_aggs: str
) -> DataFrame:
    """Compute `_shift` per group and partition: the group's total `size` in earlier partitions."""
    running_total = f"sum(_size) OVER (PARTITION BY {', '.join(group)} ORDER BY _slice)"
    sizes = df.groupBy(*group, "_slice").agg(*aliased_columns(_size=size, **extra_aggs))
    return with_expr_columns(sizes, _shift=f"{running_total} - _size").drop("_size")
