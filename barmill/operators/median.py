"""Exact medians for a small number of very large groups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from barmill.functions.formulas import with_expr_columns, aliased_columns
from barmill.runtime import materialize_with_metrics

N_BUCKETS = 256
MAX_SORT_ROWS = 50_000

# Monotonic bucketing that needs no bounds: linear near 0, logarithmic for large magnitudes.
_INITIAL_BUCKET = f"floor(signum(value) * log1p(abs(value)) * {N_BUCKETS})"
_IN_BRACKET = "value >= low AND value <= high"


def exact_median(
    df: DataFrame,
    group_cols: list[str],
    value_expr: str,
    output_col: str,
    max_sort_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Return one row per group with the median of its finite, non-null values in `output_col`.

    Spark's built-in `median` holds all distinct values of a group in one buffer. Instead, each
    pass here builds a small histogram and keeps only the buckets that contain the middle ranks,
    until they are small enough to sort. `df` is scanned at least twice, so it should be cheap to
    read. Up to two rows per group are broadcast, so the grouping keys must have bounded
    cardinality, such as years.
    """
    values = df.select(*group_cols, *aliased_columns(value=value_expr))
    candidates = with_expr_columns(
        values, low="double('-inf')", below="0L", total="CAST(NULL AS BIGINT)"
    )
    bucket_expr = _INITIAL_BUCKET
    while True:
        brackets, metrics = materialize_with_metrics(
            _find_median_buckets(candidates, group_cols, bucket_expr),
            crowded=f"count_if(n > {max_sort_rows} AND low < high)",
        )
        candidates = values.join(broadcast(brackets), group_cols).where(_IN_BRACKET)
        if not metrics["crowded"]:
            break
        bucket_expr = f"width_bucket(value, low, high, {N_BUCKETS})"
    median_buckets = _find_median_buckets(candidates, group_cols, "value")
    return median_buckets.groupBy(*group_cols).agg(
        *aliased_columns(**{output_col: "(min(low) + max(high)) / 2"})
    )


def _find_median_buckets(
    candidates: DataFrame, group_cols: list[str], bucket_expr: str
) -> DataFrame:
    """Return the one or two buckets per group that contain its middle values.

    Each row has the bucket's minimum and maximum, its row count `n`, the number of the group's
    values `below` it, and the group's `total` count.
    """
    partition_keys = ", ".join(group_cols)
    histogram = (
        with_expr_columns(candidates, bracket="low", bucket=bucket_expr)
        .groupBy(*group_cols, "bracket", "below", "total", "bucket")
        .agg(*aliased_columns(n="count(*)", low="min(value)", high="max(value)"))
    )
    with_totals = with_expr_columns(
        histogram, total=f"coalesce(total, sum(n) OVER (PARTITION BY {partition_keys}))"
    )
    with_offsets = with_expr_columns(
        with_totals,
        below=f"below + sum(n) OVER (PARTITION BY {partition_keys}, bracket ORDER BY low) - n",
    )
    contains_median = "below < total DIV 2 + 1 AND below + n >= (total + 1) DIV 2"
    return with_offsets.where(contains_median).drop("bracket", "bucket")
