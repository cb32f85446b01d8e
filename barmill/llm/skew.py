"""Skew-resistant joins and row numbering for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, desc, expr, least, lit, xxhash64

from barmill.operators.keyed import BROADCAST_ROWS, hint_shuffle_join
from barmill.operators.ranking import numbered

MAX_HOT_KEYS = 1_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
    rows_per_salt: int = 250,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of `left`.

    Rows with a hot key are salted by a hash of the comma-separated columns in `salt_by`, and the
    matching rows of `right` are replicated for each salt. Only the hashes of the MAX_HOT_KEYS most
    frequent keys are broadcast; any other key has less than 0.1% of the rows. `left` is read twice,
    so it should be materialized.
    """
    key_hash = xxhash64(*on)
    n_salts = least(
        ceil(col("count") / rows_per_salt), lit(get_shuffle_partitions(left))
    )
    hot_keys = _find_hot_keys(left, on, rows_per_salt).select(
        "_hot", n_salts.alias("_salts")
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = df.withColumn("_hot", key_hash).join(
            broadcast(hot_keys), "_hot", "left"
        )
        return with_salt_counts.withColumn("_salt", expr(salt_sql)).drop(
            "_hot", "_salts"
        )

    salted_left = add_salt(left, f"pmod(xxhash64({salt_by}), coalesce(_salts, 1))")
    replicated_right = add_salt(right, "explode(sequence(0L, coalesce(_salts, 1) - 1))")
    return salted_left.join(
        hint_shuffle_join(replicated_right), [*on, "_salt"], how
    ).drop("_salt")


def join_group_values(
    df: DataFrame, groups: DataFrame, on: list[str], n_groups: int, salt_by: str
) -> DataFrame:
    """Left join a table with one row per group: broadcast if `n_groups` is small, else salted."""
    if n_groups <= BROADCAST_ROWS:
        return df.join(broadcast(groups), on, "left")
    return salted_join(df, groups, on, salt_by, "left")


def with_row_number_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    hot_rows: int = 1_000,
) -> DataFrame:
    """Add a 1-based row number per key, for data where most keys are rare but some may be hot.

    Up to MAX_HOT_KEYS keys with more than `hot_rows` rows are sorted across multiple partitions.
    `df` is read more than once, so it should be materialized. Keys must not be null.
    """
    hot_hashes = [row[0] for row in _find_hot_keys(df, key_cols, hot_rows).collect()]
    is_hot = xxhash64(*key_cols).isin(hot_hashes)
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*key_cols).orderBy(*order_by))
        .cast("long")
    )
    non_hot_df = df.where(~is_hot).withColumn(output_col, row_number)
    if not hot_hashes:
        return non_hot_df
    return non_hot_df.unionByName(
        numbered(df.where(is_hot), key_cols, order_by, output_col, sql_type="BIGINT")
    )


def _find_hot_keys(df: DataFrame, key_cols: Sequence[str], threshold: int) -> DataFrame:
    """Return the hash (`_hot`) and `count` of the most frequent keys with over `threshold` rows."""
    return (
        df.groupBy(xxhash64(*key_cols).alias("_hot"))
        .count()
        .where(col("count") > threshold)
        .orderBy(desc("count"), "_hot")
        .limit(MAX_HOT_KEYS)
    )
