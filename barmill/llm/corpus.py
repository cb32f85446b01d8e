"""Corpus table readers and the input/output helpers shared by all operators."""

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    xxhash64,
)

from barmill.operators.keyed import hint_shuffle_join
from barmill.operators.ranking import top_n_per_group
from barmill.sources.tables import table_path

WORD_REGEX = r"[^\x20\x09-\x0D]+"
WHITESPACE_REGEX = r"[\x20\x09-\x0D]+"
ROW_KEY = ["doc_id", "row_hash"]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the `documents`, `labels` or `embeddings` table with all its columns."""
    return spark.read.parquet(table_path(folder, table))


def texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, `text` (empty if null) and `extra_cols`, dropping rows with a null id."""
    return docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"), *extra_cols
    )


def select_valid_utf8_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Like `texts`, but substitute the Unicode replacement character for invalid UTF-8 bytes."""
    return texts(docs, *extra_cols).withColumn("text", make_valid_utf8("text"))


def wrap_rows_in_struct(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id` and `extra_cols`, nesting all input columns in `row` to avoid name clashes."""
    return texts(docs, struct("*").alias("row"), *extra_cols).drop("text")


def row_text() -> Column:
    """Return the text of a row from `wrap_rows_in_struct`, or an empty string if it is null."""
    return coalesce("row.text", lit(""))


def row_hash(*extra_cols: Column) -> Column:
    """Hash the text and `extra_cols` to distinguish rows that share an id."""
    return xxhash64(coalesce("text", lit("")), *extra_cols).alias("row_hash")


def first_row_per_group(
    df: DataFrame, group_cols: list[str], *order_by: str
) -> DataFrame:
    """Return the first row per group, breaking ties in `order_by` on the non-text columns.

    `df` must come from `wrap_rows_in_struct`. Each task emits one row per group, so large groups
    are reduced before the shuffle.
    """
    with_tiebreaker = df.withColumn(
        "others", col("row").dropFields("text").cast("string")
    )
    return top_n_per_group(
        with_tiebreaker, group_cols, [*order_by, "others"], 1, "place"
    ).drop("others", "place")


def take(docs: DataFrame, selection: DataFrame, hash_col: Column) -> DataFrame:
    """Return the full rows of `docs` in `selection` (doc_id, row_hash, copies), `copies` times each."""
    return (
        first_row_per_group(wrap_rows_in_struct(docs, hash_col), ROW_KEY)
        .join(hint_shuffle_join(selection.where("copies > 0")), ROW_KEY)
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )


def seeded_sample(
    df: DataFrame, key_cols: list[str], size: int, n_rows: int, seed: int
) -> DataFrame:
    """Sample `size` of the `n_rows` rows by taking the smallest hashes of the unique `key_cols`.

    A hash threshold first filters the input to slightly more than `size` rows, so that not every
    task sends `size` rows to a single partition.
    """
    key_hash = xxhash64(lit(seed), *key_cols)
    padded_size = size + 10 * isqrt(size) + 50
    if padded_size < n_rows:
        df = df.where(key_hash < (padded_size << 64) // n_rows - (1 << 63))
    return df.orderBy(key_hash, *key_cols).limit(size)
