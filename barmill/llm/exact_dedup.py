"""Exact deduplication: group by a 128-bit hash, then confirm matches byte for byte."""

from collections.abc import Callable
from functools import partial
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lit,
    regexp_replace,
    sha2,
    spark_partition_id,
    substring,
    unhex,
    xxhash64,
)

from barmill.functions.formulas import aliased_columns
from barmill.llm.corpus import (
    WHITESPACE_REGEX,
    first_row_per_group,
    row_text,
    texts,
    wrap_rows_in_struct,
)
from barmill.llm.skew import salted_join, get_shuffle_partitions
from barmill.operators.keyed import hint_shuffle_join
from barmill.runtime import materialize

ColumnTransform = Callable[[Column], Column]


def without_whitespace(text: Column) -> Column:
    """Remove spaces, tabs and line breaks from the text."""
    return regexp_replace(text, WHITESPACE_REGEX, "")


def find_duplicate_groups(
    docs: DataFrame,
    normalise: ColumnTransform = without_whitespace,
    merit: ColumnTransform = length,
    hash_bytes: int = 16,
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 (of the normalised text) per row.

    Rows are duplicates if their normalised texts are equal. Each group keeps the row whose original
    text has the highest `merit` score, with ties broken by smallest id. The first `hash_bytes` of
    the digest only select candidates, which are then grouped by content, so a hash collision never
    merges different texts.

    Null, empty and blank texts are duplicates of each other. A repeated row is returned and counted
    once per occurrence, and different texts that share an id are grouped independently. Rows with a
    null id are dropped, and other columns are ignored. Texts are never truncated, and empty input
    gives empty output.
    """
    rows = texts(docs)
    add_hashes = partial(
        _add_content_hashes, normalise=normalise, merit=merit, hash_bytes=hash_bytes
    )
    hashes = materialize(add_hashes(rows).select("doc_id", "text_sha256", "hash"))
    candidate_ids = _find_duplicate_candidate_ids(hashes)

    candidates = materialize(add_hashes(rows.join(candidate_ids, "doc_id", "semi")))
    # A very common text appears in every task, so use a salted two-stage aggregation to avoid skew.
    n_salts = isqrt(get_shuffle_partitions(docs))
    groups = (
        candidates.withColumn("relay", spark_partition_id() % n_salts)
        .groupBy("hash", "content", "relay")
        .agg(*aliased_columns(best="min((-merit, doc_id))", n="count(*)"))
        .groupBy("hash", "content")
        .agg(*aliased_columns(keep_id="min(best).doc_id", group_size="sum(n)"))
    )
    grouped_candidates = salted_join(candidates, groups, ["hash", "content"], "doc_id")
    unique_rows = hashes.join(candidate_ids, "doc_id", "anti").withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    columns = [
        "doc_id",
        "keep_id",
        "group_size",
        *aliased_columns(kept="doc_id = keep_id"),
        "text_sha256",
    ]
    return grouped_candidates.select(columns).unionByName(unique_rows.select(columns))


def drop_copies(
    docs: DataFrame,
    normalise: ColumnTransform = without_whitespace,
    merit: ColumnTransform = length,
    hash_bytes: int = 16,
) -> DataFrame:
    """Deduplicate `docs`, keeping one full row per group as defined by `find_duplicate_groups`.

    All rows are shuffled once to separate out the duplicate candidates. Only those are shuffled again.
    """
    add_hashes = partial(
        _add_content_hashes, normalise=normalise, merit=merit, hash_bytes=hash_bytes
    )
    candidate_ids = _find_duplicate_candidate_ids(
        materialize(add_hashes(texts(docs)).select("doc_id", "hash"))
    )

    rows = wrap_rows_in_struct(docs)
    candidates = rows.join(candidate_ids, "doc_id", "semi").withColumns(
        {"text": row_text(), "spelling": xxhash64(row_text())}
    )
    deduplicated = first_row_per_group(
        add_hashes(candidates), ["hash", "content"], "merit DESC", "doc_id", "spelling"
    )
    unique_rows = rows.join(candidate_ids, "doc_id", "anti")
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))


def _add_content_hashes(
    rows: DataFrame, normalise: ColumnTransform, merit: ColumnTransform, hash_bytes: int
) -> DataFrame:
    """Replace `text` with its `merit` score, its normalised `content` and the content's hashes."""
    text = col("text")
    return (
        rows.withColumns({"merit": merit(text), "content": normalise(text)})
        .withColumn("text_sha256", sha2("content", 256))
        .withColumn("hash", substring(unhex("text_sha256"), 1, hash_bytes))
        .drop("text")
    )


def _find_duplicate_candidate_ids(hashes: DataFrame) -> DataFrame:
    """Return the ids of the rows whose `hash` occurs more than once."""
    duplicate_hashes = hashes.groupBy("hash").count().where("count > 1").select("hash")
    return hint_shuffle_join(
        materialize(
            salted_join(hashes, duplicate_hashes, ["hash"], "doc_id").select("doc_id")
        )
    )
