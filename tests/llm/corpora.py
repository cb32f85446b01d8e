"""Builders and helpers for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, added to inputs to expose name collisions.
COLLIDING_COLUMN_NAMES = (
    "size key hash content count fingerprint node shard slot range offset length start end score "
    "copies rank row kind label chosen_id wanted_id keep_id sequence_id _salt _hot"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, adding columns with colliding names."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    docs = spark.createDataFrame(padded_rows, "doc_id LONG, text STRING, source STRING")
    return docs.withColumns(
        {name: lit("extra") for name in COLLIDING_COLUMN_NAMES}
    ).coalesce(3)


def prose(seed: int, n_words: int) -> str:
    """Generate text from random syllables; different seeds give unrelated texts."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wé zü".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def make_edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Return rows covering nulls, blanks, unusual characters, a very long text and a duplicate."""
    return [
        (-5, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (9003, "One"),
        (9004, "TWO Words"),
        (9005, "Éé x y \x1c z\x85 😀  漢字 \x00 it's  \n\n end "),
        (9006, prose(9006, long_text_words)),
        (9007, prose(9007, 30), None),
        (9008, prose(9008, 90)),
        (9008, prose(9008, 90)),
        (2**62, prose(1 << 62, 12)),
        (None, "a row without an id"),
    ]


def with_ids(rows: Iterable[tuple]) -> list[tuple[int, str]]:
    """Return (doc_id, text) pairs as operators see them: null ids dropped, null text as empty."""
    return [(row[0], row[1] or "") for row in rows if row[0] is not None]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan as text."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]
