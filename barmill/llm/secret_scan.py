"""Detect credentials in text and classify them by how many repositories and owners share them.

A value shared by many owners is treated as a copied example. A random-looking value with a single
owner is probably live. The scan uses only built-in DataFrame functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat,
    inline,
    length,
    lit,
    regexp_extract_all,
    rlike,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
)

from barmill.functions.formulas import aliased_columns
from barmill.llm.corpus import ROW_KEY, row_hash, texts
from barmill.llm.skew import salted_join
from barmill.runtime import materialize


@dataclass(frozen=True)
class SecretDetector:
    """A regex detector for one kind of secret.

    The secret is capture group `value_group`, which must end the match and have at least
    `min_length` characters. Findings of a `base` detector are always reported; those of other
    detectors only if they are classified as live.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1
    base: bool = False


# Assignments, access keys and long hex strings, followed by well-known token formats.
DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        min_length=8,
        base=True,
    ),
    SecretDetector("access", r"AKIA[A-Z0-9]{12,}", base=True),
    SecretDetector("hex", r"[0-9a-f]{32,}", base=True),
    SecretDetector(
        "vendor",
        r"(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    SecretDetector("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretDetector("bearer", r"Bearer\x20([A-Za-z0-9+/_.=-]{20,})", value_group=1),
    SecretDetector("url", r"://[^\s:@/]++:([^\s@/]{6,}+)(?=@)", value_group=1),
    SecretDetector(
        "key",
        r"BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]{40,})",
        value_group=1,
    ),
)

# Common placeholders for real credentials.
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|your_|redacted|password|xxxx|123456"
MIN_DISTINCT_CHARACTERS = 6


def find_secrets(
    docs: DataFrame,
    repository: str = "repository",
    owner: str = "owner",
    min_example_owners: int = 3,
    min_example_repositories: int = 10,
    detectors: tuple[SecretDetector, ...] = DETECTORS,
) -> DataFrame:
    """Scan documents for secrets and return one row per reported span.

    The output columns are ROW_KEY, kind, start, end, value_hash, n_repositories, n_owners, verdict
    and match_start. Matches are leftmost and non-overlapping within a kind. `start` and `end` are
    code point offsets of the secret value only, with `end` exclusive. `match_start` is the offset
    of the full match, such as the variable name in an assignment. Raw values never leave the
    scanning task; only their SHA-256 hashes do.

    The verdict is `example` if the value has at least `min_example_owners` owners, or multiple
    owners and at least `min_example_repositories` repositories. Otherwise it is `placeholder` if
    the value looks like a dummy, and `live` if not.

    A null owner or repository counts as a distinct value. Null and empty texts produce no spans.
    Duplicate rows count once, and different texts with the same id are distinguished by `row_hash`.
    Rows with a null id are dropped and other columns are ignored. Texts are never truncated, and
    empty input produces empty output.
    """
    texts_df = texts(
        docs, col(repository).alias("repository"), col(owner).alias("owner")
    )
    spans = materialize(_extract_candidates(texts_df, detectors))
    # Drop one grouping key at a time so Spark can pre-aggregate hot values before each shuffle.
    ownership_counts = (
        spans.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
        .groupBy("value_hash")
        .agg(*aliased_columns(n_repositories="sum(count)", n_owners="count(*)"))
    )
    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    is_example = (n_owners >= min_example_owners) | (n_owners > 1) & (
        n_repositories >= min_example_repositories
    )
    verdict = (
        when(is_example, "example")
        .when(col("made_up"), "placeholder")
        .otherwise("live")
    )
    is_base_kind = col("kind").isin(
        [detector.kind for detector in detectors if detector.base]
    )
    span_cols = [*ROW_KEY, "kind", "start", "end"]
    return (
        salted_join(spans, ownership_counts, ["value_hash"], "doc_id")
        .withColumn("verdict", verdict)
        .where(is_base_kind | (col("verdict") == "live"))
        .select(
            *span_cols, "value_hash", n_repositories, n_owners, "verdict", "match_start"
        )
        .distinct()
    )


def _extract_candidates(
    texts_df: DataFrame, detectors: tuple[SecretDetector, ...]
) -> DataFrame:
    """Extract candidate secrets with their offsets.

    Spark's regex extraction does not return positions, so offsets are computed as a running sum of
    gap and match lengths.
    """
    doc_cols = [*ROW_KEY, "repository", "owner"]
    matches = (
        texts_df.withColumn("row_hash", row_hash())
        .select(*doc_cols, inline(concat(*map(_extract_matches, detectors))))
        .repartition(*ROW_KEY)
        .distinct()
    )
    match_window = Window.partitionBy(*doc_cols, "kind").orderBy("number")
    return (
        matches.withColumn("end", F.sum("advance").over(match_window))
        .where("counts")
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("match_length"))
        .select(
            *doc_cols, "kind", "match_start", "start", "end", "value_hash", "made_up"
        )
    )


def _extract_matches(detector: SecretDetector) -> Column:
    """Return all matches in a text. `advance` is a match's end offset minus the previous one's."""
    pattern = lit(detector.pattern)

    def build_match_struct(part: Column, index: Column) -> Column:
        value = part["value"]
        n_distinct_chars = size(array_distinct(split(value, "")))
        return struct(
            lit(detector.kind).alias("kind"),
            index.alias("number"),
            (length(part["gap"]) + length(part["match"])).alias("advance"),
            length(part["match"]).alias("match_length"),
            length(value).alias("length"),
            (length(value) >= detector.min_length).alias("counts"),
            sha2(value, 256).alias("value_hash"),
            (
                value.rlike(PLACEHOLDER_PATTERN)
                | (n_distinct_chars < MIN_DISTINCT_CHARACTERS)
            ).alias("made_up"),
        )

    parts = arrays_zip(
        split("text", detector.pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, detector.value_group).alias("value"),
    )
    matches = transform(
        F.filter(parts, lambda part: part["match"].isNotNull()), build_match_struct
    )
    return when(rlike("text", pattern), matches).otherwise(array())
