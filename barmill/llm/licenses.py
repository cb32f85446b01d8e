"""Detect each file's licence from its own header or the nearest licence file up the directory tree.

Passages are matched to templates by cosine similarity of sparse TF-IDF vectors over unigrams and
bigrams. Related licences differ in very few words, so a match must also have the same markers
(`marks`): versions, variant keywords and any SPDX identifier. Only built-in DataFrame functions
are used.
"""

from collections.abc import Sequence
from math import log1p

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode_outer,
    greatest,
    length,
    lit,
    lower,
    ltrim,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    when,
    xxhash64,
)

from barmill.functions.formulas import with_expr_columns, literal, aliased_columns
from barmill.llm.corpus import ROW_KEY, row_hash, texts
from barmill.llm.license_templates import PROPRIETARY, TEMPLATES
from barmill.llm.skew import salted_join
from barmill.runtime import materialize

UNRECOGNISED = "NOASSERTION"

LICENSE_FILE_REGEX = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/.]+(\.\d+)*)?(\.(md|txt|rst|lesser))?$"
)
# Passages without any of these keywords carry no licence information.
LICENSE_KEYWORD_REGEX = r"(?i)licen[sc]|copyright|rights reserved|public domain|creative commons|cc[ -]?(by|0 )|gpl"
# A header is a paragraph, a block of comment lines, or a single line or sentence.
PASSAGE_DELIMITERS = (
    r"\n[ \t\r#*/]*\n",
    r"\n(?![ \t]*(#|//|/?\*|--|;|%))",
    r"\n|(?<=[.!?])\s",
)
TERM_REGEX = r"\d+\.\d+|[\p{L}\d]+"
# A clause such as "is not released under ..." names a licence that doesn't apply.
NEGATION_REGEX = r"(?i)(\bnot|\bnever|\bno\s+longer|n't)[\s#*/]+(\w+[\s#*/]+){0,3}?under\b[^.;]{0,200}"

# Numbers that follow a licence name or "version", and keywords that distinguish related licences
VERSION_REGEX = (
    r"\b(?:version|v|[al]?gpl|mpl|epl|apache|bsd|mit|cc0|by|sa|nc|nd|licen[sc]e|attribution"
    r"|sharealike|noncommercial|noderivatives) ?v?(\d(?:\.[1-9])?)(?:\.0)?\b"
)
VARIANT_REGEX = (
    r"\b(apache|mozilla|eclipse|lesser|library general|affero|nc|nd|sa|non ?commercial"
    r"|no ?deriv\w*|share ?alike|advertising|evil|commons clause|exception|patents?)\b"
)
SPDX_ID_REGEX = (
    r"spdx-license-identifier:\s*([\w.-]+?)(?:-only|-or-later)?\.?(?![\w.-])"
)

# Minimum fraction of a file's licence keywords a passage must contain, unless it starts the file
LICENSE_FILE_FRACTION = 0.5
HEADER_FRACTION = 0.05
# Longer passages in a licence file are treated as licence text rather than as a notice.
NOTICE_CHARACTERS = 300
# A file up to this length may be just a licence, whatever its name, so its full text is matched.
SHORT_FILE_CHARACTERS = 3000

DIRECTORY_KEY = ["repository_key", "directory"]


def detect_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.7,
    min_file_similarity: float = 0.9,
) -> DataFrame:
    """Return doc_id, repository, path, license, similarity, evidence and evidence_id per file.

    `files` has doc_id, repository, path and text; `templates` holds (licence, text) pairs. The full
    text is searched for headers. If several match, the longest is used, and a licence grant takes
    precedence over "all rights reserved". `evidence` is `header` or `license_file` for a file's own
    text, `inherited` for the nearest licence file in its directory or an ancestor (identified by
    `evidence_id`), and otherwise `none` with nulls. A licence file with no match is UNRECOGNISED,
    as are the files that inherit from it, since a licence higher up may not apply. Ties are broken
    by smallest name or id.

    A licence file is matched on its full text, using `min_file_similarity`. Failing that, it is
    identified only by its title or by a notice containing most of its licence keywords, never by
    one paragraph among many.

    A null text is treated as empty, a null path as top-level, and a null repository as a separate
    repository. Duplicate rows count as one file, and different texts with the same id and path as
    separate files. Rows with a null id are dropped, and other columns are ignored. Texts are never
    truncated, and empty input gives empty output.
    """
    file_key = [*ROW_KEY, "repository", "path", "is_license_file"]
    passages = materialize(
        _extract_passages(texts(files, row_hash(), "repository", "path"))
    )
    distinct_passages = passages.where("passage IS NOT NULL").dropDuplicates(
        ["passage_id"]
    )
    matches = _find_best_matches(distinct_passages, templates).where(
        col("similarity") >= min_similarity
    )
    rank_expr = f"(license = '{PROPRIETARY}', -strength, license, similarity)"
    threshold_expr = f"if(is_wording, {literal(float(min_file_similarity))}, 0)"
    direct_licenses = (
        salted_join(passages.drop("passage"), matches, ["passage_id"], "doc_id", "left")
        .groupBy(*file_key)
        .agg(
            *aliased_columns(
                found=f"min(if(similarity >= {threshold_expr}, {rank_expr}, NULL))"
            )
        )
        .select(
            *file_key,
            *aliased_columns(
                license=f"coalesce(found.license, if(is_license_file, '{UNRECOGNISED}', NULL))",
                similarity="found.similarity",
                repository_key="coalesce(concat('/', repository), '')",
            ),
            regexp_replace(
                concat_ws("", lit("/"), "path"), r"/\.?(?=/)|/[^/]*$", ""
            ).alias("directory"),
        )
    )
    direct_licenses = materialize(direct_licenses)
    return salted_join(
        direct_licenses,
        _resolve_inherited_licenses(direct_licenses),
        DIRECTORY_KEY,
        "doc_id",
        "left",
    ).select(
        "doc_id",
        "repository",
        "path",
        *aliased_columns(
            license="coalesce(license, above.license)",
            similarity="if(license IS NULL, above.similarity, similarity)",
            evidence="""CASE WHEN is_license_file THEN 'license_file'
                             WHEN license IS NOT NULL THEN 'header'
                             WHEN above IS NOT NULL THEN 'inherited' ELSE 'none' END""",
            evidence_id="if(license IS NULL, above.doc_id, doc_id)",
        ),
    )


def _extract_passages(files: DataFrame) -> DataFrame:
    """Return one row per candidate licence passage, or a null passage for files that have none."""
    files = files.withColumns(
        {
            "is_license_file": coalesce(
                col("path").rlike(LICENSE_FILE_REGEX), lit(False)
            ),
            "text": when(
                col("text").rlike(LICENSE_KEYWORD_REGEX),
                regexp_replace("text", NEGATION_REGEX, ""),
            ),
        }
    )
    text = col("text")
    is_license_file = col("is_license_file")
    n_keywords = regexp_count(
        array_join(array_distinct(split(text, "\n")), "\n"), lit(LICENSE_KEYWORD_REGEX)
    )
    min_fraction = when(is_license_file, LICENSE_FILE_FRACTION).otherwise(
        HEADER_FRACTION
    )
    files = files.withColumns(
        {
            "cues_needed": min_fraction * n_keywords,
            "text": _strip_leading_whitespace(text),
        }
    )

    def has_enough_keywords(segment: Column) -> Column:
        min_keywords = when(text.startswith(segment), 1).otherwise(
            greatest("cues_needed", lit(1))
        )
        return regexp_count(segment, lit(LICENSE_KEYWORD_REGEX)) >= min_keywords

    full_text = array(
        when(is_license_file | (length(text) <= SHORT_FILE_CHARACTERS), text)
    )
    segments = concat(
        full_text, *(split(text, pattern) for pattern in PASSAGE_DELIMITERS)
    )
    passage = explode_outer(
        array_distinct(F.filter(segments, has_enough_keywords))
    ).alias("passage")
    return with_expr_columns(
        files.select(*ROW_KEY, "repository", "path", is_license_file, passage),
        passage_id="unhex(sha2(passage, 256))",
        is_wording=f"is_license_file AND length(passage) > {NOTICE_CHARACTERS}",
    )


def _strip_leading_whitespace(text: Column) -> Column:
    return ltrim(text, lit(" \t\r\n"))


def _compute_term_frequencies(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return `key_cols`, marks, term and log-scaled term frequency `tf` for the `passage` column."""
    tokenised = df.withColumn(
        "words", regexp_extract_all(lower("passage"), lit(TERM_REGEX), 0)
    )
    normalised_text = array_join("words", " ")
    markers = concat(
        regexp_extract_all(normalised_text, lit(VERSION_REGEX)),
        regexp_extract_all(normalised_text, lit(VARIANT_REGEX)),
        regexp_extract_all(lower("passage"), lit(SPDX_ID_REGEX)),
    )
    bigrams_expr = "transform(words, (word, i) -> concat(get(words, i - 1), ' ', word))"
    return (
        tokenised.withColumn("marks", xxhash64(sort_array(array_distinct(markers))))
        .selectExpr(
            *key_cols, "marks", f"explode(concat(words, {bigrams_expr})) AS term"
        )
        .where("term IS NOT NULL")
        .groupBy(*key_cols, "marks", "term")
        .agg(*aliased_columns(tf="1 + ln(count(*))"))
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of each term's `idf` across licences and L2-normalised template weights."""
    values = ", ".join(
        f"({n}, {literal(name)}, {literal(text)})"
        for n, (name, text) in enumerate(templates)
    )
    templates_df = spark.sql(
        f"SELECT * FROM VALUES {values} AS (template, license, passage)"
    )
    n_licenses = len({name for name, _ in templates})
    doc_frequency = size(collect_set("license").over(Window.partitionBy("term")))
    weight = col("tf") * col("idf")
    return (
        _compute_term_frequencies(templates_df.coalesce(1), ["template", "license"])
        .withColumn("idf", F.log1p(n_licenses / doc_frequency))
        .withColumn(
            "unit", weight / sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
        )
        .groupBy("term", "idf")
        .agg(
            *aliased_columns(
                postings="collect_list(struct(template, license, marks AS its_marks, unit))"
            )
        )
    )


def _find_best_matches(
    passages: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return license, similarity and strength of each passage's best template with the same markers."""
    index = broadcast(_build_template_index(passages.sparkSession, templates))
    terms = _compute_term_frequencies(passages, ["passage_id"]).join(
        index, "term", "left"
    )
    # An out-of-vocabulary term may indicate a different licence, so give it the maximum IDF.
    max_idf = literal(log1p(len(dict(templates))))
    weighted = with_expr_columns(terms, weight=f"tf * coalesce(idf, {max_idf})")
    # Round so that floating-point summation order does not affect tie-breaking.
    return (
        with_expr_columns(
            weighted, norm="sqrt(sum(weight * weight) OVER (PARTITION BY passage_id))"
        )
        .selectExpr("passage_id", "marks", "norm", "weight", "inline(postings)")
        .where("marks = its_marks")
        .groupBy("passage_id", "template", "license")
        .agg(
            *aliased_columns(
                similarity="round(sum(weight * unit / norm), 6)",
                strength="round(sum(weight * unit), 6)",
            )
        )
        .groupBy("passage_id")
        .agg(*aliased_columns(best="min((-similarity, license, similarity, strength))"))
        .select("passage_id", "best.license", "best.similarity", "best.strength")
    )


def _resolve_inherited_licenses(direct_licenses: DataFrame) -> DataFrame:
    """Return, as `above`, each directory's licence file or that of its nearest ancestor with one."""
    match_expr = "struct(doc_id, license, similarity)"
    directory_licenses = (
        direct_licenses.where("is_license_file")
        .groupBy("repository_key", col("directory").alias("ancestor"))
        .agg(
            *aliased_columns(
                above=f"min_by({match_expr}, (-coalesce(similarity, 0), doc_id, license))"
            )
        )
    )
    depth_expr = "explode(sequence(1, size(split(directory, '/'))))"
    ancestors = with_expr_columns(
        direct_licenses.select(*DIRECTORY_KEY).distinct(), depth=depth_expr
    )
    ancestors = with_expr_columns(
        ancestors, ancestor="substring_index(directory, '/', depth)"
    )
    return (
        salted_join(
            ancestors, directory_licenses, ["repository_key", "ancestor"], "directory"
        )
        .groupBy(*DIRECTORY_KEY)
        .agg(*aliased_columns(above="max_by(above, depth)"))
    )
