"""Queries that apply each operator to a full table, with digests instead of texts and token ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)

from barmill.functions.formulas import with_expr_columns, aliased_columns
from barmill.llm import (
    collocations,
    exact_dedup,
    manifest,
    mixing,
    neighbours,
    packing,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
)
from barmill.llm.corpus import ROW_KEY, read, row_hash, texts
from barmill.llm.tokens import read_tokenizer
from barmill.operators.keyed import hint_shuffle_join

SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER = "byte_bpe_50k.json"
HOLDOUT_FILTER = "crc32(string(doc_id)) % 5 = 0"

# DuckDB equivalent of `exact_copy_groups`.
EXACT_COPY_GROUPS_SQL = r"""
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = first_value(doc_id) OVER best_first AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, length(coalesce(text, '')) AS n_code_points,
             regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
      FROM documents)
WINDOW best_first AS (PARTITION BY content ORDER BY n_code_points DESC, doc_id)
"""


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    components = simhash.find_near_duplicates(read(spark, data_dir, "documents"))
    return with_expr_columns(
        components, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings, embeddings.where("vec_id % 20 = 0"), k=20
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its duplicate group, ignoring whitespace."""
    return exact_dedup.find_duplicate_groups(read(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return build_packing_manifest(read(spark, data_dir, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed pieces of `docs`, each with the CRC-32 of its token ids."""
    pieces = packing.cut(docs, read_tokenizer(TOKENIZER))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate 400-byte substrings and report what is removed and kept per document.

    In the remaining `text`, a character split by a removal becomes the Unicode replacement
    character. A passage of more than 50 words can be shorter than 400 bytes and is then kept, so
    the last two columns report how many words, if any, are in such passages shared with another
    document.
    """
    docs = read(spark, data_dir, "documents")
    return substring_dedup.remove_duplicate_substrings(
        docs, 400, passage_words=51
    ).select(
        "doc_id",
        "n_bytes",
        *aliased_columns(
            n_removed="n_bytes - length(kept)",
            n_spans="bigint(size(spans))",
            kept_sha256="sha2(kept, 256)",
        ),
        "spans",
        *aliased_columns(text="make_valid_utf8(string(kept))"),
        "n_shared_words",
        *aliased_columns(has_repeated_passage="n_shared_words > 0"),
    )


def secrets_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts and spans, formatted as kind:start:end.

    Spans from base detectors cover the whole match, so an assignment starts at the variable name;
    other spans cover only the value. Each document is treated as a repository and its source as the
    owner. Different texts with the same id each get a row.
    """
    docs = read(spark, data_dir, "documents")
    findings = secret_scan.find_secrets(docs, repository="doc_id", owner="source")
    all_kinds = [detector.kind for detector in secret_scan.DETECTORS]
    base_kinds = [detector.kind for detector in secret_scan.DETECTORS if detector.base]
    kind = col("kind")
    start = when(kind.isin(base_kinds), col("match_start")).otherwise(col("start"))
    span = struct(
        start,
        array_position(lit(all_kinds), kind),
        concat_ws(":", kind, start, "end").alias("label"),
    )

    def format_spans(kinds: list[str]) -> Column:
        spans = sort_array(collect_list(when(kind.isin(kinds), span)))
        return array_join(spans["label"], ",")

    return (
        texts(docs, row_hash())
        .select(ROW_KEY)
        .distinct()
        .join(hint_shuffle_join(findings), ROW_KEY, "left")
        .groupBy(ROW_KEY)
        .agg(
            *(count_if(kind == name).alias(f"n_{name}") for name in base_kinds),
            sha2(format_spans(base_kinds), 256).alias("base_sha256"),
            format_spans(all_kinds).alias("spans"),
            *aliased_columns(
                n_live="count_if(verdict = 'live')",
                n_examples="count_if(verdict = 'example')",
            ),
        )
        .drop("row_hash")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a mix sized at 150% of the corpus."""
    docs = read(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = aliased_columns(taken="size * copies")
    return plan.select(
        "doc_id", "size", "source_size", "target", *sampled_words, "copies", "source"
    )


def shard_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of nearly equal byte size.

    Identical texts are co-located unless they fill more than 10% of a shard, in which case
    balancing the shard sizes takes priority.
    """
    docs = read(spark, data_dir, "documents")
    checksum = aliased_columns(text_crc32="crc32(text)")
    return sharding.shard(docs, n_shards=8, split_above=0.1, carried=checksum).select(
        "doc_id",
        "size",
        "text_crc32",
        *aliased_columns(law="'bytes'"),
        "shard",
        "slot",
        *aliased_columns(grown_shard="CAST(NULL AS INT)"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read(spark, data_dir, "documents")
    scores = train_toxicity_model(docs, read(spark, data_dir, "labels")).score(docs)
    predicted = aliased_columns(predicted=f"int(score >= {toxicity.DEFAULT_THRESHOLD})")
    return scores.select(
        "doc_id", *aliased_columns(held_out=HOLDOUT_FILTER), "score", *predicted
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train a toxicity model, holding out 20% of the labels for evaluation."""
    return toxicity.fit(docs, labels.where(f"NOT {HOLDOUT_FILTER}"))


def verify_copy_against_manifest(docs: DataFrame, docs_copy: DataFrame) -> DataFrame:
    """Return the manifest of `docs` with proof digests and whether each row is in `docs_copy`."""
    siblings_expr = (
        "array_join(transform(proof, step -> step.before || step.after), '')"
    )
    return (
        manifest.build_manifest(docs)
        .verify(docs_copy)
        .select(
            *("doc_id", "leaf", "subroot", "root"),
            *aliased_columns(proof_sha256=f"sha2({siblings_expr}, 256)"),
            *("folded_root", "verified"),
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it fails the base rules, and whether it is kept."""
    return quality_rules.evaluate_quality(read(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "distance", "peers"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most cohesive phrases of two to four words for each language."""
    return collocations.mine_collocations(read(spark, data_dir, "documents"))
