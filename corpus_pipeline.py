"""From raw documents to packed training sequences, in five stages.

Each stage consumes the previous stage's full output, and all but the last preserve the input
columns. Null text is treated as empty, rows without an ID are dropped, and empty input produces
empty output. The three filter stages deduplicate identical rows; mixing then upsamples rows on
purpose, and every copy is packed. Different texts that share an ID are evaluated independently.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from barmill.functions.formulas import with_expr_columns
from barmill.llm import exact_dedup, mixing, packing, queries, simhash, toxicity
from barmill.llm.corpus import read
from barmill.llm.tokens import read_tokenizer
from barmill.operators.keyed import hint_shuffle_join
from barmill.runtime import build_session, materialize, new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the `labels` table in `sf_dir`."""
    return toxicity.drop_toxic(
        docs, queries.train_toxicity_model(docs, read(spark, sf_dir, "labels"))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the longest."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster (SimHash distance <= 3 bits)."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source mix."""
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.apply_mix(docs, mixing.plan_mix(docs, weights))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and its position in a 2,048-token sequence.

    `packing.build_sequences` concatenates these chunks into one row per sequence.
    """
    chunks = packing.cut(docs, read_tokenizer(queries.TOKENIZER))
    chunks = materialize(
        with_expr_columns(
            chunks,
            ids_crc32="crc32(token_ids)",
            piece_id="monotonically_increasing_id()",
        )
    )
    # Packing only needs lengths, so keep the token IDs out of the Python workers' memory.
    packed = packing.pack_pieces(
        chunks.drop("token_ids"), identity=["doc_id", "piece", "ids_crc32"]
    )
    token_ids = hint_shuffle_join(chunks.select("piece_id", "token_ids"))
    return packed.join(token_ids, "piece_id").drop("piece_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final result.

    Each result is written as Parquet under `output_dir`, by default a new shared scratch path.
    """
    output_dir = output_dir or new_scratch_path(spark)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the stages' results"
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.output)
