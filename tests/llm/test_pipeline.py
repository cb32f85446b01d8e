"""End-to-end tests for the five-stage corpus pipeline. All toxic texts are synthetic."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from barmill.llm import packing, queries
from barmill.llm.tokens import read_tokenizer
from tests.llm.corpora import documents, make_edge_case_rows, prose, with_ids


def write_corpus(spark, data_dir, rows, toxic_ids):
    docs = documents(spark, rows)
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id, _ in with_ids(rows)]
    labels = spark.createDataFrame(labels, "doc_id LONG, toxic INT")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return docs


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean = [(n, prose(n, 30 + n % 90), f"source{n % 4}") for n in range(300)]
    toxic = {
        n: f"{prose(n, 40)} you snork {prose(-n, 9)} blerf" for n in range(300, 340)
    }
    long_text = prose(400, 4000)
    whitespace_variant = clean[7][1].replace(" ", "\t ")
    duplicates = [
        (400, long_text),
        (401, f"{long_text} more"),
        (402, long_text),
        (403, whitespace_variant),
    ]
    rows = [*clean, *toxic.items(), *duplicates, *make_edge_case_rows(5000)]
    docs = write_corpus(spark, tmp_path, rows, toxic)
    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    *filtered, mixed, _ = (
        pq.read_table(f"{tmp_path}/out/{n}") for n, _ in corpus_pipeline.STAGES
    )
    expected_ids = {doc_id for doc_id, _ in with_ids(rows)}
    for table, dropped_ids in zip(
        filtered, [set(toxic), {7, 402, -5, 9001}, {401}], strict=True
    ):
        expected_ids -= dropped_ids
        assert table.column_names == docs.columns
        assert sorted(table["doc_id"].to_pylist()) == sorted(expected_ids)
    assert mixed.column_names == docs.columns
    n_copies = Counter(mixed["doc_id"].to_pylist())
    assert set(n_copies) <= expected_ids
    assert set(n_copies.values()) == {1, 2}
    assert (
        Counter(row.doc_id for row in pieces.where("piece = 0").collect()) == n_copies
    )


def test_packing_stage_preserves_all_tokens(spark):
    rows = [(n, prose(n, 20 * n)) for n in (0, 1, 2, 2, 10, 20, 150)]
    placements = corpus_pipeline.pack_sequences(spark, documents(spark, rows), "")
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in packing.build_sequences(placements).collect()
    }
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.TOKENIZER))
    token_ids = {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for n, text in rows
    }
    assert sum(map(len, sequences.values())) == sum(len(token_ids[n]) for n, _ in rows)
    for row in placements.collect():
        piece = sequences[row.sequence_id][row.offset :][: row.length]
        assert piece.tolist() == token_ids[row.doc_id][row.start :][: row.length]
        assert crc32(piece) == row.ids_crc32


def test_empty_input(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
