"""Smoke-test the built-in corpus queries on minimal input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barmill.llm import queries
from tests.llm.corpora import documents

PER_DOCUMENT_QUERIES = (
    queries.repeated_passages,
    queries.toxicity_scores,
    queries.near_copy_components,
    queries.exact_copy_groups,
    queries.packed_pieces,
    queries.secrets_per_document,
    queries.source_mix,
    queries.shard_slots,
)


@pytest.mark.parametrize("texts", [(None, ""), ("", " "), ("?", "é" * 200)])
def test_queries_return_one_row_per_document(spark, tmp_path, texts):
    docs = documents(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(texts, 1)]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "doc_id - 1 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    def collect_doc_ids(query):
        return sorted(
            row.doc_id for row in query(spark.newSession(), str(tmp_path)).collect()
        )

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(collect_doc_ids, PER_DOCUMENT_QUERIES)) == [[1, 2]] * len(
            PER_DOCUMENT_QUERIES
        )
