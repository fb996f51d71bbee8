"""Tests for every built-in corpus query on empty tables and tables with nulls and duplicates."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lapworks.llm import queries
from lapworks.llm.corpus import TABLES
from lapworks.workspace import run_concurrently
from tests.builders import write_file

PER_DOCUMENT_QUERIES = [
    queries.simhash_groups,
    queries.toxicity_scores,
    queries.mixture_schedule,
    queries.secret_findings,
    queries.license_notices,
    queries.packed_pieces,
    queries.stratified_shards,
]
EXTRA_COLUMNS = dict.fromkeys(
    ["score", "size", "slot", "findings", "fingerprint"], "string"
)


@pytest.mark.parametrize("copies", [0, 2])
def test_queries_handle_empty_null_and_duplicate_input(spark, tmp_path, copies):
    docs = [{"doc_id": None}, {"doc_id": 0, "text": "some words", "toxic": 1}] * copies
    write_file(
        tmp_path / "documents.parquet", TABLES["documents"] | EXTRA_COLUMNS, docs
    )
    write_file(tmp_path / "labels.parquet", TABLES["labels"], docs)
    vectors = {
        "vec_id": pa.array([None, 0, 1, 2] * copies, pa.int64()),
        "embedding": pa.array(
            [[1], [3e38], [-3e38], None] * copies, pa.list_(pa.float32())
        ),
    }
    pq.write_table(pa.table(vectors), tmp_path / "embeddings.parquet")

    def make_query_task(query):
        return lambda: query(spark, str(tmp_path)).collect()

    all_queries = [queries.top_inner_products, *PER_DOCUMENT_QUERIES]
    matches, *per_document_results = run_concurrently(
        spark, *map(make_query_task, all_queries)
    )
    assert list(map(len, per_document_results)) == [len(docs)] * len(
        PER_DOCUMENT_QUERIES
    )
    assert matches == ([(0, 1, 1, -(2**63))] if copies else [])
