"""Tests that stratified shards balance size and source mix, independent of input partitioning."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lapworks.llm.queries import stratified_shards
from lapworks.llm.sharding import assign_shards, write_shards
from lapworks.llm.shuffling import lot, with_shuffle_key, with_rank
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_worker,
    stored,
    with_clashing_columns,
)
from tests.plans import get_shuffle_columns

SOURCE_SIZES = {"hot": 701, "mid": 200, "small": 33, "one": 1, None: 68}
ROWS = [
    {"source": source} for source, size in SOURCE_SIZES.items() for _ in range(size)
]


def assert_balanced_and_contiguous(sharded_df, num_shards, num_rows):
    assignments = values(sharded_df, "shard", "slot")
    counts = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(num_shards)
    ]
    assert sum(counts) == num_rows and max(counts) - min(counts) <= 1
    assert assignments == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]


def test_bucketed_ranks_match_row_number_window(scattered_spark):
    docs = documents(scattered_spark, ROWS).selectExpr(
        "*", f"{lot(3, 'doc_id div 4')} AS lot"
    )
    reference_rank_sql = (
        "row_number() OVER (PARTITION BY source ORDER BY lot, doc_id) - 1"
    )
    ranked_df = with_rank(docs, "source", "lot", ["doc_id"])
    assert values(ranked_df, "doc_id", "rank", "peers") == values(
        docs, "doc_id", reference_rank_sql, "count(*) OVER (PARTITION BY source)"
    )


def test_rows_with_null_ids_get_different_shuffle_keys(spark):
    docs = documents(
        spark, [{"doc_id": None, "text": str(number)} for number in range(100)]
    )
    assert len(set(values(with_shuffle_key(docs, 0, ["text"]), "int(10 * lot)"))) == 10


def test_shards_preserve_source_mix_regardless_of_partitioning(spark, scattered_spark):
    sharded_df = assign_shards(documents(spark, ROWS), 7)
    assert_balanced_and_contiguous(sharded_df, 7, len(ROWS))
    counts = Counter(values(sharded_df, "shard", "source"))
    assert all(
        abs(counts[n, name] - SOURCE_SIZES[name] / 7) < 2
        for n in range(7)
        for name in SOURCE_SIZES
    )

    repartitioned_df = documents(scattered_spark, ROWS).repartition(5)
    layout = values(sharded_df, "doc_id", "shard", "slot")
    assert (
        values(assign_shards(repartitioned_df, 7), "doc_id", "shard", "slot") == layout
    )
    assert (
        values(assign_shards(repartitioned_df, 7, seed=1), "doc_id", "shard", "slot")
        != layout
    )


@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_TEXTS, {"doc_id": None}, *[{"doc_id": 1}] * 2]]
)
def test_handles_edge_case_rows_and_fewer_rows_than_shards(spark, rows):
    docs = with_clashing_columns(
        documents(spark, rows), "shard", "doc", "rank", "bucket", "lot"
    )
    sharded_df = assign_shards(docs, 16)
    assert_balanced_and_contiguous(sharded_df, 16, len(rows))
    assert values(sharded_df, "text", "rank.kept") == values(docs, "text", "rank.kept")


def test_documents_are_shuffled_once_per_ranking(scattered_spark):
    sharded_df = assign_shards(documents(scattered_spark, ROWS), 2)
    assert sum("doc" in columns for columns in get_shuffle_columns(sharded_df)) == 2


def test_shards_are_written_in_slot_order(scattered_spark, tmp_path):
    write_shards(
        assign_shards(documents(scattered_spark, ROWS), 2), str(tmp_path / "out")
    )
    for shard, size in enumerate([502, 501]):
        files = sorted(tmp_path.glob(f"out/shard={shard}/part-*"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(size))


def test_query_returns_metadata_for_all_documents_without_python_workers(
    spark, data_dir
):
    sharded_df = stratified_shards(spark, data_dir)
    texts = {
        row["doc_id"]: row["text"].encode() for row in stored(data_dir, "documents")
    }
    assert_balanced_and_contiguous(sharded_df, 16, len(texts))
    assert values(
        sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    )
    assert not uses_python_worker(sharded_df)
