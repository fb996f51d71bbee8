"""Tests for SimHash grouping against reference fingerprints and brute-force pairwise comparison."""

import random
from functools import reduce
from itertools import combinations
from operator import xor

import pytest
from xxhash import xxh64_intdigest

from lapworks.llm import components, simhash
from lapworks.llm.queries import simhash_groups
from tests.builders import frame, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
    with_clashing_columns,
)
from tests.plans import get_shuffle_columns


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def compute_reference_groups(fingerprints, max_distance=4):
    pairs = combinations(fingerprints.items(), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def test_query_matches_brute_force_reference(spark, data_dir):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in stored(data_dir, "documents")
    }
    groups = compute_reference_groups(fingerprints)
    assert (
        len(set(groups.values())) < len(set(fingerprints.values())) < len(fingerprints)
    )
    assert values(
        simhash_groups(spark, data_dir), "doc_id", "fingerprint", "component_id"
    ) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]


@pytest.mark.parametrize(
    ("distance", "slice_rows"), [(4, 2048), (4, 16), (2, 7), (0, 7)]
)
def test_clustering_matches_reference_with_skewed_buckets(
    scattered_spark, distance, slice_rows
):
    rng = random.Random(distance)
    centres = [0, -1, *(rng.getrandbits(63) for _ in range(2))]
    bit_masks = [1 << bit for bit in range(63)] + [-(1 << 63)]
    perturbations = (rng.sample(bit_masks, rng.randint(0, 7)) for _ in range(400))
    fingerprints = {reduce(xor, masks, rng.choice(centres)) for masks in perturbations}
    df = frame(
        scattered_spark, {"simhash": "bigint"}, [{"simhash": fp} for fp in fingerprints]
    )
    roots = dict(
        values(simhash.cluster_fingerprints(df, distance, slice_rows), "node", "root")
    )
    singletons = {fp: fp for fp in fingerprints}
    assert singletons | roots == compute_reference_groups(singletons, distance)


@pytest.mark.parametrize("points", [10, 10**6, 10**8, 10**11])
def test_similar_fingerprints_share_a_bucket_at_any_corpus_size(points):
    masks = simhash.select_grid_masks(points, 4)
    for segments in combinations(range(0, 64, simhash.SEGMENT_BITS), 4):
        flipped_bits = sum(1 << shift for shift in segments)
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_connected_components_handles_long_chains_and_star_graphs(
    scattered_spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_IN_MEMORY", 1)
    chain = random.Random(1).sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 400)),
        (900, 900),
    ]
    edges_df = scattered_spark.createDataFrame(edges, "a bigint, b bigint").repartition(
        3
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert values(components.connected_components(edges_df), "node", "root") == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_small_graph_is_merged_in_multiple_tasks(spark, monkeypatch):
    original_step = components._closer_to_roots
    task_counts = []

    def spy_step(edges_df):
        task_counts.append(len(edges_df.inputFiles()))
        return original_step(edges_df)

    monkeypatch.setattr(components, "_closer_to_roots", spy_step)
    chain = spark.range(0, 60, numPartitions=1).selectExpr("id", "id + 1")
    actual = values(components.connected_components(chain), "node", "root")
    assert actual == [(node, 0) for node in range(1, 61)]
    assert min(task_counts) > 1 and 1 < len(task_counts) < 10


def test_edge_case_fingerprints_match_reference_and_blank_texts_share_a_group(spark):
    groups = simhash.find_near_duplicate_groups(documents(spark, EDGE_CASE_TEXTS))
    actual = values(groups, "doc_id", "simhash", "component_id")
    assert [fp % 2**64 for _, fp, _ in actual] == list(
        map(plain_fingerprint, EDGE_CASE_TEXTS)
    )
    assert [group for *_, group in actual] == [
        1,
        1,
        1,
        *range(4, len(EDGE_CASE_TEXTS) + 1),
    ]


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text, second_text, third_text = (generate_text(3000, seed) for seed in (1, 2, 3))
    rows = [
        (7, text),
        (7, text),
        (9, f"{text} x"),
        (None, text),
        (None, second_text),
        (7, third_text),
    ]
    docs = documents(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    docs = with_clashing_columns(docs, "key", "doc", "simhash", "root")
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert set(values(deduped_df, "doc_id", "text")) == {
        (7, text),
        (None, second_text),
        (7, third_text),
    }
    assert deduped_df.count() == 3


def test_deduplication_shuffles_documents_once(scattered_spark):
    deduped_df = simhash.drop_near_duplicates(documents(scattered_spark, ["a", "b"]))
    assert sum("doc" in columns for columns in get_shuffle_columns(deduped_df)) == 1


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
