"""Tests for MaxScore top-k search against a brute-force reference."""

import math
import random

import duckdb
import pytest

from lapworks.llm import search
from lapworks.llm.queries import TOP_INNER_PRODUCTS_SQL, top_inner_products
from lapworks.sources.inputs import input_path
from tests.builders import values
from tests.compare import assert_same_rows, fetch
from tests.llm.corpora import with_clashing_columns

COMPONENT_GENERATORS = {
    "dense": lambda rng: rng.gauss(0, 0.2),
    "sparse": lambda rng: rng.expovariate(1) if rng.random() < 0.1 else 0.0,
    "tied": lambda rng: rng.choice([-1.0, 0.0, 0.0, 0.0, 1.0]),
    "wide": lambda rng: rng.gauss(0, 1000),
    "beyond 64 bits": lambda rng: rng.gauss(0, 1e6),
}


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")


def compute_reference_matches(rows, query_ids, k):
    quantised = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows
    }

    def compute_score(left_id, right_id):
        inner_product = sum(
            a * b for a, b in zip(quantised[left_id], quantised[right_id])
        )
        return max(-(2**63), min(2**63 - 1, inner_product))

    for query_id in sorted(query_ids):
        top_k = sorted(
            (-compute_score(query_id, vec_id), vec_id)
            for vec_id in quantised
            if vec_id != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        )


def test_query_matches_reference_sql(spark, data_dir):
    conn = duckdb.connect()
    conn.sql(f"CREATE VIEW embeddings AS FROM '{input_path(data_dir, 'embeddings')}'")
    assert_same_rows(
        top_inner_products(spark, data_dir), fetch(conn, TOP_INNER_PRODUCTS_SQL)
    )


@pytest.mark.parametrize("kind", COMPONENT_GENERATORS)
def test_pruning_and_shard_merging_preserve_exact_top_k(
    scattered_spark, monkeypatch, kind
):
    monkeypatch.setattr(search, "FIRST_RANGE_ROWS", 4)
    rng = random.Random(1)
    rows = [
        (vec_id, [COMPONENT_GENERATORS[kind](rng) for _ in range(12)])
        for vec_id in range(-200, 400)
    ]
    vectors = search.quantise_embeddings(embeddings(scattered_spark, rows))
    matches = search.find_top_k_matches(
        vectors.filter("vec_id % 20 = 0"), vectors, 5, 250, 16
    )
    assert values(matches, *matches.columns) == list(
        compute_reference_matches(rows, range(-200, 400, 20), 5)
    )


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    valid_rows = [(1, [1.0, -0.0001]), (2, [-1.0, 2.0, 3.0]), (3, []), (4, [0.5])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    df = embeddings(spark, [*valid_rows, *invalid_rows, valid_rows[0], (4, [0.75])])
    vectors = search.quantise_embeddings(
        with_clashing_columns(df, "terms", "shard", "score")
    )
    matches = search.find_top_k_matches(vectors, vectors)
    assert values(matches, *matches.columns) == list(
        compute_reference_matches(valid_rows, [1, 2, 3, 4], 10)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, [])]])
def test_fewer_than_two_vectors_returns_no_matches(spark, rows):
    vectors = search.quantise_embeddings(embeddings(spark, rows))
    assert search.find_top_k_matches(vectors, vectors).collect() == []
