"""Exact top-k inner-product search using MaxScore (Turtle and Flood, 1995).

Each dimension is treated as a term whose posting list holds its values across a shard of vectors.
For a given query, each term has an upper bound on its score contribution. The lowest-bound terms,
which together cannot beat the current k-th best score, are non-essential. Candidates are generated
from essential terms only; the rest are probed only while a candidate can still enter the top k.

Each query block is searched against each shard in a bounded-size task, and the results are merged.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapworks.operators.ordering import keep_first, top_n_per_group
from lapworks.session import ship_module_by_value
from lapworks.workspace import materialize_as_parquet

ship_module_by_value(__name__)

# Shards are scanned in ranges that grow from this size, to establish a pruning threshold early.
FIRST_RANGE_ROWS = 256

_BIGINT = np.iinfo(np.int64)
_HITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


def quantise_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise each `embedding` to integer `terms`, floor(scale * x), and materialize for reuse.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by `vec_id`, keeping the vector that sorts first. Other columns are ignored.
    """
    is_finite = "forall(embedding, x -> abs(double(x)) < double('inf'))"
    valid_vectors = embeddings.select("vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {is_finite}"
    )
    quantised = valid_vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({scale} * double(x))) AS terms",
    )
    return materialize_as_parquet(keep_first(quantised, ["vec_id"], ["terms"]))


def find_top_k_matches(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return the top `k` matches per query as `query_id`, one-based `rank`, `vec_id` and `score`.

    Both inputs use the format returned by `quantise_embeddings`. A query never matches its own id,
    and ties go to the smaller id. Shorter vectors are zero-padded, and scores are clamped to the
    bigint range. `shard_rows` and `block_rows` are approximate target sizes.
    """
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_rows))

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed = df.selectExpr(
            "vec_id", "terms", f"pmod(xxhash64(vec_id), {num_buckets}) AS {bucket_col}"
        )
        return bucketed.selectExpr(
            "*", f"explode(sequence(0L, {num_replicas - 1}L)) AS {replica_col}"
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_search_shard(block, shard, k), _HITS_SCHEMA)

    query_groups = bucket_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    vector_groups = bucket_and_replicate(
        vectors, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    hits = query_groups.cogroup(vector_groups).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    top_hits = top_n_per_group(hits, ["query_id"], ["score DESC", "vec_id"], k, "rank")
    return top_hits.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


class Postings:
    """Posting lists for a range of a shard, with lower and upper bounds for each term.

    Embeddings have few zeros, so each posting list is stored as a dense row and probed by index.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.rows = np.ascontiguousarray(vectors.T)
        self.least = self.rows.min(axis=1, initial=0)
        self.greatest = self.rows.max(axis=1, initial=0)

    def above(
        self, query: np.ndarray, threshold: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores of vectors above `threshold`, or all if it is None or negative."""
        if threshold is None or threshold < 0:
            # Even a vector with none of the query's terms may qualify, so nothing can be pruned.
            return self.ids, np.einsum("t,tv->v", query, self.rows)
        upper_bounds = np.maximum(query * self.least, query * self.greatest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(upper_bounds[terms], kind="stable")]
        cumulative_bounds = np.cumsum(upper_bounds[terms])
        num_nonessential = int(
            np.searchsorted(cumulative_bounds, threshold, side="right")
        )

        essential_terms = terms[num_nonessential:]
        scores = np.einsum(
            "t,tv->v", query[essential_terms], self.rows[essential_terms]
        )
        candidates = np.flatnonzero(scores > 0)
        scores = scores[candidates]
        for term, remaining_bound in zip(
            terms[:num_nonessential][::-1], cumulative_bounds[:num_nonessential][::-1]
        ):
            is_competitive = scores + remaining_bound > threshold
            candidates = candidates[is_competitive]
            scores = scores[is_competitive]
            scores += query[term] * self.rows[term, candidates]
        return self.ids[candidates[scores > threshold]], scores[scores > threshold]


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    if not len(block) or not len(shard):
        return
    # Scan in id order: later vectors must strictly exceed the threshold, so smaller ids win ties.
    shard = shard.sort_by("vec_id")
    queries, vectors = _to_matrices(block["terms"], shard["terms"])
    boundaries = [
        boundary
        for step in range(12)
        if (boundary := FIRST_RANGE_ROWS << 2 * step) < len(shard)
    ]
    id_ranges = np.split(shard["vec_id"].to_numpy(), boundaries)
    posting_ranges = list(map(Postings, id_ranges, np.split(vectors, boundaries)))

    for query_id, query in zip(block["vec_id"].to_pylist(), queries):
        ids = scores = np.empty(0, np.int64)
        for postings in posting_ranges:
            hit_ids, hit_scores = postings.above(
                query, int(scores[-1]) if len(scores) == k else None
            )
            non_self_mask = hit_ids != query_id
            clamped_scores = (
                hit_scores[non_self_mask]
                .clip(_BIGINT.min, _BIGINT.max)
                .astype(np.int64)
            )
            ids = np.append(ids, hit_ids[non_self_mask])
            scores = np.append(scores, clamped_scores)
            top_indices = np.lexsort((ids, ~scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
        yield pa.record_batch([np.full(len(ids), query_id), ids, scores], _HITS_SCHEMA)


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert list columns to zero-padded matrices of equal width.

    Uses the narrowest integer dtype in which scores cannot overflow.
    """
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    values = [pc.list_flatten(column).to_numpy() for column in columns]
    width = max(row_lengths.max() for row_lengths in lengths)
    score_bound = width * math.prod(
        np.abs(column_values.astype(float)).max(initial=1) for column_values in values
    )
    dtype = (
        np.int32 if score_bound < 2**30 else np.int64 if score_bound < 2**62 else object
    )
    matrices = [np.zeros((len(row_lengths), width), dtype) for row_lengths in lengths]
    for matrix, row_lengths, column_values in zip(matrices, lengths, values):
        matrix[np.arange(width) < row_lengths[:, None]] = column_values.astype(dtype)
    return matrices
