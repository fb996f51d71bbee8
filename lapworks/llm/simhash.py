"""Near-duplicate detection with SimHash, using a grid join over per-segment bit counts.

A fingerprint is embedded as the number of set bits in each of its segments. The Manhattan
distance between two embeddings never exceeds the Hamming distance between their fingerprints, so
a range join on the embeddings finds every match, and a Hamming check removes false positives.

For the join, segments are assigned to bands round-robin. Embeddings at most d apart differ in at
most d bands, so they share a cell in the grid spanned by the other bands. There is one grid for
each choice of d bands to exclude. More bands produce more but finer grids, which affects the cost
but never the result.
"""

import math
from functools import partial
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from lapworks.functions.clauses import aliased_exprs
from lapworks.llm.batches import Batches, set_default_batch_size, align_batches_to_key
from lapworks.llm.components import UnionFind, connected_components
from lapworks.operators.joins import null_safe_join
from lapworks.operators.ordering import keep_first
from lapworks.session import ship_module_by_value
from lapworks.sources.inputs import has_rows
from lapworks.workspace import materialize_as_parquet

ship_module_by_value(__name__)

HASH_SEED = 42
# Bit counts of longer segments concentrate around their mean, making them less selective.
SEGMENT_BITS = 2
SEGMENTS = 64 // SEGMENT_BITS
# Shuffling and sorting a point costs about as much as this many comparisons.
COMPARISONS_PER_SHUFFLE = 100

_SEGMENT_MASK = (1 << SEGMENT_BITS) - 1
# Both fields are nullable to match the schema read back from Parquet, so joins need no cast.
_ROW_KEY = "struct(doc_id, if(text IS NULL, NULL, xxhash64(text)) AS text_hash)"


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of a text's word shingles, including duplicates, as a bigint.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than a
    shingle is treated as one shingle. A null text or one without words hashes to 0.
    """

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_simhash(text.as_py() or b"", shingle_words) for text in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return simhash_udf(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each input row's `doc_id`, `simhash`, and its group's minimum id as `component_id`.

    Fingerprints within Hamming distance `max_distance` share an edge, and each connected component
    is a group. Rows with a null id are matched like any other; a group with only null ids has a
    null `component_id`. Columns other than `doc_id` and `text` are ignored.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = members.groupBy("root").agg(
        *aliased_exprs(component_id="min(key.doc_id)")
    )
    return null_safe_join(members, component_ids, ["root"]).select(
        "key.doc_id", "simhash", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group, preserving all columns.

    Rows with the same id and text are deduplicated. Texts are shuffled once.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    retained_keys = keep_first(
        members, ["root"], ["key.doc_id", "key.text_hash"]
    ).select("key")
    unique_docs = keep_first(
        docs.selectExpr(f"{_ROW_KEY} AS key", "struct(*) AS doc"), ["key"], ["key"]
    )
    return unique_docs.join(retained_keys, "key").select("doc.*")


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, slice_rows: int = 2048
) -> DataFrame:
    """Return the `connected_components` of distinct `simhash` values within `max_distance` bits.

    A cell with more than `slice_rows` points is skewed, typically by a large near-duplicate group.
    Each of its slices is self-joined first, which already connects most of such a group. Only the
    points left outside the cell's largest component are then compared with the other slices.
    """
    if not 0 <= max_distance <= SEGMENTS - 2:
        raise ValueError(
            f"max_distance must be from 0 to {SEGMENTS - 2}, not {max_distance}"
        )
    grid_masks = ", ".join(
        f"{mask}L" for mask in select_grid_masks(fingerprints.count(), max_distance)
    )
    points = (
        fingerprints.selectExpr("simhash", f"{_unary_embedding('simhash')} AS counts")
        .selectExpr("*", f"explode(array({grid_masks})) AS grid")
        .selectExpr("simhash", "counts", "xxhash64(grid, counts & grid) AS cell")
    )
    cells = points.groupBy("cell").agg(
        *aliased_exprs(slices=f"ceil(count(*) / {slice_rows})")
    )
    skewed_cells = materialize_as_parquet(cells.filter("slices > 1"))
    slices = null_safe_join(points, skewed_cells, ["cell"], "left").selectExpr(
        f"xxhash64(cell, {_slice_id_expr('slices')}) AS tile", "counts", "simhash"
    )
    roots = connected_components(_find_spanning_edges(slices, max_distance))
    if not has_rows(skewed_cells):
        return roots
    skewed_points = materialize_as_parquet(
        _with_roots(null_safe_join(points, skewed_cells, ["cell"], "left_semi"), roots)
    )
    cross_slice_edges = _find_spanning_edges(
        _build_comparison_tiles(skewed_points, slice_rows), max_distance
    )
    return connected_components(roots.union(cross_slice_edges))


def _slice_id_expr(num_slices: str) -> str:
    return f"pmod(xxhash64(cell, simhash), {num_slices})"


def _build_comparison_tiles(skewed_points: DataFrame, slice_rows: int) -> DataFrame:
    """Pair each slice of points outside a cell's largest component with every slice of the cell."""
    cells = (
        skewed_points.groupBy("cell", "root")
        .count()
        .groupBy("cell")
        .agg(
            *aliased_exprs(
                largest="max(struct(count, root)).root",
                settled=f"ceil(max(count) / {slice_rows})",
                loose=f"ceil((sum(count) - max(count)) / {slice_rows})",
            )
        )
    )
    slice_id = f"if(root = largest, loose + {_slice_id_expr('settled')}, {_slice_id_expr('loose')})"
    paired_slice_ids = "sequence(0, if(root = largest, loose, loose + settled) - 1)"
    tile_id = "xxhash64(cell, least(own, other), greatest(own, other))"
    return (
        null_safe_join(skewed_points, cells.filter("loose > 0"), ["cell"])
        .selectExpr("*", f"{slice_id} AS own", f"explode({paired_slice_ids}) AS other")
        .selectExpr(f"{tile_id} AS tile", "counts", "simhash", "root")
    )


def _find_spanning_edges(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Return the edges of a spanning forest of each tile's near-duplicate graph.

    The input starts with `tile`, `counts` and `simhash`. Its last column supplies the node ids.
    """
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", F.bit_count("counts"))
        .mapInArrow(partial(_link_tiles, max_distance), "node bigint, parent bigint")
    )


def select_grid_masks(num_points: int, max_distance: int) -> list[int]:
    """Return the lowest-cost set of grids for `num_points`, each as a bitmask of its segments."""
    collision_prob = math.comb(2 * SEGMENT_BITS, SEGMENT_BITS) / 4**SEGMENT_BITS

    def estimate_cost(num_bands: int) -> float:
        points_per_cell = num_points * collision_prob ** (
            SEGMENTS * (1 - max_distance / num_bands)
        )
        return math.comb(num_bands, max_distance) * (
            COMPARISONS_PER_SHUFFLE + points_per_cell / 2
        )

    # Start from two-band grids, so that no extra band multiplies the grid count by much over two.
    best_num_bands = min(range(max_distance + 2, SEGMENTS + 1), key=estimate_cost)
    segment_masks = [_SEGMENT_MASK << shift for shift in range(0, 64, SEGMENT_BITS)]
    band_masks = [
        sum(segment_masks[band::best_num_bands]) for band in range(best_num_bands)
    ]
    grid_masks = [
        sum(bands) for bands in combinations(band_masks, best_num_bands - max_distance)
    ]
    return np.array(grid_masks, np.uint64).view(np.int64).tolist()


def _unary_embedding(bits: str) -> str:
    """Encode each segment's bit count in unary, so Manhattan distance is the popcount of an XOR."""
    return " | ".join(
        f"(((1L << bit_count(({bits} >>> {shift}) & {_SEGMENT_MASK})) - 1) << {shift})"
        for shift in range(0, 64, SEGMENT_BITS)
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key` and `simhash`, with its component's minimum fingerprint as `root`."""
    set_default_batch_size(docs.sparkSession)
    fingerprint = simhash(F.col("text"), shingle_words).alias("simhash")
    hashed_docs = materialize_as_parquet(
        docs.select(F.expr(f"{_ROW_KEY} AS key"), fingerprint)
    )
    distinct_hashes = materialize_as_parquet(hashed_docs.select("simhash").distinct())
    return _with_roots(hashed_docs, cluster_fingerprints(distinct_hashes, max_distance))


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = null_safe_join(df, roots.toDF("simhash", "root"), ["simhash"], "left")
    return joined.withColumn("root", F.coalesce("root", "simhash"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    digests = map(xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    for chunk in batched(digests, 50_000):
        bits = np.unpackbits(np.frombuffer(b"".join(chunk), np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(chunk)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def _link_tiles(max_distance: int, batches: Batches) -> Batches:
    """Yield each tile's spanning edges, skipping pairs whose popcount gap exceeds `max_distance`."""
    for batch in align_batches_to_key(batches, "tile"):
        tile_ids, counts, hashes = (
            column.to_numpy().view(np.uint64) for column in batch.columns[:3]
        )
        tile_idx = np.cumsum(np.append(False, tile_ids[1:] != tile_ids[:-1]))
        sort_key = 128 * tile_idx + np.bitwise_count(counts)
        left = np.arange(len(batch))
        window_sizes = (
            np.searchsorted(sort_key, sort_key + max_distance, side="right") - left
        )
        forest = UnionFind(len(batch))
        for offset in range(1, window_sizes.max()):
            left = left[window_sizes[left] > offset]
            candidates = left[
                np.bitwise_count(counts[left] ^ counts[left + offset]) <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(hashes[candidates] ^ hashes[candidates + offset])
                <= max_distance
            ]
            forest.unite(matches, matches + offset)
        yield pa.record_batch(forest.links(batch.columns[-1].to_numpy()))
