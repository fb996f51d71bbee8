"""Compute connected components of an edge list without collecting a component on one machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lapworks.functions.clauses import aliased_exprs
from lapworks.llm.batches import Batches, batch_by_size
from lapworks.operators.joins import null_safe_join
from lapworks.session import ship_module_by_value
from lapworks.sources.inputs import has_rows
from lapworks.workspace import materialize_as_parquet

ship_module_by_value(__name__)

# Approximate maximum number of edges that a task merges at a time.
LINKS_IN_MEMORY = 1_000_000


class UnionFind:
    """Union-find over `range(size)`. The root of each set is its smallest member."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of `left[i]` and `right[i]` for every i."""
        while (is_disjoint := self.root[left] != self.root[right]).any():
            left = self.root[left[is_disjoint]]
            right = self.root[right[is_disjoint]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents

    def links(self, names: np.ndarray) -> dict[str, np.ndarray]:
        """Return an edge from each non-root member to its root, using the node IDs in `names`."""
        members = np.flatnonzero(self.root != np.arange(len(self.root)))
        return {"node": names[members], "parent": names[self.root[members]]}


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `node` with its `root`, the smallest node in its connected component.

    `links` is an edge list with two non-null bigint columns. Roots get no row of their own. Each
    iteration moves every edge closer to its root and never adds edges, so a chain of length n
    converges in about log(n) iterations. High-degree nodes only go through a partial aggregation
    and joins whose skewed partitions adaptive query execution can split.
    """
    links = _merge_within_partitions(
        links.toDF("node", "parent").selectExpr("*", "true AS moved")
    )
    while has_rows(links.filter("moved")):
        links = _merge_within_partitions(_closer_to_roots(links))
    return links.selectExpr("node", "parent AS root").distinct()


def _closer_to_roots(links: DataFrame) -> DataFrame:
    """Run one pointer-jumping step.

    Each node is linked to the parent of its smallest parent, if there is one. Its other parents
    are linked to that smallest parent.
    """
    min_parents = links.groupBy("node").agg(*aliased_exprs(least="min(parent)"))
    joined = null_safe_join(links, min_parents, ["node"])
    return null_safe_join(
        joined, min_parents.toDF("parent", "grandparent"), ["parent"], "left"
    ).selectExpr(
        "if(parent = least, node, parent) AS node",
        "if(parent = least, coalesce(grandparent, parent), least) AS parent",
        "parent != least OR grandparent IS NOT NULL AS moved",
    )


def _merge_within_partitions(links: DataFrame) -> DataFrame:
    """Deduplicate and evenly repartition the edges, then run union-find within each partition."""
    num_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    deduplicated = links.groupBy("node", "parent").agg(
        *aliased_exprs(moved="bool_or(moved)")
    )
    partitioned = deduplicated.repartition(num_partitions)
    return materialize_as_parquet(
        partitioned.mapInArrow(_merge, "node bigint, parent bigint, moved boolean")
    )


def _merge(batches: Batches) -> Batches:
    for chunk in batch_by_size(batches, len, LINKS_IN_MEMORY):
        node, parent, moved = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        node_ids, endpoints = np.unique(np.stack([node, parent]), return_inverse=True)
        union_find = UnionFind(len(node_ids))
        union_find.unite(*endpoints.reshape(2, -1))
        merged = union_find.links(node_ids)
        yield pa.record_batch(
            {**merged, "moved": np.full(len(merged["node"]), moved.any())}
        )
