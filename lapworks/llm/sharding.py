"""Split a corpus into shards that are balanced by row count and stratified by source.

Each source's rows are shuffled and spaced evenly between 0 and 1. Sorting by this fractional rank
interleaves the sources proportionally, so any contiguous range matches the corpus's source
distribution. Each shard is one such range. Implemented using only SQL functions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lapworks.llm.shuffling import lot, with_shuffle_key, with_rank


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, content: Sequence[str] = ("text",)
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, both zero-based and contiguous.

    Shard sizes differ by at most one row. The result depends on `doc_id`, `source`, the `content`
    columns and the seed, but not on input partitioning. Nulls are treated as regular values.
    Duplicate rows and identical texts each get their own slot and are not colocated. Existing
    `shard` and `slot` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError(f"shards must be positive, not {num_shards}")
    keyed_docs = with_shuffle_key(docs.drop("shard", "slot"), seed, content)
    # Give each source its own offset so that small sources don't all cluster at the midpoint.
    ranked = with_rank(keyed_docs, "source", "lot", ["tie"]).selectExpr(
        "doc", "source", f"(rank + {lot(seed, 'source')}) / peers AS fraction"
    )
    return with_rank(ranked, "int(NULL)", "fraction", ["source"]).selectExpr(
        "doc.*",
        f"int(rank * {num_shards} div peers) AS shard",
        f"rank * {num_shards} % peers div {num_shards} AS slot",
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new `shard=<n>` directory per shard. File name order matches slot order."""
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
