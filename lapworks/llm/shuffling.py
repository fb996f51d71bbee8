"""Seeded shuffling and exact ranking for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lapworks.functions.clauses import CUMULATIVE_FRAME, over
from lapworks.workspace import materialize_as_parquet

BUCKETS_PER_PARTITION = 4


def lot(seed: int, *exprs: str) -> str:
    """Build SQL that deterministically hashes the seed and `exprs` to a number in [0, 1)."""
    return f"(xxhash64({seed}L, {', '.join(exprs)}) >>> 11) / {float(1 << 53)}D"


def with_shuffle_key(docs: DataFrame, seed: int, content: Sequence[str]) -> DataFrame:
    """Wrap each row in a `doc` struct, with its `source`, shuffle key `lot` and tiebreaker `tie`.

    The shuffle key hashes both `doc_id` and the `content` columns, so rows with duplicate or
    null ids are distributed like any others.
    """
    return docs.selectExpr(
        "struct(*) AS doc",
        "source",
        f"{lot(seed, 'doc_id', *content)} AS lot",
        f"struct(doc_id, xxhash64({', '.join(content)}) AS content) AS tie",
    )


def with_rank(
    df: DataFrame, group_key: str, sort_key: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based `rank` within its group, and the group's row count as `peers`.

    Rows are ordered by `sort_key`, which must be between 0 and 1, then by `tiebreakers`. The key
    range is split into equal-width buckets, and a row's rank is its position in its bucket plus the
    row count of the preceding buckets. With uniform keys, each task handles only a small fraction
    of a large group. No sampling is involved, so retried tasks produce the same ranks.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_index = f"int({sort_key} * {BUCKETS_PER_PARTITION * num_partitions})"
    bucketed = df.selectExpr(
        "*", f"struct({group_key} AS owner, {bucket_index} AS number) AS bucket"
    )
    bucket_offsets = (
        bucketed.groupBy("bucket")
        .count()
        .selectExpr("*", "bucket.*")
        .selectExpr(
            "bucket",
            f"sum(count) {over(['owner'], ['number'], CUMULATIVE_FRAME)} - count AS earlier",
            f"sum(count) {over(['owner'])} AS peers",
        )
    )
    rank = f"earlier + row_number() {over(['bucket'], [sort_key, *tiebreakers])} - 1"
    joined = bucketed.join(materialize_as_parquet(bucket_offsets), "bucket")
    return joined.selectExpr(*df.columns, f"{rank} AS rank", "peers")
