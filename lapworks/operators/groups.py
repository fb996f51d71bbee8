"""Detection and handling of groups that are too large for a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from lapworks.operators.joins import null_safe_join
from lapworks.workspace import checkpoint, materialize_as_parquet

MAX_GROUP_ROWS_SETTING = "spark.lapworks.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LargeGroups:
    """The keys whose row count exceeds `spark.lapworks.maxGroupRows`, or None if there are none.

    One instance can be reused across a job: a key that is not large in the job's input cannot
    contain a large group in any table derived by filtering or aggregating those rows.
    """

    keys: DataFrame | None

    @classmethod
    def among(cls, df: DataFrame, key_cols: Sequence[str]) -> Self:
        """Find the large groups by counting rows per key. Reads only `key_cols`."""
        max_rows = int(
            df.sparkSession.conf.get(
                MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)
            )
        )
        large_keys = (
            df.groupBy(*key_cols).count().filter(f"count > {max_rows}").drop("count")
        )
        return cls(None if large_keys.isEmpty() else materialize_as_parquet(large_keys))


def split_large_groups(
    df: DataFrame, group_cols: Sequence[str], known: LargeGroups | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into small-group and large-group rows. The latter is None if no group is large.

    If `known` is omitted, `df` is checkpointed and counted. That is fine for car or driver tables;
    for laps, compute `known` from the job's input instead.
    """
    if known is None:
        df = checkpoint(df)
        known = LargeGroups.among(df, group_cols)
    if known.keys is None:
        return df, None
    join_keys = known.keys.columns
    return null_safe_join(df, known.keys, join_keys, "left_anti"), null_safe_join(
        df, known.keys, join_keys, "left_semi"
    )


def transform_by_group_size(
    df: DataFrame,
    group_cols: Sequence[str],
    *,
    ordinary: Transform,
    large: Transform,
    known: LargeGroups | None = None,
) -> DataFrame:
    """Apply `ordinary` to groups that fit in one task and its distributed equivalent `large` to the rest."""
    small_groups_df, large_groups_df = split_large_groups(df, group_cols, known)
    result = ordinary(small_groups_df)
    return (
        result
        if large_groups_df is None
        else result.unionByName(large(large_groups_df))
    )
