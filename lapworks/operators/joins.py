"""Joins on nullable or heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapworks.functions.clauses import aliased_exprs
from lapworks.workspace import checkpoint

# Maximum number of keys to broadcast for a semi-join filter.
MAX_BROADCAST_KEYS = 200_000


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Join `left` and `right` on `join_keys` using null-safe equality.

    Use this wherever a key may be skewed. Adaptive query execution splits a skewed join only if
    both sides come directly from a shuffle, which is not true of a plain join to an aggregate on
    the same key. Null-safe keys always get their own shuffles. No broadcast hint is set; Spark
    broadcasts automatically when a side is small enough.
    """
    key_aliases = {name: f"_other_{name}" for name in join_keys}
    key_conditions = [f"{name} <=> {alias}" for name, alias in key_aliases.items()]
    join_condition = F.expr(" AND ".join([*key_conditions, f"({condition})"]))
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Filter `df` to the keys in `keys_df` during the scan, if they are few enough to broadcast.

    Otherwise `df` is returned unchanged, so this is only an optimisation and a later join must
    enforce the filter. `keys_df` is counted, so it should be materialised.
    """
    if keys_df.count() > MAX_BROADCAST_KEYS:
        return df
    return null_safe_join(
        df, F.broadcast(keys_df.selectExpr(*join_keys)), join_keys, "left_semi"
    )


def with_group_aggregates(
    df: DataFrame, group_cols: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add group aggregates to each row with a join, as a window would put each group in one task."""
    df = checkpoint(df)
    return null_safe_join(
        df, df.groupBy(*group_cols).agg(*aliased_exprs(**aggregates)), group_cols
    )
