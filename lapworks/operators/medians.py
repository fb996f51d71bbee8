"""Exact medians within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lapworks.functions.clauses import aliased_exprs, over
from lapworks.operators.groups import LargeGroups, transform_by_group_size
from lapworks.operators.joins import null_safe_join
from lapworks.operators.ordering import SortedGroups
from lapworks.workspace import materialize_as_parquet


def with_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    large_groups: LargeGroups | None = None,
    **value_exprs: str,
) -> DataFrame:
    """Add the exact per-group median of each expression as a column named after its keyword.

    For an even count, the median is the mean of the two middle values. An expression may reference
    medians defined before it, for example to compute a median absolute deviation.
    """

    def add_window_medians(subset_df: DataFrame) -> DataFrame:
        for output_col, value_expr in value_exprs.items():
            subset_df = subset_df.selectExpr(
                "*", f"median({value_expr}) {over(group_cols)} AS {output_col}"
            )
        return subset_df

    def add_distributed_medians(subset_df: DataFrame) -> DataFrame:
        for output_col, value_expr in value_exprs.items():
            medians = materialize_as_parquet(
                _median_from_counts(subset_df, group_cols, value_expr, output_col)
            )
            subset_df = null_safe_join(subset_df, medians, group_cols, "left")
        return subset_df

    return transform_by_group_size(
        df,
        group_cols,
        ordinary=add_window_medians,
        large=add_distributed_medians,
        known=large_groups,
    )


def _median_from_counts(
    df: DataFrame, group_cols: Sequence[str], value_expr: str, output_col: str
) -> DataFrame:
    """Compute each group's median, locating the middle values from cumulative value counts."""
    values = df.selectExpr(*group_cols, f"{value_expr} AS value").filter(
        "value IS NOT NULL"
    )
    value_counts = values.groupBy(*group_cols, "value").count()
    return (
        SortedGroups.of(value_counts, group_cols, ["value"])
        .with_totals(before={"smaller": "sum(count)"}, overall={"total": "sum(count)"})
        .rows.filter("total BETWEEN 2 * smaller AND 2 * (smaller + count)")
        .groupBy(*group_cols)
        .agg(*aliased_exprs(**{output_col: "avg(value)"}))
    )
