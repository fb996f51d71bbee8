"""Deduplication, top-N, row numbers, ranks and running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapworks.functions.clauses import (
    PRECEDING_ROWS_FRAME,
    aliased_exprs,
    over,
    sort_columns,
)
from lapworks.operators.groups import LargeGroups, split_large_groups
from lapworks.operators.joins import null_safe_join
from lapworks.workspace import checkpoint

# Supported aggregate -> (aggregate that merges partial results, SQL template that combines two).
_AGGREGATE_MERGE_RULES = {
    "count": ("sum", "coalesce({}, 0) + coalesce({}, 0)"),
    "sum": ("sum", "coalesce({}, 0) + coalesce({}, 0)"),
    "min": ("min", "least({}, {})"),
    "max": ("max", "greatest({}, {})"),
}


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    n: int,
    output_col: str = "row_order",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1.

    Spark applies the limit in every input task before the shuffle, so even a very large group
    shuffles only `n` rows per task.
    """
    ranked_df = df.selectExpr(
        "*", f"row_number() {over(group_cols, order_by)} AS {output_col}"
    )
    return ranked_df.filter(f"{output_col} <= {n}").withColumn(
        output_col, F.expr(f"bigint({output_col})")
    )


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key. Unlike `dropDuplicates`, this keeps the first row by `order_by`."""
    ranked_df = df.selectExpr("*", f"row_number() {over(key_cols, order_by)} AS _place")
    return ranked_df.filter("_place = 1").drop("_place")


@dataclass(frozen=True)
class SortedGroups:
    """Window aggregates that avoid processing a large group in a single task.

    Large groups are range-partitioned into consecutive slices. The window is evaluated within
    each slice, then merged with partial aggregates from the group's other slices. Small groups
    have a null slice ID and need only the window.
    """

    sliced: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    has_slices: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_by: Sequence[str],
        large_groups: LargeGroups | None = None,
    ) -> SortedGroups:
        """Range-partition the large groups in `df`. `order_by` must be unique within each group."""
        small_groups_df, large_groups_df = split_large_groups(
            df, group_cols, large_groups
        )
        sliced_df = small_groups_df.selectExpr("*", "int(NULL) AS _slice")
        if large_groups_df is not None:
            partitioned_df = large_groups_df.repartitionByRange(
                *sort_columns([*group_cols, *order_by])
            )
            # Range bounds are sampled, so checkpoint to give every consumer the same slice IDs.
            large_sliced_df = checkpoint(
                partitioned_df.selectExpr("*", "spark_partition_id() AS _slice")
            )
            sliced_df = sliced_df.unionByName(large_sliced_df)
        return cls(sliced_df, group_cols, order_by, large_groups_df is not None)

    @property
    def rows(self) -> DataFrame:
        """The rows with all aggregate columns added so far, without the slice ID."""
        return self.sliced.drop("_slice")

    def with_totals(
        self,
        *,
        before: Mapping[str, str] | None = None,
        overall: Mapping[str, str] | None = None,
        within: Sequence[str] = (),
    ) -> SortedGroups:
        """Add aggregates over the preceding rows (`before`) or the whole group (`overall`).

        Both map a column name to a count, sum, min or max expression. Counts and sums over an empty
        frame are 0. `within` subdivides the group by leading columns of the sort order.
        """
        group_cols = [*self.group, *within]
        before = before or {}
        aggregates = {**before, **(overall or {})}
        df = self.sliced
        if self.has_slices:
            # Safe to broadcast: only a slice's first and last group can span other slices, so
            # this side has at most two rows per shuffle partition.
            cross_slice_totals = F.broadcast(
                self._from_other_slices(group_cols, before, aggregates)
            )
            df = null_safe_join(df, cross_slice_totals, [*group_cols, "_slice"], "left")

        output_exprs = []
        for name, agg_expr in aggregates.items():
            _, combine_template = _AGGREGATE_MERGE_RULES[agg_expr.partition("(")[0]]
            if name in before:
                local_expr = f"{agg_expr} {over([*group_cols, '_slice'], self.order, PRECEDING_ROWS_FRAME)}"
            else:
                local_expr = f"{agg_expr} {over([*group_cols, '_slice'])}"
            cross_slice_expr = f"_carried_{name}" if self.has_slices else "NULL"
            output_exprs.append(
                f"{combine_template.format(local_expr, cross_slice_expr)} AS {name}"
            )
        return replace(self, sliced=df.selectExpr(*self.sliced.columns, *output_exprs))

    def _from_other_slices(
        self,
        group_cols: Sequence[str],
        before: Mapping[str, str],
        aggregates: Mapping[str, str],
    ) -> DataFrame:
        """For each slice of a multi-slice group, merge the other slices' partial aggregates."""
        preceding_window = over(group_cols, ["_slice"], PRECEDING_ROWS_FRAME)
        following_window = over(group_cols, ["_slice DESC"], PRECEDING_ROWS_FRAME)
        output_exprs = []
        for name, agg_expr in aggregates.items():
            merge_func, combine_template = _AGGREGATE_MERGE_RULES[
                agg_expr.partition("(")[0]
            ]
            cross_slice_expr = f"{merge_func}({name}) {preceding_window}"
            if name not in before:
                cross_slice_expr = combine_template.format(
                    cross_slice_expr, f"{merge_func}({name}) {following_window}"
                )
            output_exprs.append(f"{cross_slice_expr} AS _carried_{name}")
        return (
            self.sliced.filter("_slice IS NOT NULL")
            .groupBy(*group_cols, "_slice")
            .agg(*aliased_exprs(**aggregates))
            .selectExpr(
                *group_cols,
                "_slice",
                *output_exprs,
                f"count(*) {over(group_cols)} AS _slices",
            )
            .filter("_slices > 1")
            .drop("_slices")
        )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    output_col: str = "row_order",
) -> DataFrame:
    """Add a 1-based row number within each group."""
    sorted_groups = SortedGroups.of(df, group_cols, order_by).with_totals(
        before={output_col: "count(*)"}
    )
    return sorted_groups.rows.withColumn(output_col, F.expr(f"{output_col} + 1"))


def with_rank_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    rank_by: str,
    tiebreakers: Sequence[str],
    large_groups: LargeGroups | None = None,
) -> DataFrame:
    """Count the group's other rows ranked `ahead` of, tied with (`level`) and `behind` each row.

    This gives pairwise comparison counts without a self-join. `rank_by` is a single sort term.
    `tiebreakers` makes the order unique, so even a very large tie can be split across slices.
    """
    sorted_groups = (
        SortedGroups.of(df, group_cols, [rank_by, *tiebreakers], large_groups)
        .with_totals(before={"_earlier": "count(*)"}, overall={"_all": "count(*)"})
        .with_totals(
            before={"_earlier_tied": "count(*)"},
            overall={"_all_tied": "count(*)"},
            within=[rank_by.removesuffix(" DESC")],
        )
    )
    return sorted_groups.rows.selectExpr(
        *df.columns,
        "_earlier - _earlier_tied AS ahead",
        "_all_tied - 1 AS level",
        "_all - _all_tied - (_earlier - _earlier_tied) AS behind",
    )
