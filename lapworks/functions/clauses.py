"""Helpers for building projections, aggregations and windows from SQL strings.

A sort order is a list of terms such as `["points DESC", "team"]`. Nulls always sort last.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def aliased_exprs(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument.

    Example: `agg(*aliased_exprs(wins="count_if(place = 1)"))`.
    """
    return [F.expr(f"{sql} AS `{alias}`") for alias, sql in expressions.items()]


def over(
    partition_cols: Sequence[str], sort_order: Sequence[str] = (), frame: str = ""
) -> str:
    """Build an OVER clause. Each partition runs in one task, so partition size must be bounded."""
    order_by = (
        "ORDER BY " + ", ".join(f"{term} NULLS LAST" for term in sort_order)
        if sort_order
        else ""
    )
    return f"OVER (PARTITION BY {', '.join(partition_cols)} {order_by} {frame})"


def sort_columns(sort_order: Sequence[str]) -> list[Column]:
    """Convert a sort order to columns for `orderBy` and `repartitionByRange`."""
    return [
        (
            F.expr(term.removesuffix(" DESC")).desc_nulls_last()
            if term.endswith(" DESC")
            else F.expr(term).asc_nulls_last()
        )
        for term in sort_order
    ]


def all_present(expressions: Iterable[str]) -> str:
    """Build a predicate that is true when all expressions are non-null."""
    return "(" + " AND ".join(f"{expr} IS NOT NULL" for expr in expressions) + ")"
