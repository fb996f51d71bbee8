"""Driver and team championship standings, aggregated from session reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lapworks.functions.clauses import aliased_exprs
from lapworks.keys import CHAMPIONSHIP_KEYS, ENTRANT_KEYS
from lapworks.operators.ordering import with_row_number

BY_POINTS = ("points DESC", "driver_number")


def compute_driver_totals(reports: DataFrame) -> DataFrame:
    """Sum points per car number, with the first non-null driver and team in report order."""
    report_order = "struct(round_number, session_type, row_order)"
    first_non_null_exprs = {
        name: f"min_by({name}, {report_order}) FILTER (WHERE {name} IS NOT NULL)"
        for name in ("driver", "team")
    }
    return reports.groupBy(*ENTRANT_KEYS).agg(
        *aliased_exprs(**first_non_null_exprs, points="sum(points)")
    )


def with_championship_rank(
    totals: DataFrame, order_by: Sequence[str] = BY_POINTS, name: str = "row_order"
) -> DataFrame:
    """Add a 1-based row number per championship. By default, ties go to the lower car number."""
    return with_row_number(totals, CHAMPIONSHIP_KEYS, order_by, name)


def rank_drivers(reports: DataFrame) -> DataFrame:
    """Rank drivers by total points within each championship."""
    return with_championship_rank(compute_driver_totals(reports))


def rank_teams(driver_standings: DataFrame) -> DataFrame:
    """Rank teams under the classic rule: a driver's total is credited to their first team."""
    totals = (
        driver_standings.filter("team IS NOT NULL")
        .groupBy(*CHAMPIONSHIP_KEYS, "team")
        .agg(*aliased_exprs(points="sum(points)"))
    )
    return with_championship_rank(totals, ["points DESC", "team"])
