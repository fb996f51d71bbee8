"""Approximate statistics over the full bronze table, computed in one pass with bounded memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lapworks.functions.clauses import aliased_exprs
from lapworks.functions.text import (
    normalise_code,
    normalise_code_or_default,
    strip_whitespace,
)

PERCENTILES = (5, 25, 50, 75, 95, 99)
# The relative rank error of a percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# A theta sketch of 2 ** 14 hashes is exact up to that count and has a standard error of 0.8% above.
_THETA_BITS = 14
# This many counters keeps the error in a frequent item's count below 0.05% of the total row count.
_TRACKED_ITEMS = 10_000


def estimate_lap_time_percentiles(
    bronze: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate lap time percentiles per season and tyre compound across all series."""
    quantiles = ", ".join(f"{pct / 100}D" for pct in percentiles)
    labels = ", ".join(map(str, percentiles))
    return (
        bronze.filter("lap_time > 0")
        .selectExpr(
            "season",
            f"{normalise_code_or_default('tyre_compound', 'UNKNOWN')} AS tyre_compound",
            "lap_time",
        )
        .groupBy("season", "tyre_compound")
        .agg(
            *aliased_exprs(
                lap_count="count(*)",
                times=f"percentile_approx(lap_time, array({quantiles}), {_QUANTILE_ACCURACY})",
            )
        )
        .selectExpr(
            "*", f"inline(arrays_zip(array({labels}), times)) AS (pct, lap_time)"
        )
        .selectExpr("season", "tyre_compound", "pct", "lap_count", "lap_time")
    )


def estimate_distinct_drivers_and_teams(bronze: DataFrame) -> DataFrame:
    """Estimate distinct drivers and teams per season, and merge the sketches for overall counts."""
    driver_expr = f"concat(series_id, ':', nullif({normalise_code('driver')}, ''))"
    team_expr = f"nullif({strip_whitespace('team')}, '')"
    sketch_inputs = {"drivers": driver_expr, "teams": team_expr}
    return (
        bronze.groupBy("season")
        .agg(
            *aliased_exprs(
                row_count="count(*)",
                **{
                    name: f"theta_sketch_agg({expr}, {_THETA_BITS})"
                    for name, expr in sketch_inputs.items()
                },
            )
        )
        .selectExpr("*", "explode(array(string(season), 'all')) AS season_label")
        .groupBy("season_label")
        .agg(
            *aliased_exprs(
                row_count="sum(row_count)",
                drivers=f"theta_sketch_estimate(theta_union_agg(drivers, {_THETA_BITS}))",
                teams=f"theta_sketch_estimate(theta_union_agg(teams, {_THETA_BITS}))",
            )
        )
    )


def find_frequent_teams(bronze: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return teams with at least `min_share` of all laps. May include teams slightly below it."""
    threshold = 0.75 * min_share
    top_k_expr = f"approx_top_k({strip_whitespace('team')}, {int(2 / min_share)}, {_TRACKED_ITEMS})"
    return (
        bronze.filter("team IS NOT NULL")
        .agg(*aliased_exprs(total_rows="count(*)", top=top_k_expr))
        .selectExpr("inline(top) AS (team, lap_estimate)", "total_rows")
        .filter(f"lap_estimate >= {threshold} * total_rows")
    )
