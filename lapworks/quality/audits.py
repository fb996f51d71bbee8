"""Data quality checks on cleaned laps, which must have one row per car and lap."""

from pyspark.sql import DataFrame

from lapworks.functions.clauses import PRECEDING_ROWS_FRAME, aliased_exprs, over
from lapworks.functions.numbers import truncated, widened
from lapworks.keys import CAR_KEYS, LAP_KEYS, SESSION_KEYS
from lapworks.operators.groups import LargeGroups
from lapworks.operators.joins import with_group_aggregates
from lapworks.operators.medians import with_medians
from lapworks.schemas import SECTOR_TIMES

SECTOR_TOLERANCE_NS = 1_000_000


def find_inconsistent_cars(laps: DataFrame) -> DataFrame:
    """Find cars with missing laps, non-increasing session times or sector/lap time mismatches."""
    previous_session_time = f"last(session_time, true) {over(CAR_KEYS, ['lap_number'], PRECEDING_ROWS_FRAME)}"
    sector_error = f"abs({' + '.join(map(widened, SECTOR_TIMES))} - lap_time)"
    return (
        laps.selectExpr(
            *LAP_KEYS,
            "session_time",
            f"{sector_error} > {SECTOR_TOLERANCE_NS} AS is_off",
        )
        .selectExpr("*", f"session_time <= {previous_session_time} AS is_stuck")
        .groupBy(*CAR_KEYS)
        .agg(
            *aliased_exprs(
                lap_count="count(*)",
                missing_laps="greatest(max(lap_number), 0) - count_if(lap_number > 0)",
                clock_faults="count_if(is_stuck)",
                sector_mismatches="count_if(is_off)",
            )
        )
        .filter("greatest(missing_laps, clock_faults, sector_mismatches) > 0")
    )


def find_outlier_laps(
    laps: DataFrame, large_groups: LargeGroups | None = None, mad_threshold: float = 5
) -> DataFrame:
    """Find clean laps over `mad_threshold` median absolute deviations from their session median."""
    laps_with_medians = with_medians(
        laps.filter("is_clean").selectExpr(*LAP_KEYS, "lap_time"),
        SESSION_KEYS,
        large_groups,
        median_time="lap_time",
        median_deviation="abs(lap_time - median_time)",
    )
    return laps_with_medians.filter(
        f"median_deviation > 0 AND abs(lap_time - median_time) > {mad_threshold} * median_deviation"
    ).selectExpr("*", "if(lap_time > median_time, 'slow', 'fast') AS direction")


def compare_with_official(results: DataFrame, official_results: DataFrame) -> DataFrame:
    """Reconcile each car's lap-derived and official positions, for sessions in both sources."""
    derived_positions = results.selectExpr(
        *CAR_KEYS, "place AS derived_place", "true AS in_laps"
    )
    official_positions = official_results.selectExpr(
        *CAR_KEYS,
        f"{truncated('finish_position')} AS official_place",
        "finish_status",
        "true AS in_results",
    )
    match_status_expr = """CASE
        WHEN in_results IS NULL THEN 'laps_only'
        WHEN in_laps IS NULL THEN 'results_only'
        WHEN derived_place <=> official_place THEN 'agree'
        ELSE 'differ' END"""
    joined_df = derived_positions.join(official_positions, CAR_KEYS, "full")
    return (
        with_group_aggregates(
            joined_df, SESSION_KEYS, has_both="any(in_laps) AND any(in_results)"
        )
        .filter("has_both")
        .selectExpr(
            *CAR_KEYS,
            "derived_place",
            "official_place",
            "finish_status",
            f"{match_status_expr} AS verdict",
        )
    )
