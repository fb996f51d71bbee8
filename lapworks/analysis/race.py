"""Race analysis: running order, lead changes, undercuts and caution periods.

Passing `large_rounds` avoids materializing and counting the laps to detect oversized rounds.
"""

from pyspark.sql import DataFrame

from lapworks.functions.clauses import aliased_exprs, over
from lapworks.functions.racing import (
    IS_RACE,
    IS_SCORING_SESSION,
    UNDER_CAUTION,
    UNDER_RED_FLAG,
)
from lapworks.keys import CAR_KEYS, LAP_KEYS, ROUND_KEYS, SESSION_KEYS
from lapworks.operators.groups import LargeGroups
from lapworks.operators.intervals import with_run_number
from lapworks.operators.ordering import SortedGroups, keep_first
from lapworks.workspace import materialize_as_parquet

# Sort key: the time a car crossed the line, with ties broken by the lower driver number.
_LINE_CROSSING_ORDER = "struct(session_time, driver_number)"


def running_order(
    laps: DataFrame, large_rounds: LargeGroups | None = None
) -> DataFrame:
    """Compute the running order and gaps at the end of each lap, based only on session time."""
    timed_laps = laps.filter("session_time IS NOT NULL").selectExpr(
        *LAP_KEYS, "session_time"
    )
    preceding_aggs = {
        "cars": "count(*)",
        "lead_time": "min(session_time)",
        "ahead": f"max({_LINE_CROSSING_ORDER})",
    }
    return (
        SortedGroups.of(
            timed_laps,
            [*SESSION_KEYS, "lap_number"],
            ["session_time", "driver_number"],
            large_rounds,
        )
        .with_totals(before=preceding_aggs)
        .rows.selectExpr(
            *LAP_KEYS,
            "cars + 1 AS running_order",
            "try_subtract(session_time, coalesce(lead_time, session_time)) AS gap_to_leader",
            "ahead.driver_number AS ahead_number",
            "try_subtract(session_time, ahead.session_time) AS gap_ahead",
        )
    )


def build_lap_chart(
    laps: DataFrame, large_rounds: LargeGroups | None = None
) -> DataFrame:
    """Return the running order of races and sprints, with places gained since the previous lap."""
    lap_window = over(CAR_KEYS, ["lap_number"])
    is_consecutive = f"lag(lap_number) {lap_window} + 1 = lap_number"
    return running_order(laps.filter(IS_SCORING_SESSION), large_rounds).selectExpr(
        "*",
        f"if({is_consecutive}, lag(running_order) {lap_window} - running_order, NULL) AS places_gained",
    )


def find_lead_intervals(laps: DataFrame) -> DataFrame:
    """Find each leader's lap ranges per race and sprint. The first car to finish a lap leads it."""
    timed_laps = laps.filter(f"{IS_SCORING_SESSION} AND session_time IS NOT NULL")
    leaders = keep_first(
        timed_laps, [*SESSION_KEYS, "lap_number"], ["session_time", "driver_number"]
    )
    leader_changed = (
        f"NOT driver_number <=> lag(driver_number) {over(SESSION_KEYS, ['lap_number'])}"
    )
    return (
        with_run_number(
            leaders, SESSION_KEYS, ["lap_number"], leader_changed, "spell_number"
        )
        .groupBy(*SESSION_KEYS, "spell_number", "driver_number")
        .agg(
            *aliased_exprs(
                first_lap="min(lap_number)",
                last_lap="max(lap_number)",
                laps_led="count(*)",
            )
        )
    )


def find_undercuts(laps: DataFrame, max_response_laps: int = 3) -> DataFrame:
    """Find pit stops made up to `max_response_laps` laps before the car ahead pitted.

    The outcome is determined by which car was ahead at the end of the rival's out-lap.
    """
    laps = materialize_as_parquet(
        laps.filter(IS_RACE).selectExpr(
            *LAP_KEYS, "session_time", "pit_in_time IS NOT NULL AS pitted"
        )
    )
    stops = laps.filter("pitted").selectExpr(*LAP_KEYS)
    rivals_ahead = running_order(laps, LargeGroups.among(laps, ROUND_KEYS)).selectExpr(
        *CAR_KEYS,
        "lap_number + 1 AS lap_number",
        "ahead_number AS rival_number",
        "gap_ahead AS gap_before",
    )
    # Map each pit lap and the laps shortly before it to the car's next stop, then drop pit laps.
    rival_stops = (
        stops.selectExpr(
            *SESSION_KEYS,
            "driver_number AS rival_number",
            "lap_number AS rival_lap",
            f"explode(sequence(try_subtract(lap_number, {max_response_laps}), lap_number)) AS lap_number",
        )
        .groupBy(*SESSION_KEYS, "rival_number", "lap_number")
        .agg(*aliased_exprs(rival_lap="min(rival_lap)"))
        .filter("rival_lap > lap_number")
    )
    attempts = stops.join(rivals_ahead, LAP_KEYS).join(
        rival_stops, [*SESSION_KEYS, "rival_number", "lap_number"]
    )

    for number_col, crossing_col in (
        ("driver_number", "own"),
        ("rival_number", "theirs"),
    ):
        out_laps = laps.filter("session_time IS NOT NULL").selectExpr(
            *SESSION_KEYS,
            f"driver_number AS {number_col}",
            "try_subtract(lap_number, 1) AS rival_lap",
            f"{_LINE_CROSSING_ORDER} AS {crossing_col}",
        )
        attempts = attempts.join(
            out_laps, [*SESSION_KEYS, number_col, "rival_lap"], "left"
        )
    outcome_expr = """CASE
        WHEN own < theirs THEN 'ahead' WHEN own > theirs THEN 'behind' ELSE 'unknown' END"""
    return attempts.selectExpr(
        *ROUND_KEYS,
        "driver_number",
        "lap_number",
        "rival_number",
        "rival_lap",
        "gap_before",
        f"{outcome_expr} AS outcome",
    )


def find_caution_periods(
    laps: DataFrame, large_rounds: LargeGroups | None = None
) -> DataFrame:
    """Merge all cars' overlapping or adjacent safety car and red flag laps into caution periods."""
    intervals = laps.filter(
        f"{UNDER_CAUTION} AND lap_time > 0 AND session_time IS NOT NULL"
    ).selectExpr(
        *LAP_KEYS,
        "try_subtract(session_time, lap_time) AS exact_start",
        f"coalesce(exact_start, {-(2**63)}L) AS start_time",
        "session_time AS end_time",
        f"{UNDER_RED_FLAG} AS is_red",
    )
    # An interval starts a new period if it begins after all earlier intervals have ended.
    new_period_flag = "int(reach IS NULL OR start_time > reach)"
    return (
        SortedGroups.of(
            intervals,
            SESSION_KEYS,
            ["start_time", "driver_number", "lap_number"],
            large_rounds,
        )
        .with_totals(before={"reach": "max(end_time)"})
        .with_totals(before={"opened": f"sum({new_period_flag})"})
        .rows.selectExpr("*", f"opened + {new_period_flag} AS period_number")
        .groupBy(*SESSION_KEYS, "period_number")
        .agg(
            *aliased_exprs(
                start_time="if(every(exact_start IS NOT NULL), min(start_time), NULL)",
                end_time="max(end_time)",
                lap_count="count(*)",
                cars="count(DISTINCT driver_number)",
                has_red_flag="any(is_red)",
            )
        )
    )
