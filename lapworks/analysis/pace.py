"""Pace analysis: fastest laps, ideal laps, lap time statistics, trap speeds and lap records."""

from pyspark.sql import DataFrame

from lapworks.functions.clauses import PRECEDING_ROWS_FRAME, aliased_exprs, over
from lapworks.functions.numbers import nanos_to_seconds, total
from lapworks.functions.racing import IS_RACE
from lapworks.ingest.schedule import with_venue
from lapworks.keys import CAR_KEYS, ROUND_KEYS, SESSION_KEYS
from lapworks.operators.joins import with_group_aggregates
from lapworks.operators.ordering import keep_first, top_n_per_group
from lapworks.schemas import SECTOR_TIMES, SPEED_TRAPS


def fastest_laps(laps: DataFrame) -> DataFrame:
    """Return each car's fastest lap among those flagged as a personal best in the timing data."""
    personal_bests = laps.filter("is_personal_best AND lap_time IS NOT NULL")
    return keep_first(personal_bests, CAR_KEYS, ["lap_time", "lap_number"]).selectExpr(
        *CAR_KEYS,
        "driver",
        "team",
        "lap_number",
        "lap_time",
        "session_time",
        *SECTOR_TIMES,
        "speed_st",
        "tyre_compound",
        "tyre_life",
    )


def with_gap_to_best(best_laps: DataFrame) -> DataFrame:
    """Add `gap_to_best`, the time difference between each lap and the session's fastest."""
    with_session_best = with_group_aggregates(
        best_laps, SESSION_KEYS, best="min(lap_time)"
    )
    return with_session_best.selectExpr(
        *best_laps.columns, "try_subtract(lap_time, best) AS gap_to_best"
    )


def compute_ideal_laps(laps: DataFrame) -> DataFrame:
    """Compute the ideal lap per car and per session by summing the best time in each sector."""
    sector_cols = {
        f"best_sector{number}": name for number, name in enumerate(SECTOR_TIMES, 1)
    }
    best_time_exprs = {
        alias: f"min({time_col}) FILTER (WHERE {time_col} > 0)"
        for alias, time_col in {**sector_cols, "best_lap": "lap_time"}.items()
    }
    ideal_laps = (
        laps.filter("is_deleted IS NOT TRUE")
        .groupBy(*CAR_KEYS)
        .agg(*aliased_exprs(**best_time_exprs))
        .selectExpr("*", f"{total(sector_cols)} AS ideal_time")
        .selectExpr("*", "best_lap - ideal_time AS time_left")
    )
    session_ideal_expr = total(f"min({alias})" for alias in sector_cols)
    return with_group_aggregates(
        ideal_laps, SESSION_KEYS, session_ideal=session_ideal_expr
    )


def compute_pace_stats(laps: DataFrame) -> DataFrame:
    """Compute each car's clean-lap median, mean, stddev and ratio to the session's best median."""
    agg_exprs = aliased_exprs(
        clean_laps="count(*)",
        median_s=nanos_to_seconds("median(lap_time)"),
        mean_s=nanos_to_seconds("avg(lap_time)"),
        stddev_s=nanos_to_seconds("stddev_samp(lap_time)"),
    )
    car_stats = laps.filter("is_clean").groupBy(*CAR_KEYS).agg(*agg_exprs)
    with_session_best = with_group_aggregates(
        car_stats, SESSION_KEYS, best="min(median_s)"
    )
    return with_session_best.selectExpr(
        *car_stats.columns, "median_s / best AS pace_ratio"
    )


def get_speed_trap_leaders(laps: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` fastest cars per session and speed trap."""
    top_speed_exprs = ", ".join(f"""struct('{trap}' AS trap,
            max(struct({trap} AS top_speed, ~lap_number AS earliness, lap_number, driver, team))
                FILTER (WHERE {trap} IS NOT NULL) AS best)""" for trap in SPEED_TRAPS)
    top_speeds = (
        laps.groupBy(*CAR_KEYS)
        .agg(*aliased_exprs(bests=f"array({top_speed_exprs})"))
        .selectExpr(*CAR_KEYS, "inline(bests)")
        .filter("best IS NOT NULL")
        .selectExpr(*CAR_KEYS, "trap", "best.*")
    )
    leaders = top_n_per_group(
        top_speeds, [*SESSION_KEYS, "trap"], ["top_speed DESC", "driver_number"], top_n
    )
    return leaders.selectExpr(
        *SESSION_KEYS,
        "trap",
        "row_order",
        "driver_number",
        "driver",
        "team",
        "lap_number",
        "top_speed",
    )


def build_lap_record_history(laps: DataFrame, completed_rounds: DataFrame) -> DataFrame:
    """Build the chronological history of race lap records per series and venue."""
    venue_keys = ["series_id", "venue"]
    order_by = ["event_ts", "season", "round_number"]
    clean_laps = laps.filter(f"{IS_RACE} AND is_clean")
    best_laps = keep_first(
        clean_laps, ROUND_KEYS, ["lap_time", "driver_number", "lap_number"]
    )
    return (
        best_laps.join(
            with_venue(completed_rounds).selectExpr(*ROUND_KEYS, "venue", "event_ts"),
            ROUND_KEYS,
        )
        .selectExpr(
            "*",
            f"min(lap_time) {over(venue_keys, order_by, PRECEDING_ROWS_FRAME)} AS old_record",
        )
        .filter("old_record IS NULL OR lap_time < old_record")
        .selectExpr(
            *ROUND_KEYS,
            "venue",
            "event_ts",
            "driver_number",
            "driver",
            "lap_number",
            "lap_time",
            "old_record - lap_time AS improvement",
            f"lead(lap_time) {over(venue_keys, order_by)} IS NULL AS is_current",
        )
    )
