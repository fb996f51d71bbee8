"""Session results computed with the corrected rules, from one row per car and lap.

Sprints are scored in full, each car has one row per session regardless of team changes, and no
position is used as a sentinel value for retirement.
"""

from pyspark.sql import DataFrame

from lapworks.functions.clauses import aliased_exprs
from lapworks.functions.numbers import truncated
from lapworks.functions.racing import (
    FASTEST_DRIVER_NUMBER,
    IS_SCORING_SESSION,
    points_for,
)
from lapworks.keys import CAR_KEYS, SESSION_TYPE_KEYS, SESSION_KEYS
from lapworks.operators.joins import null_safe_join, with_group_aggregates
from lapworks.workspace import checkpoint

# Aggregate that selects the lap with the latest session time. Ties go to the highest lap number.
LAST_LAP = f"""max(struct(
    session_time, lap_number, driver, team, {truncated("track_position")} AS place))"""

_OUTCOME = """CASE
    WHEN place IS NOT NULL THEN 'CLASSIFIED'
    WHEN personal_best IS NOT NULL THEN 'DNF'
    ELSE 'DNS' END"""


def aggregate_car_laps(laps: DataFrame) -> DataFrame:
    """Aggregate to one row per car with its lap count, best time and last lap by session time."""
    return (
        laps.groupBy(*CAR_KEYS)
        .agg(
            *aliased_exprs(
                last=LAST_LAP, lap_count="count(*)", personal_best="min(lap_time)"
            )
        )
        .selectExpr(*CAR_KEYS, "last.*", "lap_count", "personal_best")
    )


def compute_car_results(laps: DataFrame) -> DataFrame:
    """Compute the position, outcome and points of each car with laps in a race or sprint."""
    return aggregate_car_laps(laps.filter(IS_SCORING_SESSION)).selectExpr(
        "*", f"{_OUTCOME} AS outcome", f"{points_for('place')} AS points"
    )


def with_fastest_lap_flag(cars: DataFrame) -> DataFrame:
    """Flag the single car in each session with the lowest non-null `personal_best`, if any."""
    with_fastest = with_group_aggregates(
        cars, SESSION_KEYS, fastest=FASTEST_DRIVER_NUMBER
    )
    return with_fastest.selectExpr(
        *cars.columns, "driver_number <=> fastest AS is_fastest_lap"
    )


def classify_sessions(laps: DataFrame) -> DataFrame:
    """Extend `compute_car_results` with DNS rows for the season's cars that missed a session."""
    results = checkpoint(compute_car_results(laps))
    sessions = results.groupBy(*SESSION_KEYS).agg(
        *aliased_exprs(fastest=FASTEST_DRIVER_NUMBER)
    )
    entrants = results.groupBy(*SESSION_TYPE_KEYS, "driver_number").agg(
        *aliased_exprs(debut="min(struct(round_number, driver, team))")
    )
    return (
        null_safe_join(entrants, sessions, SESSION_TYPE_KEYS)
        .join(results, CAR_KEYS, "left")
        .selectExpr(
            *CAR_KEYS,
            "lap_count IS NOT NULL AS has_laps",
            "if(lap_count IS NULL, debut.driver, driver) AS driver",
            "if(lap_count IS NULL, debut.team, team) AS team",
            "coalesce(lap_number, 0) AS lap_number",
            "place",
            "coalesce(outcome, 'DNS') AS outcome",
            "coalesce(points, 0) AS points",
            "personal_best",
            "driver_number <=> fastest AS is_fastest_lap",
        )
    )
