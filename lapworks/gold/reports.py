"""Build session reports under the classic rules, for all sessions of all championships at once.

A car's result is its position on its last lap. Every report lists the whole season's entries
for that session type, so an entry that was absent gets a stub row. Since an entry includes the
team, a driver who changed teams has a stub for the other team in every session.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapworks import schemas
from lapworks.functions.clauses import aliased_exprs
from lapworks.functions.numbers import truncated
from lapworks.functions.racing import (
    FASTEST_DRIVER_NUMBER,
    points_for,
    normalise_session_type,
)
from lapworks.keys import (
    CAR_KEYS,
    ENTRY_KEYS,
    SESSION_TYPE_KEYS,
    ROUND_KEYS,
    SESSION_KEYS,
)
from lapworks.operators.joins import null_safe_join
from lapworks.operators.ordering import keep_first, with_row_number
from lapworks.workspace import checkpoint

# Sentinel for a car with no position. It is indistinguishable from an actual 100th place.
UNCLASSIFIED_POSITION = 100
# Input columns required to build a report. Laps without a session type default to race laps.
REQUIRED_COLUMNS = [
    "lap_seq",
    *ROUND_KEYS,
    *ENTRY_KEYS,
    "event_name",
    "lap_number",
    "session_time",
    "lap_time",
    "track_position",
]


def build_session_reports(silver: DataFrame) -> DataFrame:
    """Build one report per race and sprint. Other or null session types count as race laps."""
    return _build_reports(_prepare_race_and_sprint_laps(silver)).selectExpr(
        *schemas.SESSION_REPORT
    )


def build_reports_by_stored_type(silver: DataFrame) -> DataFrame:
    """Build one report per stored session type (NONE if null). All but R score as sprints."""
    laps = silver.withColumn("session_type", F.expr("coalesce(session_type, 'NONE')"))
    return _build_reports(laps).selectExpr(*schemas.SESSION_REPORT)


def pooled_reports(silver: DataFrame) -> DataFrame:
    """Build one report per round, treating all laps as one race. Stubs have a null lap number."""
    reports = _build_reports(
        silver.withColumn("session_type", F.lit("R")), stub_lap_number="NULL"
    )
    return reports.selectExpr(*schemas.POOLED_REPORT)


def compute_car_points(silver: DataFrame) -> DataFrame:
    """Compute each car's points as in `build_session_reports`, skipping stub rows and sorting."""
    cars = _get_last_laps(_aggregate_entries(_prepare_race_and_sprint_laps(silver)))
    return cars.selectExpr(*CAR_KEYS, f"{points_for('last.place')} AS points")


def _prepare_race_and_sprint_laps(silver: DataFrame) -> DataFrame:
    session_type = (
        normalise_session_type("session_type")
        if "session_type" in silver.columns
        else "'R'"
    )
    laps = silver.withColumn("session_type", F.expr(session_type))
    # Deduplication and `_aggregate_entries` share one shuffle. Laps with a null driver may belong
    # to any number of cars, so they are salted by lap number to avoid skew.
    partition_keys = [*SESSION_KEYS, "driver", "spread"]
    laps = laps.selectExpr(
        "*", "if(driver IS NULL, lap_number, 0) AS spread"
    ).repartition(*partition_keys)
    # Silver still contains duplicate laps if their driver was spelt in two ways before cleaning.
    return keep_first(laps, [*partition_keys, "lap_number"], ["lap_seq"])


def _aggregate_entries(laps: DataFrame) -> DataFrame:
    """Return the last lap and best lap time per session, entry and salt (`spread`, if present)."""
    last_lap_expr = f"""max(struct(
        session_time, ~lap_seq AS earliness,
        driver, team, event_name, lap_number, {truncated("track_position")} AS place))"""
    group_keys = [
        name for name in (*SESSION_KEYS, *ENTRY_KEYS, "spread") if name in laps.columns
    ]
    return laps.groupBy(*group_keys).agg(
        *aliased_exprs(last=last_lap_expr, best="min(lap_time)")
    )


def _get_last_laps(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*CAR_KEYS).agg(
        *aliased_exprs(last="max(last)", personal_best="min(best)")
    )


def _build_reports(laps: DataFrame, stub_lap_number: str = "0") -> DataFrame:
    entries = checkpoint(_aggregate_entries(laps))
    cars = _get_last_laps(entries)
    sessions = cars.groupBy(*SESSION_KEYS).agg(
        *aliased_exprs(
            session_event="min_by(last.event_name, driver_number)",
            fastest=FASTEST_DRIVER_NUMBER,
        )
    )
    roster = entries.selectExpr(*SESSION_TYPE_KEYS, *ENTRY_KEYS).distinct()
    status_expr = "if(personal_best IS NULL, 'DNS', 'DNF')"
    report_rows = (
        null_safe_join(roster, sessions, SESSION_TYPE_KEYS)
        .join(cars, CAR_KEYS, "left")
        .selectExpr(
            "*", "if(last.driver <=> driver AND last.team <=> team, last, NULL) AS own"
        )
        .selectExpr("*", f"coalesce(own.place, {UNCLASSIFIED_POSITION}) AS place")
        .selectExpr(
            *SESSION_KEYS,
            *ENTRY_KEYS,
            "place",
            "own.session_time",
            "own IS NULL AS is_stub",
            "if(own IS NULL, session_event, own.event_name) AS event_name",
            f"if(own IS NULL, {stub_lap_number}, own.lap_number) AS lap_number",
            f"if(place = {UNCLASSIFIED_POSITION}, {status_expr}, string(place)) AS position_text",
            f"{points_for('place')} AS points",
            "personal_best",
            "driver_number <=> fastest AS is_fastest_lap",
        )
    )
    order_by = [
        "place",
        "session_time DESC",
        "is_stub",
        "driver_number",
        "team",
        "driver",
    ]
    return with_row_number(report_rows, SESSION_KEYS, order_by)
