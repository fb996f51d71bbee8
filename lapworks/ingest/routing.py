"""Route streaming laps, and release held laps that arrived before their round was completed."""

from datetime import datetime

from pyspark.sql import DataFrame

from lapworks.functions.times import format_iso_timestamp
from lapworks.ingest.inventory import count_rows_by_session
from lapworks.ingest.jobs import with_lineage
from lapworks.ingest.schedule import completed_rounds
from lapworks.ingest.selection import get_expected_sessions
from lapworks.keys import CHAMPIONSHIP_KEYS, SESSION_KEYS
from lapworks.sources.inputs import has_rows
from lapworks.sources.lake import Lake
from lapworks.sources.tables import new_run_id
from lapworks.workspace import materialize_as_parquet

# Name prefix for the bronze loads that contain released laps.
RELEASE = "release"


def plan_routes(lake: Lake, schedule: DataFrame, run_time: datetime) -> DataFrame:
    """Assign a `route` to every completed race and sprint. Laps with no route should be held.

    A session already in bronze is skipped, unless it was written by routing, in which case its
    late-arriving laps are stored too.
    """
    routed_sessions = lake.routed_counts.read().filter("route = 'stored'")
    sessions_to_skip = count_rows_by_session(lake.bronze.read()).join(
        routed_sessions, SESSION_KEYS, "left_anti"
    )
    return (
        get_expected_sessions(completed_rounds(schedule, run_time))
        .join(sessions_to_skip, SESSION_KEYS, "left")
        .selectExpr(
            *SESSION_KEYS,
            "if(stored_rows IS NULL, 'stored', 'skipped') AS route",
            "event_name",
        )
    )


def release_laps(lake: Lake, routes: DataFrame, run_time: datetime) -> None:
    """Release held laps that now have a route, appending those routed as 'stored' to bronze.

    Idempotent: the holding table is updated last and laps already in bronze are not appended
    again, so an interrupted release can be retried at any time. A no-op if nothing can be released.
    """
    if lake.held_laps.is_new():
        return
    held_laps = lake.held_laps.read()
    ready_sessions = materialize_as_parquet(
        routes.join(
            held_laps.selectExpr(*SESSION_KEYS).distinct(), SESSION_KEYS, "left_semi"
        )
    )
    if not has_rows(ready_sessions):
        return
    lake.routed_counts.append(ready_sessions.selectExpr("*", "0L AS row_count"))
    laps_to_store = with_lineage(
        held_laps.join(ready_sessions.filter("route = 'stored'"), SESSION_KEYS),
        run_time,
    )
    new_laps = laps_to_store.join(
        lake.bronze.read_near(ready_sessions), [*SESSION_KEYS, "lap_seq"], "left_anti"
    )
    lake.bronze.append(new_laps, f"{RELEASE}-{new_run_id()}")
    remaining_laps = held_laps.join(
        ready_sessions, CHAMPIONSHIP_KEYS, "left_semi"
    ).join(ready_sessions, SESSION_KEYS, "left_anti")
    lake.held_laps.replace(remaining_laps, ready_sessions)


def trace_held_laps(
    lake: Lake, previously_held: DataFrame, run_time: datetime
) -> DataFrame:
    """Classify each previously held lap as released to bronze, still held, or skipped."""
    join_keys = [*SESSION_KEYS, "feed_seq"]
    raw_columns = ["driver", "driver_number", "session_time", "lap_time"]
    bronze = lake.bronze.read().withColumnRenamed("lap_seq", "feed_seq")
    released = (
        bronze.filter(bronze.ingested_at_utc == format_iso_timestamp(run_time))
        .join(previously_held, join_keys, "left_semi")
        .selectExpr(
            *join_keys,
            *raw_columns,
            "'released' AS outcome",
            "event_name",
            "ingested_at_utc",
        )
    )
    unreleased = (
        previously_held.selectExpr(*join_keys, *raw_columns)
        .join(released, join_keys, "left_anti")
        .join(
            lake.held_laps.read().selectExpr(*join_keys, "'held' AS outcome"),
            join_keys,
            "left",
        )
        .fillna("skipped", "outcome")
    )
    return released.unionByName(unreleased, allowMissingColumns=True).selectExpr(
        "feed_seq",
        *SESSION_KEYS,
        *raw_columns,
        "outcome",
        "event_name",
        "ingested_at_utc",
    )
