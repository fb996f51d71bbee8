"""Streaming ingestion and feed monitoring."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapworks.functions.clauses import aliased_exprs
from lapworks.functions.numbers import nanos_to_seconds
from lapworks.functions.times import parse_iso_timestamp
from lapworks.ingest.jobs import with_lineage
from lapworks.ingest.manifests import IS_FAILED
from lapworks.ingest.routing import RELEASE, plan_routes, release_laps
from lapworks.keys import SESSION_TYPE_KEYS, SESSION_KEYS
from lapworks.sources.lake import Lake
from lapworks.streaming.streams import for_each_batch, has_incomplete_batch
from lapworks.workspace import run_concurrently

_INGEST_STREAM = "ingest-stream"


def route_laps(
    lake: Lake,
    feed: DataFrame,
    schedule: DataFrame,
    run_time: datetime,
    every: str | None = None,
) -> StreamingQuery:
    """Append incoming laps to bronze, skipping existing sessions and holding unscheduled ones.

    On startup, recompute the routes and release held laps whose round has taken place. When
    recovering from an incomplete micro-batch, reuse that batch's routes instead.
    """
    routes_table = lake.stream_routes
    if has_incomplete_batch(lake, _INGEST_STREAM):
        routes = routes_table.rows_of(routes_table.loads()[-1])
    else:
        routes = routes_table.rows_of(
            routes_table.upsert(plan_routes(lake, schedule, run_time))
        )
        release_laps(lake, routes, run_time)

    def write_batch(batch: DataFrame, run_id: str) -> None:
        routed_laps = batch.join(routes, SESSION_KEYS, "left").fillna("held", "route")
        bronze_laps = with_lineage(routed_laps.filter("route = 'stored'"), run_time)
        counts = routed_laps.groupBy(*SESSION_KEYS, "route", "event_name").agg(
            *aliased_exprs(row_count="count(*)")
        )
        run_concurrently(
            lake.spark,
            lambda: lake.bronze.append(bronze_laps, run_id),
            lambda: lake.held_laps.append(routed_laps.filter("route = 'held'"), run_id),
            lambda: lake.routed_counts.append(counts, run_id),
        )

    return for_each_batch(
        lake,
        _INGEST_STREAM,
        feed,
        write_batch,
        [lake.held_laps, lake.routed_counts],
        every,
    )


def build_routing_report(lake: Lake) -> DataFrame:
    """Report the route and the received and stored row counts per session seen by `route_laps`."""
    loads = [
        load
        for load in lake.bronze.loads()
        if load.run.startswith((_INGEST_STREAM, RELEASE))
    ]
    written_counts = (
        lake.bronze.rows_of(*loads)
        .selectExpr(*SESSION_KEYS)
        .unionByName(lake.held_laps.read().selectExpr(*SESSION_KEYS))
        .groupBy(*SESSION_KEYS)
        .agg(*aliased_exprs(written="count(*)"))
    )
    # A session that was held and later released has two routes; prefer the one after release.
    route_expr = "coalesce(max(nullif(route, 'held')), 'held')"
    return (
        lake.routed_counts.read()
        .groupBy(*SESSION_KEYS)
        .agg(
            *aliased_exprs(
                route=route_expr,
                event_name="max(event_name)",
                row_count="sum(row_count)",
            )
        )
        .join(written_counts, SESSION_KEYS, "left")
        .selectExpr(
            *SESSION_KEYS,
            "route",
            "row_count",
            "coalesce(written, 0) AS written_rows",
            "event_name",
        )
    )


def track_latest_attempts(
    lake: Lake, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest attempt per championship and session type into `lake.live_manifest`."""
    attempt_expr = f"""struct(
        {parse_iso_timestamp("ingested_at_utc")} AS attempted_at, attempt_id,
        round_number, rows_written, run_status, file_path, {IS_FAILED} AS is_failed)"""
    latest_attempts = (
        log.groupBy(*SESSION_TYPE_KEYS)
        .agg(*aliased_exprs(latest=f"max({attempt_expr})"))
        .selectExpr(*SESSION_TYPE_KEYS, "latest.*")
    )
    table = lake.live_manifest
    return for_each_batch(
        lake,
        "manifest",
        latest_attempts,
        lambda batch, _: table.upsert(batch),
        [table],
        every,
    )


def monitor_pace(
    lake: Lake, feed: DataFrame, max_delay: str | None = None, every: str | None = None
) -> StreamingQuery:
    """Aggregate lap counts, pace and late arrivals per series over sliding windows.

    Windows are 10 minutes long and slide every 5 minutes. `max_delay`, such as '30 days', sets a
    watermark so that older windows are finalised and evicted from the state store.
    """
    laps = feed.filter("lap_start_date IS NOT NULL")
    if max_delay is not None:
        laps = laps.withWatermark("lap_start_date", max_delay)
    valid_lap_time = "if(lap_time > 0, lap_time, NULL)"
    window_metrics = (
        laps.groupBy("series_id", F.window("lap_start_date", "10 minutes", "5 minutes"))
        .agg(
            *aliased_exprs(
                row_count="count(*)",
                timed_rows=f"count({valid_lap_time})",
                best_lap_time=f"min({valid_lap_time})",
                mean_lap_s=nanos_to_seconds(f"avg({valid_lap_time})"),
                late_rows="count_if(landed_at > lap_start_date + INTERVAL 1 HOUR)",
            )
        )
        .selectExpr(
            "*",
            "window.start AS window_start",
            "window.end AS window_end",
            "year(window.start) AS season",
        )
    )
    table = lake.pace_windows
    return for_each_batch(
        lake,
        "pace",
        window_metrics,
        lambda batch, _: table.upsert(batch),
        [table],
        every,
    )
