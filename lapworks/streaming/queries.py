"""Streaming jobs that replay a directory of input tables. Each returns its final table."""

from pyspark.sql import DataFrame, SparkSession

from lapworks.defaults import RELEASE_TIME, RUN_TIME
from lapworks.ingest import routing
from lapworks.silver.cleaning import as_raw_laps
from lapworks.sources.inputs import read_input
from lapworks.sources.lake import Lake
from lapworks.streaming import ingest, telemetry, timing
from lapworks.streaming.streams import replay


def _run_streaming_ingest(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark, data_dir)
    feed = replay(spark, data_dir, "feed_laps")
    schedule = read_input(spark, data_dir, "event_schedule")
    ingest.route_laps(lake, feed, schedule, RUN_TIME).awaitTermination()
    return lake


def stream_ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream laps into bronze, holding unscheduled ones, and reconcile the row counts."""
    return ingest.build_routing_report(_run_streaming_ingest(spark, data_dir))


def release_held_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming ingest, then release held laps whose round took place by `RELEASE_TIME`."""
    lake = _run_streaming_ingest(spark, data_dir)
    held_laps = lake.held_laps.read()
    routes = routing.plan_routes(
        lake, read_input(spark, data_dir, "event_schedule"), RELEASE_TIME
    )
    routing.release_laps(lake, routes, RELEASE_TIME)
    return routing.trace_held_laps(lake, held_laps, RELEASE_TIME)


def stream_latest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest ingest attempt per championship and session type."""
    lake = Lake.scratch(spark, data_dir)
    ingest.track_latest_attempts(
        lake, replay(spark, data_dir, "ingest_log")
    ).awaitTermination()
    return lake.live_manifest.read()


def stream_pace_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor feed health per series over 10-minute sliding windows."""
    lake = Lake.scratch(spark, data_dir)
    ingest.monitor_pace(lake, replay(spark, data_dir, "feed_laps")).awaitTermination()
    return lake.pace_windows.read().drop("season")


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed incrementally, producing the same table as a batch run."""
    lake = Lake.scratch(spark, data_dir)
    feed = as_raw_laps(replay(spark, data_dir, "feed_laps"))
    timing.keep_laps_clean(lake, feed).awaitTermination()
    return lake.live_laps.read().withColumnRenamed("lap_seq", "feed_seq")


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each session's leaderboard as its laps arrive."""
    lake = Lake.scratch(spark, data_dir)
    feed = as_raw_laps(replay(spark, data_dir, "feed_laps"))
    timing.keep_leaderboard(lake, feed).awaitTermination()
    return lake.live_board.read()


def stream_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain provisional championship standings from the laps received so far."""
    lake = Lake.scratch(spark, data_dir)
    timing.keep_standings(
        lake, replay(spark, data_dir, "bronze_laps")
    ).awaitTermination()
    return lake.live_standings.read()


def stream_telemetry_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each car's incoming samples into logging runs separated by dropouts."""
    lake = Lake.scratch(spark, data_dir)
    telemetry.keep_logging_runs(
        lake, replay(spark, data_dir, "car_samples")
    ).awaitTermination()
    return lake.telemetry_runs.read()


def stream_lap_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming sample to its lap, regardless of arrival order."""
    lake = Lake.scratch(spark, data_dir)
    laps = replay(spark, data_dir, "bronze_laps")
    samples = replay(spark, data_dir, "car_samples")
    telemetry.tag_samples(lake, laps, samples).awaitTermination()
    return lake.tagged_samples.read()
