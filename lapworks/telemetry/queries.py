"""Telemetry queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lapworks.ingest.schedule import get_latest_rounds
from lapworks.silver.cleaning import read_session_laps
from lapworks.sources.inputs import read_input
from lapworks.telemetry import traces
from lapworks.telemetry.corners import rank_drivers_by_corner
from lapworks.telemetry.segments import find_braking_zones, time_in_gears
from lapworks.telemetry.thinning import simplify_traces


def _read_laps_and_samples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_session_laps(spark, data_dir), read_input(
        spark, data_dir, "car_samples"
    )


def speed_trace(
    spark: SparkSession,
    data_dir: str,
    *,
    place: str | None = None,
    session_type: str | None = None,
    driver: str | None = None,
) -> DataFrame:
    """Return each car's fastest-lap speed trace, optionally filtered by event, session or driver."""
    laps, samples = _read_laps_and_samples(spark, data_dir)
    schedule = (
        read_input(spark, data_dir, "event_schedule") if place is not None else None
    )
    selected_laps = traces.select_laps(
        laps, schedule, place=place, session_type=session_type, driver=driver
    )
    has_selective_filter = place is not None or driver is not None
    return traces.fastest_lap_traces(
        selected_laps, samples, has_selective_filter
    ).select(traces.TRACE_COLUMNS)


def lap_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate samples into one row per lap with distance, speed and pedal usage metrics."""
    return traces.summarise_laps(*_read_laps_and_samples(spark, data_dir))


def speed_delta_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each car with the fastest car at 50-metre intervals to show where it lost time."""
    fastest_traces = traces.fastest_lap_traces(*_read_laps_and_samples(spark, data_dir))
    return traces.compare_with_quickest(fastest_traces)


def mini_sector_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the leader of each 200-metre mini-sector per session, comparing fastest laps."""
    fastest_traces = traces.fastest_lap_traces(*_read_laps_and_samples(spark, data_dir))
    return traces.find_quickest_per_segment(fastest_traces)


def simplify_speed_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each speed trace to the fewest samples that approximate it within 5 km/h."""
    return simplify_traces(
        traces.fastest_lap_traces(*_read_laps_and_samples(spark, data_dir))
    )


def braking_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every braking zone with its entry and minimum speeds."""
    return find_braking_zones(read_input(spark, data_dir, "car_samples"))


def gear_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time spent and the upshift and downshift counts per car and gear."""
    return time_in_gears(read_input(spark, data_dir, "car_samples"))


def corner_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each track's corners from its speed profile and rank drivers by apex speed."""
    calendar = get_latest_rounds(read_input(spark, data_dir, "event_schedule"))
    return rank_drivers_by_corner(*_read_laps_and_samples(spark, data_dir), calendar)
