"""Telemetry traces: samples aligned to laps by time and distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapworks.analysis.pace import fastest_laps
from lapworks.functions.clauses import CUMULATIVE_FRAME, aliased_exprs, over
from lapworks.functions.numbers import finite_or_null, nanos_to_seconds
from lapworks.ingest.schedule import find_events
from lapworks.keys import CAR_KEYS, LAP_KEYS, ROUND_KEYS, SESSION_KEYS
from lapworks.operators.intervals import join_points_to_intervals
from lapworks.operators.joins import null_safe_join, prefilter_by_keys
from lapworks.operators.ordering import top_n_per_group
from lapworks.workspace import materialize_as_parquet

FULL_THROTTLE = 98
TRACE_COLUMNS = [
    *CAR_KEYS,
    "sample_time",
    "driver",
    "lap_number",
    "speed",
    "distance_m",
]
_MINUTE_NS = 60 * 10**9


def join_samples_to_laps(
    laps: DataFrame, samples: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join each lap to the distinct samples with a speed between its start and end, inclusive.

    The result has the lap's columns, `sample_time`, `speed`, the sample's `extra_columns`, the
    time `elapsed` in the lap, and `step_s` and `step_m`, the seconds and metres since the lap's
    previous sample or its start. `laps` must have one row per lap.
    """
    # Clamp the start to the minimum bigint on overflow, since no sample can be earlier.
    lap_start = f"coalesce(try_subtract(session_time, lap_time), {-(2**63)}L)"
    lap_intervals = laps.filter("lap_time >= 0").selectExpr(
        "*", f"{lap_start} AS lap_start"
    )
    # Batch samples by car and minute. This deduplicates them before the shuffle and leaves the
    # join few rows to sort. The logger's sampling rate bounds the size of both a batch and a lap.
    sample_struct = (
        f"struct({', '.join(['session_time AS sample_time', 'speed', *extra_columns])})"
    )
    sample_batches = (
        samples.filter("speed IS NOT NULL AND NOT isnan(speed)")
        .groupBy(*CAR_KEYS, *aliased_exprs(minute=f"session_time div {_MINUTE_NS}"))
        .agg(*aliased_exprs(packet=f"collect_set({sample_struct})"))
    )
    matched = join_points_to_intervals(
        sample_batches,
        lap_intervals,
        CAR_KEYS,
        at="minute",
        start=f"lap_start div {_MINUTE_NS}",
        end=f"session_time div {_MINUTE_NS}",
        slot_width=1,
    )
    in_lap = "one -> one.sample_time >= lap_start AND one.sample_time <= session_time"
    trace = f"sort_array(flatten(collect_list(filter(packet, {in_lap}))))"
    # Group by the lap key alone so that per-lap windows can reuse the partitioning.
    lap_attribute_aggs = {
        name: f"first({name})" for name in laps.columns if name not in LAP_KEYS
    }
    step_ns = "coalesce(one.sample_time - get(trace, place - 1).sample_time, elapsed)"
    return (
        matched.groupBy(*LAP_KEYS)
        .agg(*aliased_exprs(**lap_attribute_aggs, trace=trace))
        .selectExpr("*", "posexplode(trace) AS (place, one)")
        .selectExpr(
            *laps.columns,
            "one.*",
            "lap_time - (session_time - one.sample_time) AS elapsed",
            f"{nanos_to_seconds(step_ns)} AS step_s",
            "one.speed / 3.6D * step_s AS step_m",
        )
    )


def with_distance(lap_samples: DataFrame) -> DataFrame:
    """Add `distance_m`, the metres since the lap start, to the output of `join_samples_to_laps`."""
    cumulative_window = over(LAP_KEYS, ["sample_time"], CUMULATIVE_FRAME)
    return lap_samples.selectExpr("*", f"sum(step_m) {cumulative_window} AS distance_m")


def select_laps(
    laps: DataFrame,
    schedule: DataFrame | None = None,
    *,
    place: str | None = None,
    session_type: str | None = None,
    driver: str | None = None,
) -> DataFrame:
    """Filter laps by event (looked up by place name), session type and driver code."""
    if place is not None:
        laps = laps.join(find_events(schedule, [place]), ROUND_KEYS, "left_semi")
    for column, code in (("session_type", session_type), ("driver", driver)):
        if code is not None:
            laps = laps.filter(F.col(column) == code.strip().upper())
    return laps


def fastest_lap_traces(
    laps: DataFrame, samples: DataFrame, prefilter_samples: bool = False
) -> DataFrame:
    """Return the speed-versus-distance trace of each car's fastest lap.

    Set `prefilter_samples` when `laps` is a subset. Its cars are then computed first, so that
    the other cars' samples are filtered out in the scan.
    """
    fastest = fastest_laps(laps).selectExpr(
        *LAP_KEYS, "driver", "session_time", "lap_time"
    )
    if prefilter_samples:
        fastest = materialize_as_parquet(fastest)
        samples = prefilter_by_keys(samples, fastest, CAR_KEYS)
    return with_distance(join_samples_to_laps(fastest, samples))


def summarise_laps(laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Aggregate distance, speed, throttle and brake usage for every lap that has samples."""
    lap_intervals = laps.selectExpr(*LAP_KEYS, "session_time", "lap_time")
    valid_throttle = "if(throttle BETWEEN 0 AND 100, throttle, NULL)"
    return (
        join_samples_to_laps(lap_intervals, samples, "throttle", "brake")
        .groupBy(*LAP_KEYS)
        .agg(
            *aliased_exprs(
                sample_count="count(*)",
                max_speed="max(speed)",
                mean_speed="avg(speed)",
                distance_m="sum(step_m)",
                full_throttle_share=f"avg(int({valid_throttle} >= {FULL_THROTTLE}))",
                brake_share="avg(int(brake))",
            )
        )
    )


def resample_by_distance(traces: DataFrame, spacing_m: int) -> DataFrame:
    """Interpolate speed and elapsed time at every multiple of `spacing_m` that a trace covers."""
    distance_window = over(CAR_KEYS, ["distance_m", "sample_time"])
    point = f"struct(distance_m, speed, {nanos_to_seconds('elapsed')} AS elapsed_s)"
    segments = (
        traces.filter(f"{finite_or_null('distance_m')} IS NOT NULL")
        .selectExpr(
            "*", f"distance_m <=> lag(distance_m) {distance_window} AS is_standing"
        )
        .filter("NOT is_standing")
        .selectExpr(
            *CAR_KEYS, f"lag({point}) {distance_window} AS below", f"{point} AS above"
        )
    )
    # A segment covers the grid points in (below, above]. The first sample has no lower bound,
    # so it only covers a grid point at exactly its distance.
    low = f"below.distance_m / {spacing_m}"
    high = f"above.distance_m / {spacing_m}"
    fraction = "(mark_m - below.distance_m) / (above.distance_m - below.distance_m)"
    interpolated = [
        f"""if(mark_m = above.distance_m, above.{name},
            below.{name} + (above.{name} - below.{name}) * {fraction}) AS {name}"""
        for name in ("speed", "elapsed_s")
    ]
    return (
        segments.selectExpr(
            "*",
            f"greatest(coalesce(floor({low}) + 1, ceil({high})), 1) * {spacing_m} AS first_mark",
            f"floor({high}) * {spacing_m} AS last_mark",
        )
        .filter("first_mark <= last_mark")
        .selectExpr(
            "*", f"explode(sequence(first_mark, last_mark, {spacing_m})) AS mark_m"
        )
        .selectExpr(*CAR_KEYS, "mark_m", *interpolated)
    )


def compare_with_quickest(traces: DataFrame, spacing_m: int = 50) -> DataFrame:
    """Join each trace to the session's fastest traced lap at the same resampled distances."""
    traces = materialize_as_parquet(
        traces.selectExpr(
            *CAR_KEYS, "elapsed", "lap_time", "sample_time", "speed", "distance_m"
        )
    )
    reference_drivers = traces.groupBy(*SESSION_KEYS).agg(
        *aliased_exprs(
            reference_number="min(struct(lap_time, driver_number)).driver_number"
        )
    )
    resampled = materialize_as_parquet(
        null_safe_join(
            resample_by_distance(traces, spacing_m), reference_drivers, SESSION_KEYS
        )
    )
    reference_traces = resampled.filter("driver_number = reference_number").selectExpr(
        *SESSION_KEYS,
        "mark_m",
        "speed AS reference_speed",
        "elapsed_s AS reference_elapsed_s",
    )
    return null_safe_join(
        resampled, reference_traces, [*SESSION_KEYS, "mark_m"], "left"
    )


def find_quickest_per_segment(traces: DataFrame, length_m: int = 200) -> DataFrame:
    """Return the fastest car per session and track segment, with its margin over the next car."""
    start_elapsed_s = (
        f"if(mark_m = {length_m}, 0, lag(elapsed_s) {over(CAR_KEYS, ['mark_m'])})"
    )
    segment_times = (
        resample_by_distance(traces, length_m)
        .selectExpr(
            *CAR_KEYS,
            "mark_m AS end_m",
            f"round(elapsed_s - {start_elapsed_s}, 6) AS time_s",
        )
        .filter("time_s > 0")
    )
    return (
        top_n_per_group(
            segment_times, [*SESSION_KEYS, "end_m"], ["time_s", "driver_number"], 2
        )
        .groupBy(*SESSION_KEYS, "end_m")
        .agg(
            *aliased_exprs(
                driver_number="min_by(driver_number, row_order)",
                time_s="min(time_s)",
                margin_s="if(count(*) > 1, max(time_s) - min(time_s), NULL)",
            )
        )
    )
