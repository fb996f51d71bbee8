"""Corner detection from lap telemetry, and driver rankings per corner.

No track map is needed. Each sample's position is normalised to a fraction of its lap's distance,
all laps at a venue are averaged into one speed profile, and prominent local minima in that
profile are identified as corners.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapworks.functions.clauses import CUMULATIVE_FRAME, aliased_exprs, over
from lapworks.functions.numbers import nanos_to_seconds
from lapworks.ingest.schedule import with_venue
from lapworks.keys import LAP_KEYS, DRIVER_KEYS, ROUND_KEYS
from lapworks.operators.joins import null_safe_join
from lapworks.operators.ordering import with_row_number
from lapworks.telemetry.traces import join_samples_to_laps
from lapworks.workspace import materialize_as_parquet


@dataclass(frozen=True)
class CornerSettings:
    """Parameters for corner detection.

    bins: number of equal-distance bins per lap.
    reach: radius, in bins, within which a corner's apex must be the slowest point.
    apex_reach: radius around the apex, in bins, used to find a driver's minimum speed.
    min_dip: minimum relative speed increase required within `reach` on both sides of the apex.
    max_speed: speed in km/h above which a reading is treated as a logger fault.
    dropout: gap threshold as a fraction of lap time. Distance over longer gaps is imputed
        instead of being calculated from the adjacent reading's speed.
    """

    bins: int = 100
    reach: int = 3
    apex_reach: int = 1
    min_dip: float = 0.02
    max_speed: float = 450.0
    dropout: float = 0.06


def bin_laps(
    laps: DataFrame, samples: DataFrame, calendar: DataFrame, settings: CornerSettings
) -> DataFrame:
    """Compute the minimum `speed` and mean `pace` of each clean lap in every `bin` with samples.

    Distance during dropouts is imputed from the lap's shortfall against the round's fully logged
    laps, falling back to its mean logged speed if there are none. Pace is speed normalised by the
    lap's mean, so that fast and slow series can share a profile.
    """
    venues = with_venue(calendar).selectExpr(*ROUND_KEYS, "venue")
    lap_intervals = null_safe_join(
        laps.filter("is_clean"), venues, ROUND_KEYS
    ).selectExpr(*LAP_KEYS, "venue", "driver", "session_time", "lap_time")
    valid_samples = samples.filter(f"speed > 0 AND speed <= {settings.max_speed}")
    lap_samples = _with_coverage(
        join_samples_to_laps(lap_intervals, valid_samples), settings.dropout
    )
    track_lengths = (
        lap_samples.filter("is_first AND silent_s = 0")
        .groupBy(*ROUND_KEYS)
        .agg(*aliased_exprs(track_m="round(avg(logged_m), 3)"))
    )
    has_missing_distance = "silent_s > 0 AND track_m > logged_m"
    imputed_speed = (
        f"if({has_missing_distance}, (track_m - logged_m) / silent_s, mean_speed)"
    )
    lap_fraction = "try_divide(logged_so_far_m + silent_so_far_s * bridging, lap_m)"
    return (
        null_safe_join(lap_samples, track_lengths, ROUND_KEYS, "left")
        .selectExpr(
            "*",
            f"{imputed_speed} AS bridging",
            "logged_m + silent_s * bridging AS lap_m",
        )
        .selectExpr(
            "*", f"int({lap_fraction} * {settings.bins}) % {settings.bins} AS bin"
        )
        .groupBy(*LAP_KEYS, "venue", "driver", "bin")
        .agg(
            *aliased_exprs(
                speed="min(speed)",
                pace=f"avg(try_divide(speed / 3.6D * {nanos_to_seconds('lap_time')}, lap_m))",
                lap_m="max(lap_m)",
                is_first="any(is_first)",
            )
        )
    )


def _with_coverage(lap_samples: DataFrame, dropout_fraction: float) -> DataFrame:
    """Add running and per-lap totals of logged distance (m) and dropout time (s)."""
    running_window = over(LAP_KEYS, ["sample_time"], CUMULATIVE_FRAME)
    max_gap_s = f"{dropout_fraction} * {nanos_to_seconds('lap_time')}"
    return lap_samples.selectExpr(
        "*",
        f"count(*) {running_window} = 1 AS is_first",
        f"sum(if(step_s > {max_gap_s}, 0, step_m)) {running_window} AS logged_so_far_m",
        f"sum(if(step_s > {max_gap_s}, step_s, 0)) {running_window} AS silent_so_far_s",
        f"{nanos_to_seconds('session_time - sample_time')} AS left_s",
    ).selectExpr(
        "*",
        f"""max_by(logged_so_far_m + if(left_s > {max_gap_s}, 0, left_s * speed / 3.6D),
                sample_time) {over(LAP_KEYS)} AS logged_m""",
        f"""max_by(silent_so_far_s + if(left_s > {max_gap_s}, left_s, 0),
                sample_time) {over(LAP_KEYS)} AS silent_s""",
        f"avg(speed / 3.6D) {over(LAP_KEYS)} AS mean_speed",
    )


def find_corners(binned_laps: DataFrame, settings: CornerSettings) -> DataFrame:
    """Return each venue's corners, numbered from the start line, with apex `bin` and distance."""
    profile = binned_laps.groupBy("venue", "bin").agg(
        *aliased_exprs(pace="round(avg(pace), 9)", lap_m="avg(lap_m)")
    )
    # Replicate each bin to its neighbours. The lap is a loop, so bins wrap at the start line.
    offsets = f"explode(sequence(-{settings.reach}, {settings.reach})) AS step"
    neighbour_stats = (
        profile.selectExpr("*", offsets)
        .selectExpr(
            "venue",
            f"pmod(bin - step, {settings.bins}) AS bin",
            "step",
            "pace",
            "lap_m",
        )
        .groupBy("venue", "bin")
        .agg(
            *aliased_exprs(
                slowest="min(struct(pace, step))",
                entry="max(if(step < 0, pace, NULL))",
                exit="max(if(step > 0, pace, NULL))",
                lap_m="avg(lap_m)",
            )
        )
    )
    is_prominent = f"least(entry, exit) >= slowest.pace * (1 + {settings.min_dip})"
    return neighbour_stats.filter(f"slowest.step = 0 AND {is_prominent}").selectExpr(
        "venue",
        f"bigint(row_number() {over(['venue'], ['bin'])}) AS corner_number",
        "bin",
        f"bigint(round((bin + 0.5) / {settings.bins} * lap_m)) AS apex_m",
    )


def rank_drivers_by_corner(
    laps: DataFrame,
    samples: DataFrame,
    calendar: DataFrame,
    settings: CornerSettings = CornerSettings(),
) -> DataFrame:
    """Rank drivers per series and corner by their average minimum speed around the apex.

    `unlogged_laps` counts the driver's sampled laps with no reading near the apex. A driver with
    only such laps still gets a row, with null speeds and rank.
    """
    binned_laps = materialize_as_parquet(bin_laps(laps, samples, calendar, settings))
    corners = materialize_as_parquet(find_corners(binned_laps, settings))
    corner_keys = ["venue", "corner_number", "apex_m"]
    offsets = (
        f"explode(sequence(-{settings.apex_reach}, {settings.apex_reach})) AS step"
    )
    apex_bins = corners.selectExpr("*", offsets).selectExpr(
        *corner_keys, f"pmod(bin + step, {settings.bins}) AS bin"
    )
    apex_speeds = (
        null_safe_join(binned_laps, apex_bins, ["venue", "bin"])
        .groupBy(*corner_keys, *LAP_KEYS, "driver")
        .agg(*aliased_exprs(speed="min(speed)"))
        .groupBy(*corner_keys, *DRIVER_KEYS)
        .agg(
            *aliased_exprs(
                laps="count(*)",
                apex_speed="round(avg(speed), 6)",
                best_apex_speed="max(speed)",
            )
        )
    )
    lap_counts = (
        binned_laps.filter("is_first AND driver IS NOT NULL")
        .groupBy("venue", *DRIVER_KEYS)
        .count()
    )
    driver_stats = (
        null_safe_join(lap_counts, corners, ["venue"])
        .join(apex_speeds, [*corner_keys, *DRIVER_KEYS], "left")
        .fillna(0, "laps")
        .selectExpr(*apex_speeds.columns, "count - laps AS unlogged_laps")
    )
    partition_keys = ["venue", "corner_number", "series_id"]
    ranked = with_row_number(
        driver_stats, partition_keys, ["apex_speed DESC", "driver"], "speed_rank"
    )
    return ranked.withColumn("speed_rank", F.expr("if(laps > 0, speed_rank, NULL)"))
