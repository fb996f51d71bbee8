"""Tests for speed traces, trace simplification and corner detection."""

import math
from itertools import combinations

import numpy as np
import pytest

from lapworks import schemas
from lapworks.keys import CAR_KEYS
from lapworks.telemetry import queries
from lapworks.telemetry.segments import find_braking_zones, find_logging_runs
from lapworks.telemetry.thinning import simplify_polyline
from tests.builders import SECOND, event, frame, lap, sample, values, write_inputs

APEXES = [40, 900, 2100]


def test_distance_at_constant_speed_equals_speed_times_time(spark, tmp_path):
    samples = [sample(second, 180) for second in (1, 2, 2, 3, 4)] + [
        sample(1.5, math.nan)
    ]
    laps = [lap(session_time=3 * SECOND, lap_time=3 * SECOND)]
    input_dir = write_inputs(tmp_path, bronze_laps=laps, car_samples=samples)
    assert values(queries.speed_trace(spark, input_dir), "distance_m") == [50, 100, 150]


def test_speed_trace_filters_by_location_session_type_and_driver(spark, tmp_path):
    cars = [
        {
            "round_number": round_number,
            "session_type": session_type,
            "driver": f"D{driver_number}",
        }
        for round_number in (1, 2)
        for session_type in "RQ"
        for driver_number in (1, 2)
    ]
    input_dir = write_inputs(
        tmp_path,
        event_schedule=[event(1), event(2, event_location="Old Harbour")],
        bronze_laps=[lap(**car, driver_number=car["driver"][1]) for car in cars],
        car_samples=[
            sample(1, 100, **car, driver_number=int(car["driver"][1])) for car in cars
        ],
    )
    trace_df = queries.speed_trace(
        spark, input_dir, place="HARBOUR", session_type="q", driver="d2"
    )
    assert values(trace_df, "round_number", "session_type", "driver") == [
        (2, "Q", "D2")
    ]


def test_braking_zones_and_logging_runs_split_only_when_max_gap_is_exceeded(spark):
    samples = [
        sample(second, 100, brake=True) for second in (0, 2, 4.001, 9.001, 14.002)
    ]
    samples_df = frame(spark, schemas.CAR_SAMPLES, samples)
    assert values(find_braking_zones(samples_df), "zone_number", "sample_count") == [
        (1, 2),
        (2, 1),
        (3, 1),
        (4, 1),
    ]
    assert values(find_logging_runs(samples_df), "sample_count") == [1, 4]


def test_braking_zone_is_merged_across_time_buckets(spark):
    continuous_samples = [
        sample(second, second + 500, brake=True) for second in range(-301, 1100)
    ]
    sparse_samples = [
        sample(second, 50, brake=True) for second in (1198, 1200, 1397.9, 1400)
    ]
    zones_df = find_braking_zones(
        frame(
            spark,
            schemas.CAR_SAMPLES,
            continuous_samples + sparse_samples + continuous_samples[::7],
        )
    )
    assert values(zones_df, "zone_number", "sample_count", "entry_speed") == [
        (1, 1401, 199),
        (2, 2, 50),
        (3, 1, 50),
        (4, 1, 50),
    ]


def compute_max_interpolation_error(times, speeds, retained_indices):
    return np.abs(
        np.interp(times, times[retained_indices], speeds[retained_indices]) - speeds
    ).max()


@pytest.mark.parametrize("seed", range(25))
def test_simplify_polyline_finds_smallest_subset_within_tolerance(seed):
    rng = np.random.default_rng(seed)
    num_points = int(rng.integers(2, 12))
    times = np.cumsum(rng.integers(1, 4, num_points))
    speeds = np.cumsum(rng.normal(0, 7, num_points))
    subsets = (
        [0, *interior_indices, num_points - 1]
        for size in range(num_points - 1)
        for interior_indices in combinations(range(1, num_points - 1), size)
    )
    smallest_subset = next(
        subset
        for subset in subsets
        if compute_max_interpolation_error(times, speeds, subset) <= 5
    )
    retained_indices = simplify_polyline(times, speeds, 5)
    assert (
        len(retained_indices) == len(smallest_subset)
        and compute_max_interpolation_error(times, speeds, retained_indices) <= 5
    )


def test_simplify_polyline_preserves_single_points_and_spikes():
    assert simplify_polyline(np.array([5]), np.array([1.0]), 5) == [0]
    for spike in (999, math.inf):
        speeds = np.array([100, 100, 100, spike, 100, 100, 100], dtype=float)
        assert simplify_polyline(np.arange(7), speeds, 5) == [0, 2, 3, 4, 6]


def test_simplified_traces_stay_within_tolerance(spark, any_dir):
    full_pdf = queries.speed_trace(spark, any_dir).toArrow().to_pandas()
    simplified_pdf = queries.simplify_speed_trace(spark, any_dir).toArrow().to_pandas()
    merged_pdf = full_pdf.merge(
        simplified_pdf, how="outer", indicator=True, validate="one_to_one"
    )
    assert len(simplified_pdf) < len(full_pdf) == len(merged_pdf)
    for _, trace_pdf in merged_pdf.sort_values("sample_time").groupby(CAR_KEYS):
        retained_indices = np.flatnonzero(trace_pdf["_merge"] == "both")
        assert (retained_indices[0], retained_indices[-1]) == (0, len(trace_pdf) - 1)
        assert (
            compute_max_interpolation_error(
                trace_pdf.sample_time.to_numpy(),
                trace_pdf.speed.to_numpy(),
                retained_indices,
            )
            <= 5
        )


def make_synthetic_race(track_length=3000, apexes=APEXES):
    """Generate laps and telemetry samples for three cars with different cornering speeds."""

    def compute_speed(position_m, grip):
        apex_distances = (
            min(abs(position_m - apex), track_length - abs(position_m - apex))
            for apex in apexes
        )
        return 240 - (160 - grip) * max(
            math.exp(-((distance / 130) ** 2)) for distance in apex_distances
        )

    laps, samples = [], []
    for driver_number, (driver, grip) in enumerate(
        [("SLOW", 0), ("FAST", 30), ("MID", 15)], 1
    ):
        distance_m, lap_start_tick, lap_number = 0.0, 0, 1
        for tick in range(1, 30_000):
            speed_kph = compute_speed(distance_m, grip)
            distance_m += speed_kph / 360
            if tick % 50 == 0:
                samples.append(
                    sample(tick / 100, 999 if tick % 1850 == 0 else speed_kph)
                )
                samples[-1]["driver_number"] = driver_number
            if distance_m >= track_length:
                timing_fields = {
                    "session_time": tick * 10**7,
                    "lap_time": (tick - lap_start_tick) * 10**7,
                }
                laps.append(
                    lap(
                        driver=driver,
                        driver_number=str(driver_number),
                        lap_number=lap_number,
                    )
                )
                laps[-1].update(timing_fields)
                distance_m = distance_m - track_length
                lap_start_tick = tick
                lap_number = lap_number + 1
    return laps, samples


def run_corner_catalogue(spark, input_dir, laps, samples):
    write_inputs(
        input_dir, event_schedule=[event(1)], bronze_laps=laps, car_samples=samples
    )
    return queries.corner_catalogue(spark, str(input_dir))


def test_detects_corners_and_ranks_drivers_on_synthetic_track(spark, tmp_path):
    ranking_pdf = (
        run_corner_catalogue(spark, tmp_path, *make_synthetic_race())
        .toArrow()
        .to_pandas()
    )
    corner_groups = ranking_pdf.sort_values("speed_rank").groupby("corner_number")
    assert list(corner_groups.apex_m.first()) == pytest.approx(APEXES, abs=45)
    assert list(corner_groups.driver.agg(list)) == [["FAST", "MID", "SLOW"]] * 3


def test_telemetry_dropout_excludes_lap_only_from_unlogged_corner(spark, tmp_path):
    laps, samples = make_synthetic_race()
    laps = [row for row in laps if row["driver"] != "FAST" or row["lap_number"] == 2]
    [lap_start] = [
        row["session_time"] - row["lap_time"] for row in laps if row["driver"] == "FAST"
    ]
    dropout_window = range(lap_start + 9 * SECOND, lap_start + 26 * SECOND)
    samples = [
        s
        for s in samples
        if s["driver_number"] != 2 or s["session_time"] not in dropout_window
    ]
    ranking_df = run_corner_catalogue(spark, tmp_path, laps, samples).where(
        "driver = 'FAST'"
    )
    assert values(
        ranking_df, "corner_number", "laps", "unlogged_laps", "speed_rank"
    ) == [
        (1, 1, 0, 1),
        (2, 0, 1, None),
        (3, 1, 0, 1),
    ]


def test_corner_rankings_are_complete(spark, any_dir):
    ranking_pdf = queries.corner_catalogue(spark, any_dir).toArrow().to_pandas()
    assert (ranking_pdf.speed_rank.isna() == (ranking_pdf.laps == 0)).all()
    assert (ranking_pdf.unlogged_laps >= 0).all()
    for _, corner_pdf in ranking_pdf[ranking_pdf.laps > 0].groupby(
        ["venue", "corner_number", "series_id"]
    ):
        corner_pdf = corner_pdf.sort_values("speed_rank")
        assert list(corner_pdf.speed_rank) == list(range(1, len(corner_pdf) + 1))
        assert (
            corner_pdf.apex_speed.is_monotonic_decreasing
            and corner_pdf.driver.is_unique
        )
