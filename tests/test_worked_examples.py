"""Test queries on small synthetic datasets against manually computed expected results.

Times are written as small numbers where no rule depends on their unit.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from lapworks import catalogue
from tests.builders import SECOND, event, lap, sample, values, write_inputs
from tests.golden import golden_laps

NAN = math.nan
LEAST, GREATEST = -(2**63), 2**63 - 1


class Example(NamedTuple):
    tables: dict
    columns: list[str]
    rows: list[tuple]
    where: str


def example(columns, expected_rows, where="true", **tables):
    return Example(tables, columns.split(", "), expected_rows, where)


def car(number, lap_number=1, **more):
    key_fields = {
        "driver": f"D{number}",
        "driver_number": str(number),
        "lap_number": lap_number,
    }
    return lap(**key_fields | {"session_time": 100 * lap_number} | more)


def make_car_results(number, *positions, **more):
    """Build a one-lap race for each finishing position, from round 1. An ellipsis skips a round."""
    rounds = [
        (n, position) for n, position in enumerate(positions, 1) if position is not ...
    ]
    return [
        car(number, round_number=n, track_position=position, **more)
        for n, position in rounds
    ]


def result(number, position, **more):
    session = {"series_id": 1, "season": 2026, "round_number": 1, "session_type": "R"}
    return session | {"driver_number": number, "finish_position": position} | more


def make_ingest_attempt(round_number, status, **more):
    session = {
        "series_id": 1,
        "season": 2026,
        "round_number": round_number,
        "session_type": "R",
    }
    return session | {"run_status": status, "ingested_at_utc": "2026-03-02"} | more


def make_sector_times(*times):
    return {f"sector{number}_time": time for number, time in enumerate(times, 1)}


def make_speed_traces(*speeds_by_car):
    """Build one lap per car, numbering cars from 1, with 1 Hz telemetry at the given speeds."""
    laps, samples = [], []
    for number, speeds in enumerate(speeds_by_car, 1):
        laps.append(
            car(
                number, session_time=len(speeds) * SECOND, lap_time=len(speeds) * SECOND
            )
        )
        samples += [
            sample(sec, speed, driver_number=number)
            for sec, speed in enumerate(speeds, 1)
        ]
    return {"bronze_laps": laps, "car_samples": samples}


INGEST_AND_SILVER_EXAMPLES = {
    "bronze_freshness": example(
        "completed_rounds, missing_races, median_delay_h, max_delay_h",
        [(4, 1, 36, 48)],
        event_schedule=[*map(event, (1, 2, 3, 4)), event(5, event_date=None)],
        bronze_laps=[
            lap(),
            lap(round_number=2),
            lap(round_number=2, ingested_at_utc="2026-03-03T02:00+02:00"),
            lap(round_number=3, ingested_at_utc="unknown"),
            lap(round_number=4, session_type="S"),
        ],
    ),
    "ingest_dry_run": example(
        "run_mode, with_fallback, round_number, feed_rows, overwrites",
        [
            ("force", False, 3, 0, False),
            ("force", True, None, 0, False),
            ("no_skip", False, 3, 0, False),
            ("no_skip", True, 2, 1, True),
            ("skip", False, 3, 0, False),
            ("skip", True, 1, 2, False),
        ],
        where="session_type = 'R'",
        event_schedule=[event(1), event(2), event(3)],
        feed_laps=[
            lap(),
            lap(),
            lap(round_number=2),
            lap(round_number=3, session_type="r"),
        ],
        bronze_laps=[lap(round_number=2, session_type=None)],
    ),
    "lookup_event": example(
        "search_term, round_number, event_location, match_count",
        [("CÔTE", 3, "Côte Park", 1), ("PARK", 2, None, 2)],
        event_schedule=[
            event(1, event_location="Velmorath"),
            event(1, event_location="Cote"),
            event(2, event_name="Sparkle Cup", event_location=None),
            event(3, event_name=None, event_location="Côte Park"),
            event(0, event_location="Velmorath", is_testing=True),
            event(None, event_location="Velmorath"),
        ],
    ),
    "ingest_failure_summary": example(
        "attempts, successes, skips, failures, missing_sessions, real_failures, open_rounds",
        [(7, 1, 1, 4, 1, 3, 1)],
        ingest_log=[
            make_ingest_attempt(1, "failed: timeout"),
            make_ingest_attempt(1, "success"),
            make_ingest_attempt(2, "failed: timeout"),
            make_ingest_attempt(2, "failed: again"),
            make_ingest_attempt(3, "failed: DOES NOT EXIST:\nsuch a Session Type"),
            make_ingest_attempt(4, "skipped_exists"),
            make_ingest_attempt(5, "Failed: not in this case"),
            make_ingest_attempt(1, "success", attempt_id=2),
        ],
    ),
    "manifest_reconciliation": example(
        "round_number, attempt_id, logged_rows, stored_rows, verdict",
        [
            (1, 2, 1, 1, "match"),
            (2, 4, 5, 1, "count_differs"),
            (3, None, None, 1, "not_logged"),
            (4, 6, 2, None, "not_stored"),
        ],
        ingest_log=[
            make_ingest_attempt(1, "success", rows_written=9),
            make_ingest_attempt(1, "success", rows_written=1),
            make_ingest_attempt(
                1, "success", rows_written=7, ingested_at_utc="unknown"
            ),
            make_ingest_attempt(2, "success", rows_written=5),
            make_ingest_attempt(3, "failed: timeout", rows_written=0),
            make_ingest_attempt(4, "success", rows_written=2),
        ],
        bronze_laps=[
            lap(),
            lap(round_number=2, session_type=None),
            lap(round_number=3),
        ],
    ),
    "redelivery_changes": example(
        "round_number, added_laps, removed_laps, changed_laps, same_laps, needs_reload",
        [(1, 1, 1, 1, 1, True), (2, 0, 0, 0, 1, False)],
        bronze_laps=[
            car(1, track_position=None),
            car(1, 2),
            car(1, 3),
            lap(round_number=2),
        ],
        feed_laps=[
            car(1, track_position=NAN),
            car(1, 2, lap_time=None),
            car(1, 2),
            car(1, 4),
            lap(round_number=2, team="Other"),
            lap(round_number=3),
        ],
    ),
}

GOLD_EXAMPLES = {
    "race_only_report": example(
        "round_number, row_order, driver, lap_number, position_text, points, personal_best",
        [
            (1, 1, "D1", 2, "2", 18, 80),
            (1, 2, "D2", 2, "2", 18, None),
            (1, 3, "D3", None, "DNS", 0, None),
            (2, 1, "D3", 1, "DNF", 0, 70),
            (2, 2, "D1", None, "DNS", 0, None),
            (2, 3, "D2", None, "DNS", 0, None),
        ],
        bronze_laps=[
            car(1, lap_time=80),
            car(1, 2, lap_time=90, session_type="S", track_position=2),
            car(2, 2, lap_time=None, session_type="Q", track_position=2.9),
            car(3, lap_time=70, round_number=2, track_position=None),
        ],
    ),
    "round_report_stored_types": example(
        "session_type, row_order, driver, points, personal_best, is_fastest_lap",
        [
            ("NONE", 1, "D3", 8, None, False),
            ("Q", 1, "D1", 8, 80, True),
            ("Q", 2, "D2", 7, 80, False),
            ("R", 1, "D1", 25, 60, True),
        ],
        bronze_laps=[
            car(1, lap_time=90),
            car(1, lap_time=60, driver=" d1", track_position=5),
            car(1, 2, lap_time=80, session_type="q"),
            car(2, lap_time=80, session_type="Q", track_position=2),
            car(3, lap_time=None, session_type=None),
        ],
    ),
}

QUALITY_EXAMPLES = {
    "table_profile": example(
        "column_name, data_type, row_count, null_count, filled_count",
        [
            ("season", "int", 3, 0, 3),
            ("speed_st", "double", 3, 2, 1),
            ("team", "string", 3, 1, 2),
        ],
        where="column_name IN ('season', 'speed_st', 'team')",
        bronze_laps=[
            lap(team="", speed_st=NAN),
            lap(team="nan", speed_st=0),
            lap(team=None),
        ],
    ),
    "null_rows": example(
        "lap_seq, null_columns, null_count",
        [(2, "driver,speed_st,session_type", 3), (3, "speed_st", 1)],
        bronze_laps=[
            lap(
                pit_in_time=1,
                pit_out_time=1,
                fresh_tyre=False,
                speed_i1=1,
                speed_i2=1,
                speed_fl=1,
            )
            | overrides
            for overrides in (
                {"speed_st": 1, "team": ""},
                {"session_type": None, "driver": None},
                {"speed_st": NAN},
            )
        ],
    ),
    "duplicate_key_count": example(
        "row_count, surplus_by_round, surplus_by_session, surplus_cleaned, exact_copies",
        [(9, 6, 5, 6, 2)],
        bronze_laps=[
            lap(speed_st=0.0),
            lap(speed_st=-0.0),
            lap(pit_in_time=5),
            lap(pit_out_time=5),
            lap(deleted_reason="x" * 9999),
            lap(session_type="S"),
            lap(driver="aaa "),
            lap(driver=None, lap_number=None, speed_st=NAN),
            lap(driver=None, lap_number=NAN),
        ],
    ),
    "driver_lap_counts": example(
        "row_order, driver, lap_count, cleaned_driver, needs_cleaning",
        [
            (1, "ZED", 2, "ZED", False),
            (2, " zed", 1, "ZED", True),
            (3, "ß", 1, "SS", True),
        ],
        bronze_laps=[
            lap(driver=code) for code in ("ß", "ZED", None, None, None, " zed", "ZED")
        ],
    ),
    "group_sizes": example(
        "column_name, column_value, row_count",
        [
            ("fresh_tyre", "true", 1),
            ("team", "Red", 2),
            ("team", "red", 1),
            ("tyre_compound", "", 1),
            ("tyre_compound", "SOFT", 1),
        ],
        where="column_name IN ('fresh_tyre', 'team', 'tyre_compound')",
        bronze_laps=[
            lap(team=" Red", tyre_compound="soft ", fresh_tyre=True),
            lap(team="red", tyre_compound=" "),
            lap(tyre_compound=None),
        ],
    ),
    "lap_integrity_audit": example(
        "driver_number, lap_count, missing_laps, clock_faults, sector_mismatches",
        [(1, 3, 2, 1, 0), (3, 1, 0, 0, 1), (4, 1, 0, 0, 1)],
        bronze_laps=[
            car(1),
            car(1, 2, session_time=None),
            car(1, 5, session_time=100),
            car(2, lap_time=3 + 10**6, **make_sector_times(1, 1, 1)),
            car(3, lap_time=4 + 10**6, **make_sector_times(1, 1, 1)),
            car(4, lap_time=LEAST, **make_sector_times(GREATEST, 1, 0)),
        ],
    ),
    "lap_time_outliers": example(
        "lap_time, median_time, median_deviation, direction",
        [(1, 101, 2, "fast"), (112, 101, 2, "slow")],
        bronze_laps=[
            *(
                car(n, 2, lap_time=t)
                for n, t in enumerate([1, 91, 100, 100, 102, 102, 104, 112])
            ),
            car(8, 2, lap_time=None),
            car(9, 2, lap_time=900, track_status="4"),
            *(
                car(n, 2, lap_time=t, round_number=2)
                for n, t in enumerate([90, 90, 500])
            ),
        ],
    ),
    "report_vs_results": example(
        "driver_number, derived_place, official_place, verdict",
        [
            (1, 1, 2, "differ"),
            (2, 2, 2, "agree"),
            (3, None, None, "agree"),
            (4, 4, None, "laps_only"),
            (5, None, 1, "results_only"),
        ],
        bronze_laps=[
            *make_car_results(1, 1, 1),
            *make_car_results(2, 2),
            *make_car_results(3, None),
            *make_car_results(4, 4),
        ],
        session_results=[
            result(1, 1),
            result(1, 2),
            result(2, 2.5),
            result(3, NAN),
            result(5, 1),
        ],
    ),
}

CHAMPIONSHIP_EXAMPLES = {
    "results_top5": example(
        "row_order, driver_number, finish_position",
        [(1, 3, 2), (2, 2, 2), (3, 4, 2), (4, 1, 9), (5, 5, None)],
        session_results=[
            result(1, 1),
            result(1, 9),
            result(2, 2, abbreviation="b"),
            result(3, 2, abbreviation="C"),
            result(4, 2),
            result(5, NAN),
            result(6, None),
        ],
    ),
    "result_revisions": example(
        "driver_number, old_place, new_place, new_status, points_change",
        [(1, 1, 3, None, -10), (2, 2, None, "Excluded", -18), (3, 1, 2, None, 0)],
        session_results=[
            result(1, 1),
            result(1, 1),
            result(1, 3),
            result(1, 3, result_id=3),
            result(2, 2),
            result(2, NAN, finish_status="Excluded"),
            result(3, 1, session_type="Q"),
            result(3, 2, session_type="Q"),
        ],
    ),
    "qualifying_vs_race": example(
        "driver_number, rounds, poles, mean_qualifying, mean_finish, places_gained, best_gain",
        [(1, 2, 1, 3, 3.5, -1, 2), (2, 1, 1, 1, 1, 0, 0)],
        bronze_laps=[*make_car_results(1, 4, 3, None), *make_car_results(2, 1, 1)],
        session_results=[
            result(number, position, round_number=round_number, session_type="Q")
            for number, positions in ((1, [1, 5.5, 1]), (2, [1, NAN]))
            for round_number, position in enumerate(positions, 1)
        ],
    ),
    "scoring_rule_impact": example(
        "driver_number, original_points, original_order, corrected_points, corrected_order,"
        " points_change",
        [
            (1, 43, 1, 51, 1, 8),
            (2, 43, 2, 43, 2, 0),
            (3, 0, 4, 0, 5, 0),
            (4, 7, 3, 7, 3, 0),
            (9, None, None, 7, 4, 7),
        ],
        bronze_laps=[
            *golden_laps(),
            lap(driver_number="9", session_type="S", track_position=2),
        ],
    ),
    "standings_progression": example(
        "round_number, driver_number, round_points, total_points, standing, gap_to_leader",
        [
            (1, 1, 25, 25, 1, 0),
            (1, 2, 0, 0, 2, 25),
            (1, 3, 0, 0, 2, 25),
            (2, 1, 0, 25, 1, 0),
            (2, 2, 25, 25, 1, 0),
            (2, 3, 1, 1, 3, 24),
        ],
        bronze_laps=[
            *make_car_results(1, 1, None),
            *make_car_results(2, 11, 2),
            *make_car_results(3, ..., 10),
            *make_car_results(2, ..., 2, session_type="S"),
        ],
    ),
    "rescore_standings": example(
        "scheme_order, driver_number, scheme_points, actual_points, actual_order",
        [(1, 1, 9, 25, 3), (2, 3, 9, 33, 2), (3, 2, 0, 36, 1)],
        bronze_laps=[
            *make_car_results(1, 1, None),
            *make_car_results(2, 2, 2),
            *make_car_results(3, ..., 1),
            *make_car_results(3, 1, session_type="S"),
        ],
        points_schemes=[
            {"scheme_name": "wins", "session_type": "R", "place": 1, "points": 9}
        ],
    ),
    "season_roster": example(
        "row_order, driver_number, team, sessions_present, first_round, last_round,"
        " sessions_missed, missed_rounds",
        [
            (1, 1, "Red", 1, 1, 1, 2, "2,10"),
            (2, 1, None, 1, 2, 2, 2, "1,10"),
            (3, 2, "Red", 3, 1, 10, 0, ""),
        ],
        bronze_laps=[
            car(1),
            car(1, round_number=2, team=None),
            *make_car_results(2, 1, 1),
            car(2, round_number=10),
        ],
    ),
    "driver_careers": example(
        "driver, seasons, points, races, wins, podiums, retirements, fastest_laps,"
        " longest_scoring_run",
        [("D1", 2, 56, 5, 1, 3, 1, 5, 3), ("D2", 1, 8, 1, 0, 0, 0, 0, 0)],
        bronze_laps=[
            *make_car_results(1, 1, None, 3, ..., 10),
            *make_car_results(7, 3, driver="D1", season=2027),
            *make_car_results(2, 11),
            *make_car_results(2, 1, session_type="S"),
            *make_car_results(3, 2, driver=None),
        ],
    ),
    "teammate_comparison": example(
        "driver_number, races, wins, losses, draws",
        [(1, 2, 1, 0, 2), (2, 1, 1, 0, 1), (3, 2, 0, 2, 1)],
        bronze_laps=[
            *make_car_results(1, 2, None, 1),
            *make_car_results(2, 2),
            *make_car_results(3, None, None),
            *make_car_results(4, 1, team=None),
            *make_car_results(5, 3, team=None),
            *make_car_results(6, 4, team="red"),
        ],
    ),
}

PACE_AND_TYRE_EXAMPLES = {
    "driver_fastest_lap": example(
        "round_number, driver_number, lap_number, lap_time, gap_to_best",
        [(1, 1, 2, 80, 0), (1, 2, 1, 95, 15), (2, 1, 1, LEAST, 0), (2, 2, 1, 90, None)],
        bronze_laps=[
            car(1, lap_time=70, is_personal_best=None),
            car(1, 2, lap_time=80),
            car(1, 3, lap_time=80),
            car(2, lap_time=95),
            car(3, lap_time=None),
            car(1, lap_time=LEAST, round_number=2),
            car(2, lap_time=90, round_number=2),
        ],
    ),
    "ideal_lap": example(
        "driver_number, best_lap, ideal_time, time_left, session_ideal",
        [(1, 62, 60, 2, 55), (2, None, None, None, 55), (3, 1, None, None, 55)],
        bronze_laps=[
            car(1, lap_time=62, **make_sector_times(10, 22, 30)),
            car(1, 2, lap_time=62, **make_sector_times(12, 20, 0)),
            car(1, 3, lap_time=3, is_deleted=True, **make_sector_times(1, 1, 1)),
            car(2, lap_time=None, **make_sector_times(5, None, 30)),
            car(3, lap_time=1, **make_sector_times(GREATEST, 99, 99)),
        ],
    ),
    "race_pace": example(
        "driver_number, clean_laps, median_s, mean_s, stddev_s, pace_ratio",
        [(1, 4, 80, 82, 4, 1), (2, 1, 100, 100, None, 1.25)],
        bronze_laps=[
            *(
                car(1, n, lap_time=t * SECOND)
                for n, t in enumerate([10, 80, 80, 80, 88], 1)
            ),
            car(2, 2, lap_time=100 * SECOND),
            car(2, 3, lap_time=None),
            car(3, 2, pit_in_time=1),
        ],
    ),
    "speed_trap_leaders": example(
        "trap, row_order, driver_number, lap_number, top_speed",
        [
            ("speed_fl", 1, 5, 1, 7),
            ("speed_st", 1, 4, 1, 310),
            ("speed_st", 2, 1, 2, 300),
            ("speed_st", 3, 2, 1, 300),
        ],
        bronze_laps=[
            *(car(1, n, speed_st=speed) for n, speed in enumerate([NAN, 300, 300], 1)),
            car(2, speed_st=300),
            car(3, speed_st=300),
            car(4, speed_st=310),
            car(5, speed_fl=7),
        ],
    ),
    "circuit_record_history": example(
        "round_number, venue, driver_number, lap_time, improvement, is_current",
        [(1, "HOMETOWN", 1, 80, 10, True), (2, "HOMETOWN", 1, 90, None, False)],
        event_schedule=[
            event(1, event_date="2026-04-01"),
            event(2, event_location=" hometown"),
            event(3, event_date="2026-05-01"),
            event(4, event_location=None),
        ],
        bronze_laps=[
            *(
                car(1, 2, round_number=n, lap_time=t)
                for n, t in enumerate([80, 90, 80, 50], 1)
            ),
            car(2, 2, lap_time=80),
        ],
    ),
    "stint_summary": example(
        "stint, first_lap, last_lap, lap_count, tyre_compound, start_tyre_life, fresh_tyre,"
        " clean_laps, mean_clean_s",
        [(1, 1, 4, 3, "HARD", 3, None, 2, 85), (2, 3, 3, 1, None, 1, True, 0, None)],
        bronze_laps=[
            car(1, tyre_life=3.5),
            car(1, 2, tyre_compound="hard", fresh_tyre=True, lap_time=80 * SECOND),
            car(1, 3, tyre_compound=None, fresh_tyre=True, stint=2, pit_out_time=1),
            car(1, 4, tyre_compound=None),
        ],
    ),
    "pit_stops": example(
        "driver_number, stop_number, lane_time, new_compound, lane_rank",
        [
            (1, 1, 20, "HARD", 1),
            (1, 2, None, None, None),
            (2, 1, 20, "SOFT", 1),
            (3, 1, 25, "SOFT", 3),
            (4, 1, None, "SOFT", None),
            (5, 1, None, "SOFT", None),
        ],
        bronze_laps=[
            *(
                car(n, pit_in_time=time)
                for n, time in enumerate([10, 10, 5, 30, LEAST], 1)
            ),
            car(1, 2, pit_out_time=30, pit_in_time=90, tyre_compound="HARD"),
            car(1, 4, pit_out_time=99),
            *(car(number, 2, pit_out_time=30) for number in (2, 3, 4, 5)),
        ],
    ),
    "tyre_strategies": example(
        "strategy, cars, classified, best_place, mean_place, points",
        [("SOFT>SOFT", 3, 2, 1, 2.5, 37), ("UNKNOWN", 1, 0, None, None, 0)],
        bronze_laps=[
            *map(car, (1, 2, 3)),
            *(
                car(n, 2, stint=2, track_position=pos)
                for n, pos in enumerate([1, 4, None], 1)
            ),
            car(4, tyre_compound=None, track_position=NAN),
            car(5, session_type="S"),
        ],
    ),
    "lap_chart": example(
        "lap_number, running_order, driver_number, gap_to_leader, ahead_number, gap_ahead,"
        " places_gained",
        [
            (1, 1, 1, 0, None, None, None),
            (1, 2, 2, 0, 1, 0, None),
            (2, 1, 2, 0, None, None, 1),
            (2, 2, 3, 5, 2, 5, None),
            (2, 3, 1, 7, 3, 2, -2),
        ],
        bronze_laps=[
            car(1),
            car(2),
            car(3, session_time=None),
            *(
                car(n, 2, session_time=time)
                for n, time in enumerate([207, 200, 205], 1)
            ),
        ],
    ),
}

TELEMETRY_EXAMPLES = {
    "lap_telemetry": example(
        "lap_number, sample_count, max_speed, mean_speed, distance_m, full_throttle_share,"
        " brake_share",
        [(1, 2, 72, 54, 30, 1, 0.5), (2, 2, 180, 126, 100, None, 0)],
        bronze_laps=[
            *(
                car(1, n, session_time=2 * n * SECOND, lap_time=2 * SECOND)
                for n in (1, 2)
            ),
            car(1, 3, session_time=6 * SECOND, lap_time=LEAST),
        ],
        car_samples=[
            *[sample(1, 36, throttle=98, brake=True)] * 2,
            sample(2, 72, throttle=104, brake=False),
            sample(3, None, brake=True),
            sample(4, 180),
        ],
    ),
    "speed_delta_by_distance": example(
        "driver_number, mark_m, speed, elapsed_s, reference_number, reference_elapsed_s",
        [
            (1, 50, 180, 1, 1, 1),
            (1, 100, 180, 2, 1, 2),
            (2, 50, 157.5, 1.25, 1, 1),
            (2, 100, 292.5, 1.75, 1, 2),
            (3, 100, 180, 2, 1, 2),
            (3, 150, 180, 3, 1, None),
        ],
        **make_speed_traces([180, 180], [90, 360], [None, 180, 180]),
    ),
    "mini_sector_leaders": example(
        "end_m, driver_number, time_s, margin_s",
        [(200, 1, 2, 0), (400, 2, 2, 2), (600, 2, 2, None)],
        **make_speed_traces([360, 360, 180, 180, NAN, 180], [360] * 6),
    ),
    "gear_usage": example(
        "gear, time_in_gear, upshifts, downshifts, time_share",
        [(3, 3 * SECOND, 1, 0, 0.75), (4, SECOND, 0, 1, 0.25)],
        car_samples=[
            sample(second, 100, gear=gear)
            for second, gear in [
                (0, 3),
                (1, 3),
                (1, 3),
                (2, None),
                (3, 4),
                (4, 3),
                (9, 5),
            ]
        ],
    ),
}

EXAMPLES = (
    INGEST_AND_SILVER_EXAMPLES
    | GOLD_EXAMPLES
    | QUALITY_EXAMPLES
    | CHAMPIONSHIP_EXAMPLES
    | PACE_AND_TYRE_EXAMPLES
    | TELEMETRY_EXAMPLES
)


def rounded(value):
    return round(value, 9) if isinstance(value, float) else value


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    """Submit the selected queries to a thread pool, since one query cannot saturate the cores."""

    def run_query(name, input_dir):
        tables, columns, _, where = EXAMPLES[name]
        result_df = catalogue.queries()[name](spark, write_inputs(input_dir, **tables))
        return [
            tuple(map(rounded, row))
            for row in values(result_df.filter(where), *columns)
        ]

    items = [item for item in request.session.items if "answers" in item.fixturenames]
    names = [item.callspec.params["name"] for item in items]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(answers, name):
    assert answers[name].result() == EXAMPLES[name].rows
