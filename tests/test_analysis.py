"""Tests for race analysis on small synthetic scenarios with results derived from racing rules."""

import pytest

from lapworks import schemas
from lapworks.analysis import careers, championship, race, tyres
from lapworks.gold.classification import compute_car_results
from lapworks.silver.cleaning import session_laps
from tests.builders import SECOND, event, frame, lap, values


@pytest.fixture
def laps(spark):
    return lambda rows: session_laps(frame(spark, schemas.BRONZE_LAPS, rows))


def make_race_results(**positions_by_driver):
    """Build one-lap races from each driver's finishing positions, one position per round."""
    return [
        lap(
            driver=driver,
            driver_number=str(car),
            round_number=number,
            track_position=position,
        )
        for car, (driver, positions) in enumerate(positions_by_driver.items(), 1)
        for number, position in enumerate(positions, 1)
    ]


def test_countback_compares_all_positions_and_ranks_any_finish_above_none(laps):
    season = make_race_results(
        A=[3, 5], B=[1, None], C=[1, 40], D=[30, 1], E=[1, 30], F=[2, None]
    )
    standings = championship.compute_countback_standings(
        compute_car_results(laps(season))
    )
    assert values(standings, "row_order", "driver_number", "is_tied") == [
        (1, 4, True),
        (2, 5, True),
        (3, 3, True),
        (4, 2, True),
        (5, 1, True),
        (6, 6, False),
    ]


@pytest.mark.parametrize(
    ("last_format", "clinched"), [("conventional", True), ("sprint", False)]
)
def test_33_point_lead_clinches_title_unless_sprint_remains(
    spark, laps, last_format, clinched
):
    results = compute_car_results(laps(make_race_results(A=[1, 1], B=[3, 9])))
    rounds = [event(1), event(2), event(3, event_format=last_format)]
    contention = championship.compute_title_contention(
        results, frame(spark, schemas.EVENT_SCHEDULE, rounds)
    )
    assert values(contention, "driver_number", "can_win", "has_clinched") == [
        (1, True, clinched),
        (2, not clinched, False),
    ]


def test_team_history_starts_new_period_on_rejoining_but_not_on_new_season(laps):
    races = [(2024, 1, "Red"), (2025, 4, "Red"), (2025, 5, "Blue"), (2026, 1, "Red")]
    rows = [
        lap(season=season, round_number=number, team=team)
        for season, number, team in races
    ]
    team_history = careers.build_team_history(compute_car_results(laps(rows)))
    assert values(
        team_history, "spell_number", "team", "races", "until_round", "is_current"
    ) == [
        (1, "Red", 2, 5, False),
        (2, "Blue", 1, 1, False),
        (3, "Red", 1, None, True),
    ]


def test_undercut_one_lap_before_leader_can_take_the_lead(laps):
    session_times = {"1": [90, 180, 275, 385], "2": [91, 185, 292, 380]}
    pit_stops = {("1", 3), ("2", 2)}
    rows = [
        lap(driver_number=car, lap_number=number, session_time=elapsed_s * SECOND)
        | {"pit_in_time": elapsed_s * SECOND if (car, number) in pit_stops else None}
        for car in session_times
        for number, elapsed_s in enumerate(session_times[car], 1)
    ]
    undercuts = race.find_undercuts(laps(rows))
    assert values(undercuts, "driver_number", "rival_lap", "gap_before", "outcome") == [
        (2, 3, SECOND, "ahead")
    ]
    leaders = race.find_lead_intervals(laps(rows))
    assert values(leaders, "driver_number", "first_lap", "last_lap") == [
        (1, 1, 3),
        (2, 4, 4),
    ]


def test_merges_adjacent_and_nested_caution_intervals(laps):
    intervals = [
        (0, 100, "4"),
        (10, 20, "5"),
        (100, 150, "671"),
        (151, 160, "4"),
        (140, 155, "12"),
    ]
    rows = [
        lap(
            driver_number=str(car),
            session_time=end,
            lap_time=end - start,
            track_status=status,
        )
        for car, (start, end, status) in enumerate(intervals)
    ]
    periods = race.find_caution_periods(laps(rows))
    assert values(
        periods, "period_number", "start_time", "end_time", "cars", "has_red_flag"
    ) == [
        (1, 0, 150, 3, True),
        (2, 151, 160, 1, False),
    ]


def test_tyre_degradation_fit_controls_for_car_pace(laps):
    rows = [
        lap(
            driver_number=car,
            lap_number=age + 1,
            tyre_life=age,
            lap_time=(pace + age) * 10**8,
        )
        for car, pace, ages in (("1", 900, (1, 2, 3)), ("2", 990, (11, 12, 13)))
        for age in ages
    ]
    assert values(tyres.fit_degradation(laps(rows)), "loss_per_lap_s") == pytest.approx(
        [0.1]
    )
