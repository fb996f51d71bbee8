"""Championship, career, pace and strategy queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lapworks.analysis import careers, championship, official, pace, race, tyres
from lapworks.defaults import RUN_TIME
from lapworks.gold.classification import compute_car_results
from lapworks.gold.reports import compute_car_points
from lapworks.ingest.schedule import get_latest_rounds, completed_rounds
from lapworks.silver.cleaning import (
    build_classic_laps,
    find_large_rounds,
    read_session_laps,
)
from lapworks.sources.inputs import read_input


def _load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_car_results(read_session_laps(spark, data_dir))


def results_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five finishers per session from the latest official results."""
    return official.get_top_finishers(read_input(spark, data_dir, "session_results"))


def result_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return official results revised after publication, with the points gained or lost."""
    return official.find_result_revisions(
        read_input(spark, data_dir, "session_results")
    )


def qualifying_vs_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions gained from qualifying to race finish per driver and season."""
    official_results = read_input(spark, data_dir, "session_results")
    return official.compute_positions_gained(
        _load_results(spark, data_dir), official_results
    )


def team_standings_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams, attributing points to the driver's team at the time they were scored."""
    return championship.compute_team_standings(_load_results(spark, data_dir))


def standings_countback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers with the countback tie-break: most wins, then most second places, and so on."""
    return championship.compute_countback_standings(_load_results(spark, data_dir))


def scoring_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver's points and rank under the classic and corrected rules."""
    classic_points = compute_car_points(
        build_classic_laps(read_input(spark, data_dir, "bronze_laps"))
    )
    return championship.compare_scorings(classic_points, _load_results(spark, data_dir))


def standings_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's cumulative points, rank and gap to the leader after each round."""
    return championship.compute_standings_by_round(_load_results(spark, data_dir))


def title_contention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which drivers can still win the title and which have clinched it."""
    calendar = get_latest_rounds(read_input(spark, data_dir, "event_schedule"))
    return championship.compute_title_contention(
        _load_results(spark, data_dir), calendar
    )


def rescore_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute driver standings under each alternative points scheme."""
    schemes = read_input(spark, data_dir, "points_schemes")
    return championship.compare_points_schemes(_load_results(spark, data_dir), schemes)


def season_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's entry list with the rounds each entry missed."""
    return careers.build_entry_lists(read_session_laps(spark, data_dir))


def driver_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return driver-team validity ranges for point-in-time lookups by race."""
    return careers.build_team_history(_load_results(spark, data_dir))


def driver_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return starts, wins, podiums and scoring streaks per driver, for profile pages."""
    return careers.compute_career_stats(_load_results(spark, data_dir))


def teammate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return head-to-head records within each team, which controls for car performance."""
    return careers.compare_teammates(_load_results(spark, data_dir))


def driver_fastest_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's fastest valid lap with sector times, tyres and gap to the session best."""
    return pace.with_gap_to_best(pace.fastest_laps(read_session_laps(spark, data_dir)))


def ideal_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each car's best lap with the sum of its best sector times."""
    return pace.compute_ideal_laps(read_session_laps(spark, data_dir))


def race_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's clean-lap median, mean, stddev and ratio to the session's best median."""
    return pace.compute_pace_stats(read_session_laps(spark, data_dir))


def speed_trap_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three fastest cars at each of a session's four speed traps."""
    return pace.get_speed_trap_leaders(read_session_laps(spark, data_dir))


def circuit_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each circuit's lap record history, flagging the current record."""
    completed = completed_rounds(
        read_input(spark, data_dir, "event_schedule"), RUN_TIME
    )
    return pace.build_lap_record_history(read_session_laps(spark, data_dir), completed)


def stint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lap range, length and pace of each car's tyre stints."""
    return tyres.summarise_stints(read_session_laps(spark, data_dir))


def pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pit stop with its pit lane time, rank within the session and tyre change."""
    return tyres.extract_pit_stops(
        read_session_laps(spark, data_dir), find_large_rounds(spark, data_dir)
    )


def tyre_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each race's results by tyre compound sequence."""
    return tyres.summarise_strategies(read_session_laps(spark, data_dir))


def tyre_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tyre degradation per race and compound, in seconds per lap."""
    return tyres.fit_degradation(read_session_laps(spark, data_dir))


def lap_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running order and gaps at the end of each lap."""
    return race.build_lap_chart(
        read_session_laps(spark, data_dir), find_large_rounds(spark, data_dir)
    )


def lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaders of each race and sprint with the lap ranges they led."""
    return race.find_lead_intervals(read_session_laps(spark, data_dir))


def undercut_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undercut attempts (pitting just before the car ahead) and their outcomes."""
    return race.find_undercuts(read_session_laps(spark, data_dir))


def caution_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the start and end of each caution period from the lap data."""
    return race.find_caution_periods(
        read_session_laps(spark, data_dir), find_large_rounds(spark, data_dir)
    )
