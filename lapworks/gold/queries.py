"""Queries that run the report, standings and publishing jobs on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from lapworks.defaults import RUN_TIME
from lapworks.gold import jobs, publishing
from lapworks.gold.reports import build_session_reports
from lapworks.gold.standings import compute_driver_totals, rank_drivers, rank_teams
from lapworks.silver.cleaning import build_classic_laps, session_laps
from lapworks.sources.inputs import read_input
from lapworks.sources.lake import Lake
from lapworks.workspace import checkpoint


def _load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_classic_laps(read_input(spark, data_dir, "bronze_laps"))


def _build_lake_with_reports(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark, data_dir)
    silver = _load_silver(spark, data_dir)
    lake.reports.replace(build_session_reports(silver), silver)
    return lake


def round_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build race and sprint reports from stored silver: position, points, best lap, DNF and DNS."""
    lake = Lake.scratch(spark, data_dir)
    silver = _load_silver(spark, data_dir)
    lake.silver.replace(silver, silver)
    return jobs.store_reports(lake, jobs.load_silver(lake))


def round_report_stored_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report per stored session type, scoring all non-race sessions as sprints."""
    return jobs.store_reports_by_type(
        Lake.scratch(spark, data_dir), _load_silver(spark, data_dir)
    )


def race_only_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one report per round, treating laps from all sessions as a single race."""
    return jobs.store_pooled_reports(
        Lake.scratch(spark, data_dir), _load_silver(spark, data_dir)
    )


def session_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every race and sprint using the corrected rules, with one row per car number."""
    laps = session_laps(read_input(spark, data_dir, "bronze_laps"))
    return jobs.store_classifications(Lake.scratch(spark, data_dir), laps)


def driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum points per car number from the stored reports, then rank and publish the standings."""
    lake = _build_lake_with_reports(spark, data_dir)
    return jobs.store_driver_standings(lake, jobs.load_reports(lake))


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish team standings, attributing each driver's season total to their first team."""
    driver_totals = compute_driver_totals(
        build_session_reports(_load_silver(spark, data_dir))
    )
    return jobs.store_team_standings(
        Lake.scratch(spark, data_dir), checkpoint(driver_totals)
    )


def publish_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each championship's leader as JSON for the website, then read it back."""
    return publishing.publish_leaders(
        _build_lake_with_reports(spark, data_dir), RUN_TIME
    )


def report_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one JSON file per session in finishing order, then read the files back."""
    lake = _build_lake_with_reports(spark, data_dir)
    publishing.publish_reports(lake, jobs.load_reports(lake))
    return publishing.read_published_reports(lake)


def standings_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export driver and team standings as CSV in rank order, then read them back."""
    lake = Lake.scratch(spark, data_dir)
    drivers = rank_drivers(build_session_reports(_load_silver(spark, data_dir)))
    publishing.export_standings_csv(lake, drivers, rank_teams(drivers))
    return publishing.read_standings_csv(lake)
