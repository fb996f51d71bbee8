"""Profiling and audit queries that run against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lapworks.analysis.official import get_latest_results
from lapworks.gold.classification import compute_car_results
from lapworks.quality import audits, profile, sketches
from lapworks.silver.cleaning import find_large_rounds, read_session_laps
from lapworks.sources.inputs import read_input


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw column completeness per championship to detect feeds that stopped sending data."""
    return profile.profile_columns(read_input(spark, data_dir, "bronze_laps"))


def null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return laps with missing values, along with the names of their null columns."""
    return profile.find_rows_with_nulls(read_input(spark, data_dir, "bronze_laps"))


def duplicate_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each deduplication key would remove."""
    return profile.count_duplicates(read_input(spark, data_dir, "bronze_laps"))


def driver_lap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw driver codes by lap count to expose misspellings; flag codes that need cleaning."""
    return profile.count_laps_by_raw_driver_code(
        read_input(spark, data_dir, "bronze_laps")
    )


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count laps per categorical value (compound, team, event, etc.) to find unexpected values."""
    return profile.count_laps_by_value(read_input(spark, data_dir, "bronze_laps"))


def lap_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cars with inconsistent timing data, with a count for each type of violation."""
    return audits.find_inconsistent_cars(read_session_laps(spark, data_dir))


def lap_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return green-flag laps with outlier times, likely caused by a spin or a timing error."""
    return audits.find_outlier_laps(
        read_session_laps(spark, data_dir), find_large_rounds(spark, data_dir)
    )


def report_vs_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between the on-track finishing order and the official results."""
    return audits.compare_with_official(
        compute_car_results(read_session_laps(spark, data_dir)),
        get_latest_results(read_input(spark, data_dir, "session_results")),
    )


def approx_lap_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lap time percentiles per season and tyre compound without sorting."""
    return sketches.estimate_lap_time_percentiles(
        read_input(spark, data_dir, "bronze_laps")
    )


def approx_distinct_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct driver and team counts using sketches that can be merged across seasons."""
    return sketches.estimate_distinct_drivers_and_teams(
        read_input(spark, data_dir, "bronze_laps")
    )


def approx_frequent_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team names that account for at least 1% of all laps, with approximate counts."""
    return sketches.find_frequent_teams(read_input(spark, data_dir, "bronze_laps"))
