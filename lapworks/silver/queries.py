"""Cleaning jobs that run against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lapworks.keys import CAR_KEYS, LAP_KEYS, SESSION_KEYS
from lapworks.silver import jobs
from lapworks.silver.cleaning import REQUIRED_COLUMNS, build_classic_quarantine
from lapworks.silver.corrections import compare_deliveries
from lapworks.sources.inputs import read_input
from lapworks.sources.lake import Lake


def clean_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver using the classic rules: deduplicate, clean, cast and add ten quality flags."""
    return jobs.build_silver(Lake.scratch(spark, data_dir), sprints_last=False)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return laps quarantined by the classic rules, with the raw values that failed to parse."""
    invalid_laps = build_classic_quarantine(read_input(spark, data_dir, "bronze_laps"))
    return invalid_laps.selectExpr(
        "lap_seq", *SESSION_KEYS, "driver", *REQUIRED_COLUMNS, "offending_columns"
    )


def clean_silver_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver only for championships with no invalid laps; return all validation results."""
    return jobs.build_silver_strictly(Lake.scratch(spark, data_dir), sprints_last=False)


def session_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lap table used for analysis, deduplicating race and sprint laps separately."""
    return jobs.build_session_laps(Lake.scratch(spark, data_dir))


def merge_lap_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned laps, upsert new and corrected laps from the feed, and return the table."""
    lake = Lake.scratch(spark, data_dir)
    jobs.build_session_laps(lake)
    jobs.merge_corrections(lake, read_input(spark, data_dir, "feed_laps"))
    return lake.session_laps.read().selectExpr(
        *LAP_KEYS,
        "driver",
        "team",
        "session_time",
        "lap_time",
        "track_position",
        "merge_action",
    )


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed with bronze to determine which stored sessions need a reload."""
    feed = read_input(spark, data_dir, "feed_laps")
    bronze = read_input(spark, data_dir, "bronze_laps")
    return compare_deliveries(bronze, feed)


def silver_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export raw and cleaned laps to CSV; return the cleaned laps with the raw `deleted_reason`."""
    raw_laps, cleaned_laps = jobs.export_for_inspection(Lake.scratch(spark, data_dir))
    return cleaned_laps.join(
        raw_laps.selectExpr("lap_seq", "deleted_reason"), "lap_seq"
    ).selectExpr(
        "lap_seq",
        *CAR_KEYS,
        "event_name",
        "driver",
        "team",
        "lap_number",
        "lap_time",
        "tyre_compound",
        "speed_st",
        "is_personal_best",
        "is_sector_complete",
        "is_green_flag",
        "deleted_reason",
    )
