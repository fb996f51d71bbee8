"""Entry points that run ingest jobs and reports against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lapworks.defaults import RUN_TIME, SEARCH_TERMS
from lapworks.ingest import inventory, manifests, selection
from lapworks.ingest.jobs import IngestJob, compute_coverage
from lapworks.ingest.schedule import completed_rounds, find_events
from lapworks.keys import SESSION_KEYS
from lapworks.sources.inputs import read_input
from lapworks.sources.lake import Lake


def _build_ingest_job(
    spark: SparkSession, data_dir: str, **policy_options: bool
) -> IngestJob:
    lake = Lake.scratch(spark, data_dir)
    return IngestJob.from_folder(
        lake, data_dir, RUN_TIME, policy=selection.IngestPolicy(**policy_options)
    )


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default ingest: load the latest available race and sprint missing from bronze."""
    laps = _build_ingest_job(spark, data_dir).run().laps
    return laps.selectExpr(
        "lap_seq",
        *SESSION_KEYS,
        "driver",
        "driver_number",
        "team",
        "session_time",
        "lap_time",
        "lap_start_date",
        "track_status",
        "event_name",
        "ingested_at_utc",
    )


def ingest_with_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt the latest missing sessions, even those without laps, and return the manifest."""
    manifest = _build_ingest_job(spark, data_dir, fallback=False).run().manifest
    return manifest.selectExpr(
        *SESSION_KEYS,
        "event_name",
        "rows_written",
        "substring_index(run_status, ':', 1) AS outcome",
        "run_status",
        "file_path",
        "ingested_at_utc",
    )


def ingest_force_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload each championship's latest round and return checksums for all stored sessions."""
    job = _build_ingest_job(spark, data_dir, force=True)
    reloaded = job.run().manifest.selectExpr(
        *SESSION_KEYS, "rows_written > 0 AS reloaded"
    )
    checksums = inventory.compute_session_checksums(job.lake.bronze.read())
    return checksums.join(reloaded, SESSION_KEYS, "left").fillna(False, "reloaded")


def ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every missing session that has laps and report coverage of completed sessions."""
    job = _build_ingest_job(spark, data_dir, backfill=True)
    manifest = job.run().manifest
    expected_sessions = selection.get_expected_sessions(job.completed())
    return compute_coverage(expected_sessions, job.lake.bronze.read(), manifest)


def ingest_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the sessions selected under each run mode and fallback setting, without writing."""
    session_counts = selection.with_session_row_counts(
        selection.get_expected_sessions(completed_schedule(spark, data_dir)),
        read_input(spark, data_dir, "bronze_laps"),
        read_input(spark, data_dir, "feed_laps"),
    )
    return selection.compare_policies(session_counts)


def completed_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schedule's completed rounds with their ingest priority."""
    return completed_rounds(read_input(spark, data_dir, "event_schedule"), RUN_TIME)


def lookup_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up round numbers by partial event name or location."""
    return find_events(read_input(spark, data_dir, "event_schedule"), SEARCH_TERMS)


def bronze_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ingested session with its row count, object path and ingest time."""
    return inventory.describe_sessions(read_input(spark, data_dir, "bronze_laps"))


def bronze_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far bronze lags each championship's schedule, for alerting on late ingests."""
    bronze = read_input(spark, data_dir, "bronze_laps")
    return inventory.compute_freshness(completed_schedule(spark, data_dir), bronze)


def ingest_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the ingest log by outcome to identify retryable failures."""
    return manifests.summarise_attempts(read_input(spark, data_dir, "ingest_log"))


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing or unlogged sessions by reconciling the ingest log with bronze row counts."""
    return manifests.reconcile_with_bronze(
        read_input(spark, data_dir, "ingest_log"),
        read_input(spark, data_dir, "bronze_laps"),
    )
