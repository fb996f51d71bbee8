"""Jobs that write reports and standings, fully overwriting only the targeted championships.

The `championships` argument selects which to overwrite and defaults to those in the job's input.
Passing it explicitly also clears championships whose input is now empty.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from lapworks import files, schemas
from lapworks.errors import MissingInputError
from lapworks.gold import reports
from lapworks.gold.classification import classify_sessions
from lapworks.gold.standings import rank_drivers, rank_teams
from lapworks.keys import CHAMPIONSHIP_KEYS
from lapworks.sources.documents import write_json_arrays
from lapworks.sources.inputs import (
    Seasons,
    has_rows,
    filter_seasons,
    read_parquet,
    require_columns,
    require_rows,
)
from lapworks.sources.lake import Lake
from lapworks.sources.tables import Table, get_championships_to_replace
from lapworks.workspace import run_concurrently


def load_silver(
    lake: Lake, seasons: Seasons = None, fallback_file: str | None = None
) -> DataFrame:
    """Load silver laps for the given seasons, falling back to a Parquet file if there are none."""
    stored_laps = lake.silver.read(seasons)
    if has_rows(stored_laps):
        return stored_laps
    if fallback_file is None or not files.exists(lake.spark, fallback_file):
        raise MissingInputError("found no silver laps, and no file to read instead")
    require_columns(lake.spark, fallback_file, reports.REQUIRED_COLUMNS)
    fallback_laps = read_parquet(lake.spark, fallback_file, schemas.SILVER_LAPS)
    return require_rows(
        filter_seasons(fallback_laps, seasons), f"silver laps in {fallback_file}"
    )


def load_reports(lake: Lake, seasons: Seasons = None) -> DataFrame:
    """Load the race and sprint reports for the given seasons."""
    return require_rows(lake.reports.read(seasons), "session reports")


def as_json_table(table: Table) -> Table:
    """Return the JSON Lines version of a table."""
    return replace(table, path=f"{table.path}_json", file_format="json")


def store_reports(
    lake: Lake, silver: DataFrame, championships: DataFrame | None = None
) -> DataFrame:
    """Write the race and sprint reports as Parquet and JSON, and return the written rows.

    All reports in a championship are overwritten together, because a new entrant adds placeholder
    rows to earlier rounds.
    """
    session_reports = reports.build_session_reports(silver)
    return _store_with_json_lines(
        lake.reports, session_reports, _championships_or_default(championships, silver)
    )


def store_reports_by_type(lake: Lake, silver: DataFrame) -> DataFrame:
    """Write a report for every session type in silver, as Parquet and JSON."""
    reports_by_type = reports.build_reports_by_stored_type(silver)
    return _store_with_json_lines(lake.reports_by_type, reports_by_type, silver)


def store_pooled_reports(lake: Lake, silver: DataFrame) -> DataFrame:
    """Write one report per round, ignoring session type."""
    return _store(lake.pooled_reports, reports.pooled_reports(silver), silver)


def store_classifications(lake: Lake, session_laps: DataFrame) -> DataFrame:
    """Write the session results computed with the corrected rules."""
    return _store(lake.classifications, classify_sessions(session_laps), session_laps)


def store_driver_standings(lake: Lake, session_reports: DataFrame) -> DataFrame:
    """Write driver standings as Parquet and publish one JSON array per championship."""
    drivers = _store(
        lake.driver_standings, rank_drivers(session_reports), session_reports
    )
    _publish(lake, "drivers", drivers, drivers)
    return drivers


def store_team_standings(
    lake: Lake, driver_standings: DataFrame, championships: DataFrame | None = None
) -> DataFrame:
    """Write team standings as Parquet and publish one JSON array per championship."""
    championships = _championships_or_default(championships, driver_standings)
    teams = _store(lake.team_standings, rank_teams(driver_standings), championships)
    _publish(lake, "teams", teams, championships)
    return teams


def store_standings(
    lake: Lake, session_reports: DataFrame, championships: DataFrame | None = None
) -> None:
    """Write and publish the driver and team standings."""
    championships = _championships_or_default(championships, session_reports)
    drivers = _store(
        lake.driver_standings, rank_drivers(session_reports), championships
    )
    run_concurrently(
        lake.spark,
        lambda: _publish(lake, "drivers", drivers, championships),
        lambda: store_team_standings(lake, drivers, championships),
    )


def _championships_or_default(
    championships: DataFrame | None, default: DataFrame
) -> DataFrame:
    return default if championships is None else championships


def _store(table: Table, df: DataFrame, championships: DataFrame) -> DataFrame:
    return table.rows_of(table.replace(df, championships))


def _store_with_json_lines(
    table: Table, df: DataFrame, championships: DataFrame
) -> DataFrame:
    championships = get_championships_to_replace(
        [table, as_json_table(table)], championships
    )
    written_df = _store(table, df, championships)
    as_json_table(table).replace(written_df, championships)
    return written_df


def _publish(
    lake: Lake, name: str, standings: DataFrame, championships: DataFrame
) -> None:
    document_keys = championships.selectExpr(*CHAMPIONSHIP_KEYS).distinct()
    write_json_arrays(standings, document_keys, lake.path(f"site/{name}"))
