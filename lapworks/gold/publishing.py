"""Website JSON documents and CSV exports, built from stored reports and standings."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapworks import files, schemas
from lapworks.functions.times import format_iso_timestamp
from lapworks.gold.standings import BY_POINTS, compute_driver_totals
from lapworks.keys import CHAMPIONSHIP_KEYS, SESSION_KEYS
from lapworks.operators.joins import null_safe_join
from lapworks.operators.ordering import keep_first
from lapworks.sources import documents
from lapworks.sources.inputs import Seasons, filter_seasons, require_rows
from lapworks.sources.lake import Lake
from lapworks.workspace import checkpoint, run_concurrently

TITLE = "Championship leader"
TAGLINE = "Who is ahead after the latest session."

_LEADER_DOCUMENT = """
    leader struct<position: int, driver: string, team: string, points: bigint>,
    lastUpdated string"""


def _drop_row_order(schema: schemas.Schema) -> schemas.Schema:
    return {
        name: data_type for name, data_type in schema.items() if name != "row_order"
    }


def get_current_leaders(lake: Lake, seasons: Seasons = None) -> DataFrame:
    """Return each championship's leader from its stored standings, even if they are stale.

    Standings that were written empty have no leader. If standings were never written, the leader
    is computed from the stored reports without being saved.
    """
    table = lake.driver_standings
    if table.loads():
        require_rows(table.read(), "rows in the stored standings")
    stored_leaders = table.read(seasons).filter("row_order = 1").drop("row_order")
    ranked_keys = stored_leaders.selectExpr(*CHAMPIONSHIP_KEYS).union(
        table.replaced(seasons)
    )
    unranked_reports = null_safe_join(
        lake.reports.read(seasons), ranked_keys, CHAMPIONSHIP_KEYS, "left_anti"
    )
    return stored_leaders.unionByName(
        keep_first(
            compute_driver_totals(unranked_reports), CHAMPIONSHIP_KEYS, BY_POINTS
        )
    )


def publish_leaders(
    lake: Lake,
    run_time: datetime,
    seasons: Seasons = None,
    title: str = TITLE,
    tagline: str = TAGLINE,
) -> DataFrame:
    """Write one JSON leader document per championship, then read back and return the documents.

    If a championship no longer has standings, its existing document is overwritten with `null`.
    """
    leaders = require_rows(
        checkpoint(get_current_leaders(lake, seasons)), "standings or reports"
    )
    metadata = {
        "title": title,
        "tagline": tagline,
        "lastUpdated": format_iso_timestamp(run_time, zone="Z"),
    }
    leader_expr = "struct(1 AS position, driver, team, points) AS leader"
    json_expr = documents.json_object(
        ["season", "title", "tagline", leader_expr, "lastUpdated"]
    )
    lines = leaders.withColumns(
        {name: F.lit(value) for name, value in metadata.items()}
    ).selectExpr(*CHAMPIONSHIP_KEYS, "1 AS line_order", f"{json_expr} AS value")
    path = lake.path("site/leader")
    if files.exists(lake.spark, path):
        published = documents.list_documents(lake.spark, path, schemas.CHAMPIONSHIP_KEY)
        stale = filter_seasons(published, seasons).join(
            leaders, CHAMPIONSHIP_KEYS, "left_anti"
        )
        tombstones = stale.selectExpr(
            *CHAMPIONSHIP_KEYS, "1 AS line_order", "'null' AS value"
        )
        lines = lines.unionByName(checkpoint(tombstones))
    documents.write_documents(lines, path, CHAMPIONSHIP_KEYS)
    return (
        filter_seasons(
            documents.read_documents(lake.spark, path, schemas.CHAMPIONSHIP_KEY),
            seasons,
        )
        .filter("value <> 'null'")
        .selectExpr("*", f"from_json(value, '{_LEADER_DOCUMENT}') AS document")
        .selectExpr(
            *CHAMPIONSHIP_KEYS,
            "document.leader.position AS leader_position",
            "document.leader.driver",
            "document.leader.team",
            "document.leader.points",
            "document.lastUpdated AS last_updated",
            "value AS leader_json",
        )
    )


def get_reported_sessions(reports: DataFrame) -> DataFrame:
    """Return the distinct keys of sessions that have a report."""
    return reports.filter("row_order = 1").selectExpr(*SESSION_KEYS)


def publish_reports(
    lake: Lake,
    reports: DataFrame,
    championships: DataFrame | None = None,
    reported_sessions: DataFrame | None = None,
) -> None:
    """Write each session's stored report as one JSON array, with times in milliseconds.

    Within `championships` (by default, those with reports), published sessions that no longer have
    a report are overwritten with an empty array to avoid stale data. Pass `reported_sessions` if
    it is already computed to avoid an extra scan.
    """
    path = lake.path("site/reports")
    target_sessions = (
        get_reported_sessions(reports)
        if reported_sessions is None
        else reported_sessions
    )
    if files.exists(lake.spark, path):
        published = documents.list_documents(lake.spark, path, schemas.SESSION_KEY)
        overwrite_scope = target_sessions if championships is None else championships
        existing_sessions = published.join(
            overwrite_scope, CHAMPIONSHIP_KEYS, "left_semi"
        ).selectExpr(*SESSION_KEYS)
        target_sessions = checkpoint(
            target_sessions.union(existing_sessions).distinct()
        )
    reports_ms = reports.withColumn(
        "personal_best", F.expr("personal_best div 1000000")
    )
    documents.write_json_arrays(reports_ms, target_sessions, path)


def read_published_reports(lake: Lake) -> DataFrame:
    """Parse the published JSON reports into one row per array element."""
    element_schema = _drop_row_order(schemas.SESSION_REPORT)
    reports = documents.read_json_arrays(
        lake.spark, lake.path("site/reports"), schemas.SESSION_KEY, element_schema
    )
    value_cols = [name for name in element_schema if name not in SESSION_KEYS]
    return reports.selectExpr(
        *SESSION_KEYS, "array_index", *value_cols
    ).withColumnRenamed("personal_best", "personal_best_ms")


def export_standings_csv(lake: Lake, drivers: DataFrame, teams: DataFrame) -> None:
    """Export driver and team standings as ordered CSV. Driver rows start with a 0-based index."""
    driver_export = drivers.selectExpr(
        "row_order - 1 AS csv_index", *schemas.DRIVER_STANDINGS
    )
    team_export = teams.selectExpr(*schemas.TEAM_STANDINGS)
    run_concurrently(
        lake.spark,
        lambda: documents.write_ordered_csv(
            driver_export, lake.path("exports/drivers"), CHAMPIONSHIP_KEYS
        ),
        lambda: documents.write_ordered_csv(
            team_export, lake.path("exports/teams"), CHAMPIONSHIP_KEYS
        ),
    )


def read_standings_csv(lake: Lake) -> DataFrame:
    """Read the driver and team CSV exports, adding a line number within each championship."""

    def read_export(name: str, schema: schemas.Schema) -> DataFrame:
        lines = documents.read_csv(
            lake.spark, lake.path(f"exports/{name}"), _drop_row_order(schema)
        )
        numbered_lines = documents.with_line_number(lines, CHAMPIONSHIP_KEYS)
        return numbered_lines.withColumn("export_name", F.lit(name))

    drivers, teams = run_concurrently(
        lake.spark,
        lambda: read_export(
            "drivers", {"csv_index": "bigint", **schemas.DRIVER_STANDINGS}
        ),
        lambda: read_export("teams", schemas.TEAM_STANDINGS),
    )
    return drivers.unionByName(teams, allowMissingColumns=True).selectExpr(
        "export_name",
        *CHAMPIONSHIP_KEYS,
        "line_number",
        "csv_index",
        "driver_number",
        "driver",
        "team",
        "points",
    )
