"""Publish and read the index that a website uses to locate its documents.

Spark generates new output file names on every run, so each document has a stable address such
as `series=1/season=2026/round=03/report.json`, and the index maps addresses to files. The index
is JSON Lines sorted by address. Its part files are listed at the fixed path `site/index.json`.
"""

import json
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapworks import files, schemas
from lapworks.functions.clauses import aliased_exprs
from lapworks.functions.paths import championship_path, session_path
from lapworks.gold.publishing import get_reported_sessions
from lapworks.keys import CHAMPIONSHIP_KEYS
from lapworks.sources import documents
from lapworks.sources.inputs import Seasons, empty_dataframe
from lapworks.sources.lake import Lake
from lapworks.sources.tables import new_run_id
from lapworks.workspace import checkpoint

INDEX_FILE = "site/index.json"

# Maps each document folder to its key schema and the SQL expression for a document's address.
_DOCUMENT_TYPES = {
    "site/reports": (schemas.SESSION_KEY, session_path("report.json")),
    "site/drivers": (schemas.CHAMPIONSHIP_KEY, championship_path("standings.json")),
    "site/teams": (schemas.CHAMPIONSHIP_KEY, championship_path("team_standings.json")),
    "site/leader": (schemas.CHAMPIONSHIP_KEY, championship_path("hero.json")),
}
_ENTRY_DDL = "driver: string, team: string, points: bigint"


def publish_index(
    lake: Lake, seasons: Seasons = None, reported_sessions: DataFrame | None = None
) -> None:
    """Index the documents for reported sessions in `seasons`, preserving other seasons' entries.

    Pass `reported_sessions` if already computed to avoid reading the reports table.
    """
    if reported_sessions is None:
        reported_sessions = get_reported_sessions(lake.reports.read(seasons))
    entry_dfs = [
        documents.list_documents(lake.spark, lake.path(folder), key_schema)
        .join(reported_sessions, list(key_schema), "left_semi")
        .selectExpr(f"{address_expr} AS address", *CHAMPIONSHIP_KEYS, "file_path")
        for folder, (key_schema, address_expr) in _DOCUMENT_TYPES.items()
    ]
    if seasons is not None:
        entry_dfs.append(read_index(lake).filter(~F.col("season").isin(list(seasons))))
    folder = lake.path(f"site/index/{new_run_id()}")
    # Checkpoint first: orderBy samples its input, which would list every site folder a second time.
    checkpoint(reduce(DataFrame.unionByName, entry_dfs)).orderBy("address").write.json(
        folder
    )
    part_files = files.glob(lake.spark, f"{folder}/part-*")
    listing = json.dumps(
        {"folder": folder, "files": [path.rpartition("/")[2] for path in part_files]}
    )
    files.write_marker(lake.spark, lake.path(INDEX_FILE), listing)


def read_index(lake: Lake) -> DataFrame:
    """Read the current index, or return an empty DataFrame if nothing has been published."""
    listing = files.read_marker(lake.spark, lake.path(INDEX_FILE))
    if not listing:
        return empty_dataframe(lake.spark, schemas.SITE_INDEX)
    reader = lake.spark.read.schema(schemas.to_ddl(schemas.SITE_INDEX))
    return reader.json(json.loads(listing)["folder"])


def describe_site(lake: Lake) -> DataFrame:
    """Parse and summarise every indexed document so the published content can be validated."""
    document_dfs = (
        documents.read_documents(lake.spark, lake.path(folder), key_schema).select(
            "file_path", "value"
        )
        for folder, (key_schema, _) in _DOCUMENT_TYPES.items()
    )
    lines = reduce(DataFrame.unionByName, document_dfs)
    # JSON arrays have one element per line. The first is prefixed with a space, the rest a comma.
    json_schema = (
        f"struct<{_ENTRY_DDL}, leader: struct<{_ENTRY_DDL}>, lastUpdated: string>"
    )
    file_summaries = (
        lines.filter("endswith(value, '}')")
        .selectExpr(
            "*", f"from_json(trim(LEADING ' ,' FROM value), '{json_schema}') AS parsed"
        )
        .selectExpr("file_path", "NOT startswith(value, ',') AS is_first", "parsed.*")
        .selectExpr("*", "coalesce(leader, struct(driver, team, points)) AS entry")
        .groupBy("file_path")
        .agg(
            *aliased_exprs(
                element_count="count(*)",
                points="sum(entry.points)",
                first_driver="max(entry.driver) FILTER (WHERE is_first)",
                first_team="max(entry.team) FILTER (WHERE is_first)",
                last_updated="max(lastUpdated)",
            )
        )
    )
    enriched_index = read_index(lake).join(file_summaries, "file_path", "left")
    return enriched_index.fillna(0, ["element_count", "points"]).select(
        *schemas.SITE_INDEX, *file_summaries.columns[1:]
    )
