"""Data lake layout: the locations of all tables and published documents under one root."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

from lapworks import files, schemas
from lapworks.functions.racing import normalise_session_type
from lapworks.keys import (
    CAR_KEYS,
    LAP_KEYS,
    SESSION_TYPE_KEYS,
    ROUND_KEYS,
    SESSION_KEYS,
)
from lapworks.sources.inputs import input_path, read_parquet
from lapworks.sources.tables import Table
from lapworks.workspace import create_scratch_folder

_ROUND_ORDER = ("series_id", "round_number")
_SAMPLE_TIME_ORDER = (*_ROUND_ORDER, "sampled_at")


def _table_property(folder: str, schema: schemas.Schema, **options: Any) -> property:
    return property(
        lambda lake: Table(lake.spark, lake.path(folder), schema, **options)
    )


def _ordered_table_property(
    folder: str, schema: schemas.Schema, group_keys: Sequence[str], **options: Any
) -> property:
    return _table_property(
        folder, schema, sort_by=[*group_keys, "row_order"], is_ordered=True, **options
    )


@dataclass(frozen=True)
class Lake:
    """The bronze, silver and gold layers under `root`, a local path or a URI.

    `bronze_history` is the path to Parquet laps that predate this lake. They are treated as a
    read-only part of bronze. The path is persisted, so it only needs to be supplied once.
    """

    spark: SparkSession
    root: str
    bronze_history: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, data_dir: str) -> Lake:
        """Create a temporary lake with `bronze_laps` from `data_dir` as its bronze history."""
        return cls(
            spark, create_scratch_folder(spark), input_path(data_dir, "bronze_laps")
        )

    def path(self, folder: str) -> str:
        """Return the full path of a directory in the lake."""
        return f"{self.root.rstrip('/')}/{folder}"

    @classmethod
    def table_names(cls) -> list[str]:
        """Return the names of all table properties."""
        property_types = (property, cached_property)
        return [
            name
            for name, member in vars(cls).items()
            if isinstance(member, property_types)
        ]

    def history_path(self) -> str | None:
        """Return the bronze history path, if any, persisting it on first use."""
        marker = self.path("bronze/history")
        stored_path = files.read_marker(self.spark, marker)
        if not self.bronze_history or not files.exists(self.spark, self.bronze_history):
            return stored_path or None
        configured_path = files.qualify_path(self.spark, self.bronze_history)
        if not stored_path:
            files.write_marker(self.spark, marker, configured_path)
        elif stored_path != configured_path:
            raise ValueError(
                f"this lake's bronze history is {stored_path}, not {configured_path}"
            )
        return configured_path

    @cached_property
    def bronze(self) -> Table:
        """Raw laps, upserted by session. `stored_as` assigns each row to the race or sprint."""
        history_df = None
        if path := self.history_path():
            history_df = read_parquet(self.spark, path, schemas.BRONZE_LAPS)
            history_df = history_df.selectExpr(
                "*", f"{normalise_session_type('session_type')} AS stored_as"
            )
        return Table(
            self.spark,
            self.path("bronze/laps"),
            schemas.STORED_BRONZE,
            key=[*ROUND_KEYS, "stored_as"],
            sort_by=_ROUND_ORDER,
            history=history_df,
        )

    ingest_plans = _table_property("bronze/plans", schemas.INGEST_PLAN)
    not_started = _table_property("bronze/not_started", schemas.CHAMPIONSHIP_KEY)
    manifest = _table_property(
        "bronze/manifest", schemas.MANIFEST, key=SESSION_TYPE_KEYS
    )
    held_laps = _table_property("bronze/held_laps", schemas.FEED_LAPS)
    landed_laps = _table_property("bronze/landed_laps", schemas.LANDED_LAPS)
    broken_lines = _table_property("bronze/broken_lines", schemas.MALFORMED_LINES)

    silver = _table_property("silver/laps", schemas.SILVER_LAPS, sort_by=_ROUND_ORDER)
    silver_quarantine = _table_property("silver/laps_quarantine", schemas.QUARANTINE)
    session_laps = _table_property(
        "silver/session_laps", schemas.MERGED_LAPS, key=LAP_KEYS, sort_by=_ROUND_ORDER
    )
    session_quarantine = _table_property(
        "silver/session_laps_quarantine", schemas.QUARANTINE
    )
    merge_quarantine = _table_property(
        "silver/merge_quarantine", schemas.QUARANTINE, key=[*SESSION_KEYS, "lap_seq"]
    )

    reports = _ordered_table_property(
        "gold/reports", schemas.SESSION_REPORT, _ROUND_ORDER, split_by=["session_type"]
    )
    reports_by_type = _ordered_table_property(
        "gold/reports_by_type", schemas.SESSION_REPORT, [*_ROUND_ORDER, "session_type"]
    )
    pooled_reports = _ordered_table_property(
        "gold/pooled_reports", schemas.POOLED_REPORT, _ROUND_ORDER
    )
    classifications = _table_property(
        "gold/classifications", schemas.CLASSIFICATION, sort_by=_ROUND_ORDER
    )
    driver_standings = _ordered_table_property(
        "gold/driver_standings", schemas.DRIVER_STANDINGS, ["series_id"]
    )
    team_standings = _ordered_table_property(
        "gold/team_standings", schemas.TEAM_STANDINGS, ["series_id"]
    )
    progress = _table_property("gold/progress", schemas.PROGRESS)

    stream_routes = _table_property("live/routes", schemas.STREAM_ROUTES)
    routed_counts = _table_property("live/routed_counts", schemas.ROUTED_COUNTS)
    live_laps = _table_property(
        "live/laps", schemas.LIVE_LAPS, key=LAP_KEYS, sort_by=_ROUND_ORDER
    )
    live_quarantine = _table_property("live/laps_quarantine", schemas.QUARANTINE)
    live_board = _table_property(
        "live/board", schemas.LIVE_BOARD, key=SESSION_KEYS, sort_by=_ROUND_ORDER
    )
    live_board_laps = _table_property(
        "live/board_laps", schemas.LAP_VERSIONS, sort_by=_ROUND_ORDER
    )
    live_results = _table_property("live/results", schemas.LIVE_RESULTS, key=CAR_KEYS)
    live_standings = _table_property(
        "live/standings", schemas.LIVE_STANDINGS, sort_by=["series_id", "row_order"]
    )
    live_standings_laps = _table_property(
        "live/standings_laps", schemas.LAP_VERSIONS, sort_by=_ROUND_ORDER
    )
    live_manifest = _table_property(
        "live/manifest", schemas.LIVE_MANIFEST, key=SESSION_TYPE_KEYS
    )
    pace_windows = _table_property(
        "live/pace_windows", schemas.PACE_WINDOWS, key=["series_id", "window_start"]
    )
    seen_samples = _table_property(
        "live/samples", schemas.SEEN_SAMPLES, sort_by=_SAMPLE_TIME_ORDER
    )
    telemetry_runs = _table_property(
        "live/telemetry_runs",
        schemas.TELEMETRY_RUNS,
        key=CAR_KEYS,
        sort_by=_ROUND_ORDER,
    )
    arrivals = _table_property(
        "live/arrivals", schemas.ARRIVALS, sort_by=_SAMPLE_TIME_ORDER
    )
    # Legacy tables: older lakes store their arrivals in the next two tables.
    waiting_laps = _table_property(
        "live/waiting_laps", schemas.BUFFERED_LAPS, sort_by=_ROUND_ORDER
    )
    waiting_samples = _table_property(
        "live/waiting_samples", schemas.BUFFERED_SAMPLES, sort_by=_SAMPLE_TIME_ORDER
    )
    tagged_samples = _table_property("live/tagged_samples", schemas.TAGGED_SAMPLES)
