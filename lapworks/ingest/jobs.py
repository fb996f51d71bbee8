"""The ingest job: select sessions, write their laps to bronze, and record every attempt."""

import logging
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapworks import schemas
from lapworks.errors import IngestFailedError
from lapworks.functions.clauses import aliased_exprs
from lapworks.functions.times import format_iso_timestamp
from lapworks.ingest.inventory import count_rows_by_session
from lapworks.ingest.manifests import IS_FAILED, NO_LAPS, SKIPPED, SUCCESS
from lapworks.ingest.schedule import completed_rounds
from lapworks.ingest.selection import (
    IngestPolicy,
    select_sessions,
    get_expected_sessions,
    with_session_row_counts,
)
from lapworks.keys import CHAMPIONSHIP_KEYS, SESSION_KEYS
from lapworks.sources.inputs import (
    Seasons,
    has_rows,
    filter_seasons,
    input_path,
    read_parquet,
)
from lapworks.sources.lake import Lake
from lapworks.sources.tables import Load, new_run_id
from lapworks.workspace import checkpoint, run_concurrently, materialize_as_parquet

DATA_SOURCE = "timing_feed"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """A run's output, read back from storage: laps and one manifest row per attempted session.

    `not_started` lists the championships with no completed round to ingest.
    """

    laps: DataFrame
    manifest: DataFrame
    not_started: DataFrame

    def raise_on_failure(self) -> None:
        """Raise `IngestFailedError` if any session failed. The others are already stored."""
        failure_count = self.manifest.filter(IS_FAILED).count()
        if failure_count:
            raise IngestFailedError(failure_count)


def with_lineage(
    feed: DataFrame, run_time: datetime, data_source: str = DATA_SOURCE
) -> DataFrame:
    """Add bronze lineage columns to feed rows that already have `event_name`. Values stay raw."""
    return feed.withColumns(
        {
            "lap_seq": F.col("feed_seq"),
            "stored_as": F.col("session_type"),
            "ingested_at_utc": F.lit(format_iso_timestamp(run_time)),
            "data_source": F.lit(data_source),
        }
    )


@dataclass(frozen=True)
class IngestJob:
    """A batch job that ingests the feed into a lake, as of `run_time`."""

    lake: Lake
    schedule_path: str
    feed_path: str
    run_time: datetime
    seasons: Seasons = None
    policy: IngestPolicy = IngestPolicy()
    data_source: str = DATA_SOURCE

    @classmethod
    def from_folder(
        cls,
        lake: Lake,
        data_dir: str,
        run_time: datetime,
        seasons: Seasons = None,
        policy: IngestPolicy = IngestPolicy(),
    ) -> Self:
        """Create a job that reads the `event_schedule` and `feed_laps` tables in `data_dir`."""
        paths = input_path(data_dir, "event_schedule"), input_path(
            data_dir, "feed_laps"
        )
        return cls(lake, *paths, run_time, seasons, policy)

    def run(self, run_id: str | None = None) -> IngestResult:
        """Plan and execute the ingest. Reusing a `run_id` resumes that run from its saved plan.

        All championships without a completed round are recorded in `lake.not_started`, except
        by a backfill with an empty plan, which leaves the lake unchanged.
        """
        run_id, spark = run_id or new_run_id(), self.lake.spark
        # A plan saved by an interrupted run may predate some of the current bronze loads.
        known_loads = (
            None if self.lake.ingest_plans.load_of(run_id) else self.lake.bronze.loads()
        )
        feed_sessions = materialize_as_parquet(
            self._feed().selectExpr(*SESSION_KEYS).distinct()
        )
        plan, not_started = run_concurrently(
            spark,
            lambda: self.plan(run_id, feed_sessions),
            lambda: self._find_waiting(feed_sessions),
        )
        if self.policy.backfill and not has_rows(plan):
            return self.store(plan, run_id)
        result, _ = run_concurrently(
            spark,
            lambda: self.store(plan, run_id, known_loads),
            lambda: self._report_waiting(not_started),
        )
        return result

    def completed(self) -> DataFrame:
        """Return the rounds completed by `run_time`, which are the candidates for ingestion."""
        return completed_rounds(self._schedule(), self.run_time)

    def not_started(self, feed_sessions: DataFrame | None = None) -> DataFrame:
        """The championships in the schedule or the feed that have no completed round.

        A caller that has listed the `delivered` sessions already spares reading the feed.
        """
        feed = self._feed() if feed_sessions is None else feed_sessions
        championships = (
            self._schedule()
            .select(CHAMPIONSHIP_KEYS)
            .union(feed.select(CHAMPIONSHIP_KEYS))
        )
        return championships.distinct().join(
            self.completed(), CHAMPIONSHIP_KEYS, "left_anti"
        )

    def plan(self, run_id: str, feed_sessions: DataFrame | None = None) -> DataFrame:
        """Select the run's sessions and save the plan, if non-empty, so that a restart reuses it.

        Selection only checks whether the feed has any laps for a session, so passing
        `feed_sessions` avoids scanning the feed.
        """
        plans = self.lake.ingest_plans
        if existing_load := plans.load_of(run_id):
            return plans.rows_of(existing_load)
        expected_sessions = get_expected_sessions(
            self.completed(), self.policy.session_types
        )
        feed = self._feed() if feed_sessions is None else feed_sessions
        session_counts = with_session_row_counts(
            expected_sessions, self.lake.bronze.read(self.seasons), feed
        )
        selected = checkpoint(
            select_sessions(session_counts, self.policy).selectExpr(*plans.schema)
        )
        return (
            plans.rows_of(plans.append(selected, run_id))
            if has_rows(selected)
            else selected
        )

    def store(
        self, plan: DataFrame, run_id: str, known_loads: list[Load] | None = None
    ) -> IngestResult:
        """Write the planned sessions in one load, then replace their championships' manifests.

        Bronze is not rescanned if its loads still match `known_loads`, captured before planning.
        """
        bronze = self.lake.bronze
        if not has_rows(plan):
            return IngestResult(
                bronze.rows_of(), self.lake.manifest.rows_of(), self.not_started()
            )
        attempts = self._with_skip_flag(plan, known_loads)
        sessions_to_write = attempts.filter("NOT is_skipped")
        laps = with_lineage(
            self._feed().join(sessions_to_write, SESSION_KEYS),
            self.run_time,
            self.data_source,
        )
        # Append sessions known to be new: they supersede nothing, so bronze reads stay plain scans.
        load = (bronze.append if self.policy.keeps_stored else bronze.upsert)(
            laps, run_id
        )
        written_laps = bronze.rows_of(load)

        lap_counts = written_laps.groupBy(*SESSION_KEYS).agg(
            *aliased_exprs(laps="count(*)")
        )
        was_written = F.expr("laps IS NOT NULL")
        was_skipped = F.col("is_skipped")
        partition_path = F.concat(
            F.lit(f"{load.folder}/season="), F.expr("string(season)")
        )
        manifest = attempts.join(lap_counts, SESSION_KEYS, "left").withColumns(
            {
                "rows_written": F.expr("coalesce(laps, 0)"),
                "run_status": F.when(was_written, SUCCESS)
                .when(was_skipped, SKIPPED)
                .otherwise(NO_LAPS),
                "file_path": F.when(was_written, partition_path).when(
                    was_skipped, bronze.path
                ),
                "ingested_at_utc": F.lit(format_iso_timestamp(self.run_time)),
            }
        )
        manifest_load = self.lake.manifest.upsert(manifest, run_id)
        return IngestResult(
            written_laps, self.lake.manifest.rows_of(manifest_load), self.not_started()
        )

    def _find_waiting(self, feed_sessions: DataFrame) -> DataFrame:
        not_started = checkpoint(self.not_started(feed_sessions))
        if count := not_started.count():
            log.warning("%d championship(s) have no completed round to ingest", count)
        return not_started

    def _report_waiting(self, not_started: DataFrame) -> None:
        table = self.lake.not_started
        table.replace(not_started, not_started.unionByName(table.read(self.seasons)))
        table.retire_superseded(self.seasons)

    def _with_skip_flag(
        self, plan: DataFrame, known_loads: list[Load] | None
    ) -> DataFrame:
        """Add `is_skipped`, rechecking bronze if another run may have written since planning."""
        if not self.policy.keeps_stored or known_loads == self.lake.bronze.loads():
            return plan.selectExpr("*", "false AS is_skipped")
        stored_counts = count_rows_by_session(self.lake.bronze.read(self.seasons))
        plan_with_counts = plan.join(stored_counts, SESSION_KEYS, "left")
        return materialize_as_parquet(
            plan_with_counts.selectExpr("*", "stored_rows IS NOT NULL AS is_skipped")
        )

    def _schedule(self) -> DataFrame:
        schedule = read_parquet(
            self.lake.spark, self.schedule_path, schemas.EVENT_SCHEDULE
        )
        return filter_seasons(schedule, self.seasons)

    def _feed(self) -> DataFrame:
        feed = read_parquet(self.lake.spark, self.feed_path, schemas.FEED_LAPS)
        return filter_seasons(feed, self.seasons)


def compute_coverage(
    expected_sessions: DataFrame, bronze: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Classify each expected session as ingested by the run, already stored, or without data."""
    ingested = manifest.filter(f"run_status = '{SUCCESS}'").selectExpr(
        *SESSION_KEYS, "rows_written"
    )
    outcome_expr = """CASE
        WHEN rows_written IS NOT NULL THEN 'ingested'
        WHEN stored_rows IS NOT NULL THEN 'already_stored'
        ELSE 'no_data' END"""
    return (
        expected_sessions.join(count_rows_by_session(bronze), SESSION_KEYS, "left")
        .join(ingested, SESSION_KEYS, "left")
        .selectExpr(
            *SESSION_KEYS,
            "event_name",
            f"{outcome_expr} AS outcome",
            "coalesce(stored_rows, 0) AS row_count",
        )
    )
