"""The full refresh pipeline: ingest, silver, reports, standings and website documents."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import DataFrame

from lapworks import files
from lapworks.functions.times import format_iso_timestamp
from lapworks.gold import jobs as gold
from lapworks.gold.publishing import (
    publish_leaders,
    publish_reports,
    get_reported_sessions,
)
from lapworks.gold.site import publish_index
from lapworks.ingest.jobs import IngestJob
from lapworks.keys import CHAMPIONSHIP_KEYS
from lapworks.silver.cleaning import build_validation_summary
from lapworks.silver.jobs import load_bronze, count_rows_per_championship, store_silver
from lapworks.sources.tables import Table
from lapworks.workspace import checkpoint

# Stages in execution order, mapped to the lake tables they read.
_INPUTS = {
    "ingest": [],
    "silver": ["bronze"],
    "reports": ["silver"],
    "standings": ["reports"],
    "leader": ["reports", "driver_standings"],
    "site": ["reports", "driver_standings", "team_standings"],
}
STAGES = tuple(_INPUTS)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshPipeline:
    """A resumable refresh of all layers, using the lake, seasons and run time of `ingest`.

    Each stage reads stored upstream output and writes a completion marker. The run ID is derived
    from the run time and seasons, so a restarted run resumes where it stopped. A marker records
    the loads that the stage read and is valid only while they are still the latest.
    """

    ingest: IngestJob

    @property
    def run_id(self) -> str:
        """The ID under which the run's loads and markers are stored."""
        timestamp = format_iso_timestamp(self.ingest.run_time, zone="Z").replace(
            ":", ""
        )
        return "_".join(
            ["refresh", timestamp, *map(str, sorted(self.ingest.seasons or ()))]
        )

    def run(self, stages: Sequence[str] = STAGES) -> None:
        """Run the given stages in pipeline order, skipping completed ones. An error aborts the run."""
        unknown = set(stages) - set(STAGES)
        if unknown:
            raise ValueError(
                f"unknown stages {sorted(unknown)}; choose from {list(STAGES)}"
            )
        lake = self.ingest.lake
        get_validation_summary = cache(self._census)
        get_championships = cache(lambda: self._championships(get_validation_summary()))
        for stage in sorted(set(stages), key=STAGES.index):
            marker_path = self._marker(stage)
            input_state = self._state_before(stage)
            if files.read_marker(lake.spark, marker_path) == input_state:
                log.info("%s: stage %s is already done", self.run_id, stage)
                continue
            log.info("%s: running stage %s", self.run_id, stage)
            self._run_stage(stage, get_validation_summary, get_championships)
            files.write_marker(lake.spark, marker_path, input_state)

    def summary(self) -> DataFrame:
        """Return each championship's stored row count per layer and its leading driver and team."""
        lake = self.ingest.lake
        seasons = self.ingest.seasons
        bronze = lake.bronze.read(seasons)
        load = lake.bronze.load_of(self.run_id)
        layers = {
            "bronze_rows": bronze,
            "ingested_rows": lake.bronze.rows_of(load) if load else bronze.limit(0),
            "silver_rows": lake.silver.read(seasons),
            "report_rows": lake.reports.read(seasons),
        }
        leader = lake.driver_standings.read(seasons).filter("row_order = 1")
        top_team = lake.team_standings.read(seasons).filter("row_order = 1")
        summary_dfs = [
            *(count_rows_per_championship(df, name) for name, df in layers.items()),
            leader.selectExpr(*CHAMPIONSHIP_KEYS, "struct(*) AS leader"),
            top_team.selectExpr(
                *CHAMPIONSHIP_KEYS, "team AS top_team", "points AS top_team_points"
            ),
        ]
        return (
            reduce(
                lambda left, right: left.join(right, CHAMPIONSHIP_KEYS, "left"),
                summary_dfs,
            )
            .fillna(0, list(layers))
            .selectExpr(
                *CHAMPIONSHIP_KEYS,
                "ingested_rows",
                "bronze_rows",
                "silver_rows",
                "report_rows",
                "leader.driver_number AS leader_number",
                "leader.driver AS leader_driver",
                "leader.points AS leader_points",
                "top_team",
                "top_team_points",
            )
        )

    def _marker(self, stage: str) -> str:
        return self.ingest.lake.path(f"runs/{self.run_id}/{stage}.done")

    def _state_before(self, stage: str) -> str:
        """Build marker contents from each input table's latest load and the previous stage's marker."""
        lake = self.ingest.lake
        stage_index = STAGES.index(stage)
        input_tables = (getattr(lake, name) for name in _INPUTS[stage])
        latest_load_dirs = [
            load.folder for table in input_tables for load in table.loads()[-1:]
        ]
        previous_marker = stage_index and files.read_marker(
            lake.spark, self._marker(STAGES[stage_index - 1])
        )
        return "\n".join([stage, *latest_load_dirs, previous_marker or ""])

    def _census(self) -> DataFrame:
        return build_validation_summary(
            self.ingest.lake.bronze.read(self.ingest.seasons)
        )

    def _championships(self, validation_summary: DataFrame) -> DataFrame:
        """Return championship keys from bronze, so any with no valid laps left are cleared in gold."""
        return checkpoint(validation_summary.selectExpr(*CHAMPIONSHIP_KEYS).distinct())

    def _run_stage(
        self,
        stage: str,
        get_validation_summary: Callable[[], DataFrame],
        get_championships: Callable[[], DataFrame],
    ) -> None:
        lake = self.ingest.lake
        seasons = self.ingest.seasons
        match stage:
            case "ingest":
                self.ingest.run(self.run_id).raise_on_failure()
            case "silver":
                bronze = load_bronze(lake, seasons)
                store_silver(
                    lake,
                    bronze,
                    championships=get_championships(),
                    census=get_validation_summary(),
                )
                lake.silver.list_first_load(get_championships())
                self._retire(lake.silver, lake.silver_quarantine)
            case "reports":
                gold.store_reports(
                    lake, gold.load_silver(lake, seasons), get_championships()
                )
                self._retire(lake.reports, gold.as_json_table(lake.reports))
            case "standings":
                gold.store_standings(
                    lake, gold.load_reports(lake, seasons), get_championships()
                )
                self._retire(lake.driver_standings, lake.team_standings)
            case "leader":
                publish_leaders(lake, self.ingest.run_time, seasons)
            case "site":
                reports = gold.load_reports(lake, seasons)
                reported_sessions = checkpoint(get_reported_sessions(reports))
                publish_reports(lake, reports, get_championships(), reported_sessions)
                publish_index(lake, seasons, reported_sessions)

    def _retire(self, *rebuilt_tables: Table) -> None:
        """Retire these tables' superseded loads so that downstream reads do not scan them."""
        for table in rebuilt_tables:
            table.retire_superseded(self.ingest.seasons)
