"""Entry points that run end-to-end pipelines on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lapworks import schemas
from lapworks.defaults import (
    FIRST_PUBLICATION_TIME,
    PREVIOUS_RUN_TIME,
    RUN_TIME,
    SEARCH_TERMS,
)
from lapworks.gold.site import describe_site
from lapworks.ingest.jobs import IngestJob
from lapworks.ingest.selection import IngestPolicy
from lapworks.keys import CHAMPIONSHIP_KEYS, ENTRANT_KEYS
from lapworks.plans.incremental import refresh_changed
from lapworks.plans.refresh import STAGES, RefreshPipeline
from lapworks.sources.lake import Lake
from lapworks.telemetry.briefing import EventFilter, build_event_briefing
from lapworks.workspace import materialize_as_parquet


def season_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from ingest to leader documents, and summarise what was stored."""
    pipeline = RefreshPipeline(
        IngestJob.from_folder(Lake.scratch(spark, data_dir), data_dir, RUN_TIME)
    )
    pipeline.run([stage for stage in STAGES if stage != "site"])
    return pipeline.summary()


def publish_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the website before and after an ingest, and check every document in its index."""
    lake = Lake.scratch(spark, data_dir)
    RefreshPipeline(IngestJob.from_folder(lake, data_dir, FIRST_PUBLICATION_TIME)).run(
        STAGES[1:]
    )
    previous_points = materialize_as_parquet(
        describe_site(lake).selectExpr("address", "points AS previous_points")
    )
    RefreshPipeline(IngestJob.from_folder(lake, data_dir, RUN_TIME)).run()
    return describe_site(lake).join(previous_points, "address", "left")


def incremental_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish standings as of an earlier run, then rebuild only championships with newer laps."""
    lake = Lake.scratch(spark, data_dir)
    refresh_changed(lake, ingested_before=PREVIOUS_RUN_TIME, sprints_last=False)
    previous_points = lake.driver_standings.read().selectExpr(
        *ENTRANT_KEYS, "points AS previous_points"
    )
    refreshed = refresh_changed(lake, sprints_last=False).selectExpr(
        "*", "true AS refreshed"
    )
    return (
        lake.driver_standings.read()
        .join(previous_points, ENTRANT_KEYS, "left")
        .join(refreshed, CHAMPIONSHIP_KEYS, "left")
        .selectExpr(
            *schemas.DRIVER_STANDINGS,
            "previous_points",
            "refreshed IS TRUE AS refreshed"
        )
    )


def event_briefing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a lake, then summarise qualifying and race sessions per car at three locations."""
    lake = Lake.scratch(spark, data_dir)
    IngestJob.from_folder(
        lake, data_dir, RUN_TIME, policy=IngestPolicy(backfill=True)
    ).run()
    event_filter = EventFilter(SEARCH_TERMS, session_types=["Q", "R"])
    return build_event_briefing(
        lake, data_dir, event_filter, lake.path("exports/traces")
    )
