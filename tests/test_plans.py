"""Tests for the scheduled pipelines: their outputs and recovery after a failure."""

import json
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest

from lapworks.catalogue import load_query_sql, prepend_ctes
from lapworks.defaults import RUN_TIME
from lapworks.ingest.jobs import IngestJob
from lapworks.plans.incremental import refresh_changed
from lapworks.plans.queries import (
    event_briefing,
    incremental_gold_refresh,
    publish_site,
    season_refresh,
)
from lapworks.plans.refresh import STAGES, RefreshPipeline
from lapworks.sources.documents import list_documents
from lapworks.sources.lake import Lake
from tests.builders import event, lap, store_bronze, values, write_inputs
from tests.compare import assert_same_rows, connect, fetch
from tests.faults import InjectedFailure, stop_before_writing
from tests.golden import golden_laps
from tests.plans import get_shuffle_columns
from tests.reads import with_read_counter, rows_read_from

BRONZE_AFTER_INGEST = """-- uses: ingested_laps, white_space
SELECT * REPLACE (row_number() OVER (
    ORDER BY upper(trim(session_type, (FROM white_space))) IS NOT DISTINCT FROM 'S', lap_seq
) AS lap_seq)
FROM (FROM bronze_laps UNION ALL BY NAME SELECT *, true AS is_new FROM ingested_laps)
"""
BRONZE_AFTER_BACKFILL = """-- uses: candidates
FROM bronze_laps
UNION ALL BY NAME
SELECT feed_seq AS lap_seq, * EXCLUDE (feed_seq, landed_at)
FROM feed_laps SEMI JOIN (FROM candidates WHERE stored_rows = 0)
    USING (series_id, season, round_number, session_type)
"""
LAYER_SUMMARY = """-- uses: clean_silver, round_report, driver_standings, team_standings
SELECT series_id, season, ingested_rows, bronze_rows, coalesce(laps, 0) AS silver_rows,
       coalesce(lines, 0) AS report_rows, driver_number AS leader_number, driver AS leader_driver,
       leader.points AS leader_points, top.team AS top_team, top.points AS top_team_points
FROM (SELECT series_id, season, count(is_new) AS ingested_rows, count(*) AS bronze_rows
      FROM bronze_laps GROUP BY ALL)
LEFT JOIN (SELECT series_id, season, count(*) AS laps FROM clean_silver GROUP BY ALL)
    USING (series_id, season)
LEFT JOIN (SELECT series_id, season, count(*) AS lines FROM round_report GROUP BY ALL)
    USING (series_id, season)
LEFT JOIN (FROM driver_standings WHERE row_order = 1) AS leader USING (series_id, season)
LEFT JOIN (FROM team_standings WHERE row_order = 1) AS top USING (series_id, season)
"""
BRONZE_BY_AGE = """-- uses: instants
SELECT bronze_laps.*, coalesce(instant >= TIMESTAMP '2026-05-01', false) AS is_new
FROM bronze_laps JOIN instants ON text = ingested_at_utc
"""


def test_full_refresh_matches_reference_sql_after_ingest(spark, any_dir):
    conn = connect(any_dir)
    conn.sql(f"CREATE TABLE grown AS {prepend_ctes(BRONZE_AFTER_INGEST)}")
    conn.sql("CREATE OR REPLACE VIEW bronze_laps AS FROM grown")
    assert_same_rows(
        season_refresh(spark, any_dir), fetch(conn, prepend_ctes(LAYER_SUMMARY))
    )


def test_site_documents_match_reference_sql_after_ingest(spark, any_dir):
    conn = connect(any_dir)
    conn.sql(f"CREATE TABLE grown AS {prepend_ctes(BRONZE_AFTER_INGEST)}")
    conn.sql("CREATE OR REPLACE VIEW bronze_laps AS FROM grown WHERE is_new IS NULL")
    conn.sql(f"CREATE TABLE earlier AS {load_query_sql('site_documents')}")
    conn.sql("CREATE OR REPLACE VIEW bronze_laps AS FROM grown")
    expected_sql = f"""
        SELECT later.*, earlier.points AS previous_points
        FROM ({load_query_sql("site_documents")}) AS later LEFT JOIN earlier USING (address)"""
    assert_same_rows(
        publish_site(spark, any_dir).drop("file_path"), fetch(conn, expected_sql)
    )


def test_event_briefing_includes_backfilled_laps(spark, any_dir):
    conn = connect(any_dir)
    conn.sql(f"CREATE TABLE grown AS {prepend_ctes(BRONZE_AFTER_BACKFILL)}")
    conn.sql("CREATE OR REPLACE VIEW bronze_laps AS FROM grown")
    assert_same_rows(
        event_briefing(spark, any_dir), fetch(conn, load_query_sql("briefed_cars"))
    )


def test_incremental_refresh_matches_full_rebuild(spark, any_dir):
    conn = connect(any_dir)
    conn.sql(f"CREATE TABLE final AS {load_query_sql('driver_standings')}")
    conn.sql(f"CREATE TABLE aged AS {prepend_ctes(BRONZE_BY_AGE)}")
    conn.sql("CREATE OR REPLACE VIEW bronze_laps AS FROM aged WHERE NOT is_new")
    expected_sql = f"""
        SELECT final.*, earlier.points AS previous_points, refreshed
        FROM final
        LEFT JOIN ({load_query_sql("driver_standings")}) AS earlier
            USING (series_id, season, driver_number)
        JOIN (SELECT series_id, season, bool_or(is_new) AS refreshed FROM aged GROUP BY ALL)
            USING (series_id, season)"""
    assert_same_rows(
        incremental_gold_refresh(spark, any_dir), fetch(conn, expected_sql)
    )


@pytest.fixture
def refresh(lake, tmp_path):
    input_dir = write_inputs(
        tmp_path, event_schedule=[event(1), event(2)], feed_laps=golden_laps()
    )
    return RefreshPipeline(IngestJob.from_folder(lake, input_dir, RUN_TIME))


def test_interrupted_refresh_resumes_and_next_run_ingests_new_sessions(refresh, lake):
    def get_summary(pipeline):
        return values(
            pipeline.summary(),
            "ingested_rows",
            "bronze_rows",
            "report_rows",
            "leader_driver",
        )

    with stop_before_writing(lake.manifest), pytest.raises(InjectedFailure):
        refresh.run()
    assert lake.silver.read().isEmpty()
    refresh.run(["ingest", "silver"])
    assert get_summary(refresh) == [(5, 5, 0, None)]
    refresh.run()
    assert get_summary(refresh) == [(5, 5, 4, "BBB")]
    assert len(lake.bronze.loads()) == len(lake.silver.loads()) == 1

    next_day_refresh = RefreshPipeline(
        replace(refresh.ingest, run_time=RUN_TIME.replace(day=2))
    )
    next_day_refresh.run()
    assert get_summary(next_day_refresh) == [(8, 13, 11, "AAA")]


def crawl_site(lake):
    """Return all documents keyed by address, discovered from `index.json` as a website would."""
    index = json.loads(Path(lake.path("site/index.json")).read_text())
    index_parts = [Path(index["folder"], name).read_text() for name in index["files"]]
    entries = map(json.loads, "".join(index_parts).splitlines())
    return {
        entry["address"]: json.loads(Path(entry["file_path"]).read_text())
        for entry in entries
    }


def test_downstream_stages_rerun_after_ingest(refresh, lake):
    store_bronze(lake, golden_laps()[:8])
    refresh.run(STAGES[1:])
    refresh.run()
    counts = values(
        refresh.summary(), "ingested_rows", "bronze_rows", "silver_rows", "report_rows"
    )
    assert counts == [(5, 13, 11, 11)]
    site = crawl_site(lake)
    assert site["series=1/season=2026/hero.json"]["leader"]["points"] == 43
    assert len(site["series=1/season=2026/round=02/sprint_report.json"]) == 1


def test_site_unpublishes_stale_documents_and_preserves_other_seasons(refresh, lake):
    def publish(day, seasons):
        run_time = RUN_TIME.replace(day=day)
        RefreshPipeline(
            replace(refresh.ingest, run_time=run_time, seasons=seasons)
        ).run(STAGES[1:])
        return crawl_site(lake)

    laps_to_invalidate = [lap(session_type="S", lap_number=2), lap(series_id=2)]
    store_bronze(lake, [lap(), lap(season=2025), *laps_to_invalidate])
    before = publish(1, None)
    store_bronze(
        lake, [row | {"stint": None} for row in [*laps_to_invalidate, lap(season=2025)]]
    )
    after = publish(2, [2026])
    assert after.keys() == {
        key for key in before if "sprint" not in key and "series=2" not in key
    }
    assert [key for key in after if after[key] != before[key]] == [
        f"series=1/season=2026/{name}.json"
        for name in ("hero", "standings", "team_standings")
    ]
    unpublished_files = Path(lake.path("site")).glob("*/series_id=2/**/part-*")
    assert [bool(json.loads(file.read_text())) for file in unpublished_files] == [
        False
    ] * 4


def test_refresh_scans_bronze_three_times_after_empty_check(refresh, lake):
    laps = [lap(), lap(stint=None), lap(lap_number=2, stint=None), lap(lap_number=3)]
    store_bronze(lake, laps)
    with rows_read_from(lake.bronze) as rows_read:
        refresh.run(["silver"])
    assert rows_read.value <= (1 + 3) * len(laps)
    assert values(lake.silver.read(), "lap_seq") == [1, 4]
    assert values(lake.silver_quarantine.read(), "lap_seq") == [3]


def test_publish_scans_reports_twice_and_lists_each_document_once(spark, refresh, lake):
    store_bronze(lake, [lap()])
    refresh.run(STAGES[1:-1])
    documents_listed = spark.sparkContext.accumulator(0)
    listing_patch = patch(
        "lapworks.sources.documents.list_documents",
        lambda *args: with_read_counter(list_documents(*args), documents_listed),
    )
    with rows_read_from(lake.reports) as rows_read, listing_patch:
        refresh.run(["site"])
    # The first read only checks that the reports table is not empty.
    assert rows_read.value <= 1 + 2
    assert documents_listed.value == len(crawl_site(lake)) == 4


def test_refresh_rejects_unknown_stage(refresh):
    with pytest.raises(ValueError, match="unknown stages"):
        refresh.run(["platinum"])


def test_incremental_refresh_rebuilds_exactly_the_changed_championships(lake):
    store_bronze(lake, [lap(series_id=1), lap(series_id=2)])
    assert values(refresh_changed(lake), "series_id") == [1, 2]

    # Reload with the same row count and a timestamp older than any already processed.
    reloaded_lap = lap(
        series_id=2, lap_seq=2, track_position=2, ingested_at_utc="2020-01-01"
    )
    store_bronze(lake, [reloaded_lap])
    with stop_before_writing(lake.reports), pytest.raises(InjectedFailure):
        refresh_changed(lake)
    assert values(refresh_changed(lake), "series_id") == [2]
    assert values(lake.driver_standings.read(), "series_id", "points") == [
        (1, 25),
        (2, 18),
    ]
    assert values(lake.silver.rows_of(lake.silver.loads()[-1]), "series_id") == [2]
    assert refresh_changed(lake).isEmpty()


def test_incremental_refresh_scans_bronze_three_times_after_empty_check(lake):
    laps = [lap(), lap(stint=None), lap(lap_number=2, stint=None), lap(lap_number=3)]
    store_bronze(lake, laps)
    rows_read = lake.spark.sparkContext.accumulator(0)
    bronze_df = with_read_counter(lake.bronze.read(), rows_read)
    with patch("lapworks.plans.incremental.load_bronze", return_value=bronze_df):
        refresh_changed(lake)
    assert rows_read.value == 3 * len(laps)
    assert values(lake.silver.read(), "lap_seq") == [1, 4]
    assert values(lake.silver_quarantine.read(), "lap_seq") == [3]


def test_progress_and_quarantine_count_duplicate_and_null_key_laps(lake):
    valid_lap = lap(lap_seq=1)
    invalid_lap = lap(lap_seq=2, driver=None, lap_number=None)
    null_key_laps = [
        lap(round_number=None, stint=None),
        lap(series_id=None, stint=None),
    ]
    store_bronze(lake, [valid_lap, valid_lap, invalid_lap, invalid_lap, *null_key_laps])
    refresh_changed(lake, sprints_last=False)
    assert values(lake.silver.read(), "lap_seq") == [1]
    assert values(lake.silver_quarantine.read(), "lap_seq") == [2, 2, 5]
    fingerprints_df = lake.spark.sql(
        """SELECT series_id, season, count(*) AS row_count,
                  bit_xor(xxhash64(round_number, session_type, lap_seq, ingested_at_utc))
           FROM {bronze} GROUP BY ALL""",
        bronze=lake.bronze.read(),
    )
    assert set(lake.progress.read().collect()) == set(fingerprints_df.collect())


def test_ingested_before_filters_laps_without_shuffle(cramped_spark, tmp_path):
    before_cutoff = [
        "2020-01-01",
        "2026-08-30T23:59-18:00",
        "2026-09-01T01:00+02:00",
        "2026-13-01",
        "",
    ]
    at_or_after_cutoff = [
        "2026-08-31T06:00-18:00",
        "2026-09-01",
        " 2026-09-02",
        "\u20032027-01-01",
    ]
    laps = [
        lap(ingested_at_utc=timestamp)
        for timestamp in before_cutoff + at_or_after_cutoff
    ]
    lake = Lake.scratch(cramped_spark, write_inputs(tmp_path, bronze_laps=laps))
    failure_patch = patch(
        "lapworks.plans.incremental.store_silver", side_effect=InjectedFailure
    )
    with failure_patch as mock_store_silver, pytest.raises(InjectedFailure):
        refresh_changed(lake, ingested_before=RUN_TIME)
    filtered_df = mock_store_silver.call_args.args[1]
    assert values(filtered_df, "ingested_at_utc") == sorted(before_cutoff)
    assert get_shuffle_columns(filtered_df) == []
