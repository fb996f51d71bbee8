"""Ingestion tests on a five-round season whose last round is in the future.

The feed contains races 1 to 5 and sprints 1 and 3. Bronze contains races 3 and 4 and sprint 3.
"""

from dataclasses import replace
from pathlib import Path

import pytest

from lapworks import catalogue, schemas
from lapworks.defaults import RUN_TIME
from lapworks.errors import IngestFailedError
from lapworks.ingest.inventory import describe_sessions
from lapworks.ingest.jobs import IngestJob
from lapworks.ingest.queries import ingest_with_manifest
from lapworks.ingest.selection import IngestPolicy
from lapworks.sources.inputs import input_path, read_input
from lapworks.sources.lake import Lake
from tests.builders import event, lap, store_bronze, values, write_inputs
from tests.compare import assert_same_rows, connect, fetch
from tests.faults import InjectedFailure, stop_before_writing
from tests.reads import with_read_counter, rows_read_from


@pytest.fixture
def ingest(spark, tmp_path):
    feed_sessions = [
        ("R", 1),
        ("R", 2),
        ("R", 3),
        ("R", 4),
        ("R", 5),
        ("S", 1),
        ("S", 3),
    ]
    input_dir = write_inputs(
        tmp_path,
        event_schedule=[
            *map(event, (1, 2, 3, 4)),
            event(5, event_date="2026-09-02"),
            event(1, season=2027, event_date="2027-03-01"),
        ],
        feed_laps=[
            lap(session_type=session_type, round_number=n, team="Fed")
            for session_type, n in feed_sessions
        ]
        * 2,
        bronze_laps=[
            lap(round_number=3),
            lap(round_number=4, session_type=None),
            lap(round_number=4, session_type="Q"),
            lap(round_number=3, session_type=" s"),
        ],
    )
    lake = Lake(spark, str(tmp_path / "lake"), input_path(input_dir, "bronze_laps"))
    return IngestJob.from_folder(lake, input_dir, RUN_TIME)


def sessions(df):
    return sorted(set(values(df, "session_type", "round_number")))


def read_inventory(lake):
    inventory_df = describe_sessions(lake.bronze.read())
    return values(inventory_df, "session_type", "round_number", "row_count")


@pytest.mark.parametrize(
    ("switches", "chosen"),
    [
        ({}, [("R", 2), ("S", 1)]),
        ({"skip_existing": False}, [("R", 4), ("S", 3)]),
        ({"force": True}, [("R", 4)]),
        ({"fallback": False}, [("R", 2), ("S", 4)]),
        ({"backfill": True}, [("R", 1), ("R", 2), ("S", 1)]),
        ({"session_types": ["S"]}, [("S", 1)]),
    ],
)
def test_policy_selects_expected_sessions(ingest, switches, chosen):
    assert (
        sessions(replace(ingest, policy=IngestPolicy(**switches)).plan("plan"))
        == chosen
    )


def test_policy_rejects_unsupported_session_types():
    with pytest.raises(ValueError, match="R or S"):
        IngestPolicy(session_types=["R", "Q"])


def test_initial_load_with_empty_bronze(ingest, tmp_path):
    lake = replace(ingest.lake, bronze_history=str(tmp_path / "nothing yet"))
    assert read_inventory(lake) == []
    replace(ingest, lake=lake).run().raise_on_failure()
    assert read_inventory(lake) == [("R", 4, 2), ("S", 3, 2)]


def test_lake_persists_bronze_history_path(ingest):
    assert (
        read_inventory(ingest.lake)
        == read_inventory(replace(ingest.lake, bronze_history=None))
        != []
    )
    with pytest.raises(ValueError, match="bronze history"):
        read_inventory(replace(ingest.lake, bronze_history=ingest.feed_path))


def test_unstarted_season_is_reported_and_skipped(ingest, caplog):
    assert values(ingest.not_started(), "series_id", "season") == [(1, 2027)]
    assert replace(ingest, seasons=[2027]).run().manifest.isEmpty()
    assert values(ingest.lake.not_started.read(), "series_id", "season") == [(1, 2027)]
    assert "1 championship(s) have no completed round" in caplog.text


def test_all_unstarted_championships_are_reported_until_they_start(lake, tmp_path):
    start_dates = {
        series_id: "2026-09-02" if series_id < 10 else "2026-12-01"
        for series_id in range(50)
    }
    schedule = [
        event(1, series_id=series_id, event_date=date)
        for series_id, date in start_dates.items()
    ]
    input_dir = write_inputs(tmp_path, event_schedule=schedule)
    for day, unstarted_ids in ((1, range(50)), (3, range(10, 50))):
        result = IngestJob.from_folder(lake, input_dir, RUN_TIME.replace(day=day)).run()
        assert values(result.not_started, "series_id") == list(unstarted_ids)
        assert values(lake.not_started.read(), "series_id") == list(unstarted_ids)


def test_rerun_after_backfill_writes_nothing(ingest):
    backfill_job = replace(ingest, policy=IngestPolicy(backfill=True))
    assert sessions(backfill_job.run().laps) == [("R", 1), ("R", 2), ("S", 1)]
    paths_before = set(Path(ingest.lake.root).rglob("*"))
    backfill_job.run()
    assert set(Path(ingest.lake.root).rglob("*")) == paths_before


def test_repeated_runs_ingest_missing_sessions_until_up_to_date(ingest):
    sessions_per_run = [sessions(ingest.run().laps) for _ in range(3)]
    assert sessions_per_run == [[("R", 2), ("S", 1)], [("R", 1)], []]
    assert sessions(ingest.lake.manifest.read()) == [("R", 1), ("S", 1)]
    assert len(ingest.lake.bronze.loads()) == 2


def test_forced_reload_overwrites_session_and_is_idempotent(ingest):
    for _ in range(2):
        replace(ingest, policy=IngestPolicy(force=True)).run()
        assert values(
            ingest.lake.bronze.read(), "round_number", "session_type", "team"
        ) == [
            (3, " s", "Red"),
            (3, "R", "Red"),
            (4, "R", "Fed"),
            (4, "R", "Fed"),
        ]


def test_failures_are_raised_after_successful_sessions_are_written(ingest):
    result = replace(ingest, policy=IngestPolicy(fallback=False)).run()
    with pytest.raises(IngestFailedError) as exc_info:
        result.raise_on_failure()
    assert exc_info.value.failures == 1
    race, sprint = values(
        ingest.lake.manifest.read(),
        "session_type",
        "rows_written",
        "run_status",
        "file_path",
    )
    assert race[:3] == ("R", 2, "success") and list(Path(race[3]).glob("*.parquet"))
    assert sprint[1] == 0 and sprint[2].startswith("failed: ") and sprint[3] is None
    lineage = values(result.laps, "event_name", "ingested_at_utc", "data_source")
    assert lineage == [("Event 2", "2026-09-01T00:00:00+00:00", "timing_feed")] * 2


def test_session_written_after_planning_is_skipped(ingest):
    plan_df = ingest.plan("slow")
    replace(ingest, policy=IngestPolicy(session_types=["R"])).run("quick")
    manifest_df = ingest.store(plan_df, "slow").manifest
    assert values(manifest_df, "session_type", "run_status", "rows_written") == [
        ("R", "skipped_exists", 0),
        ("S", "success", 2),
    ]


def test_run_skips_sessions_written_concurrently_during_planning(ingest, monkeypatch):
    original_plan = IngestJob.plan

    def plan_with_concurrent_write(*args):
        plan_df = original_plan(*args)
        store_bronze(ingest.lake, [lap(round_number=2)])
        return plan_df

    monkeypatch.setattr(IngestJob, "plan", plan_with_concurrent_write)
    statuses = values(ingest.run().manifest, "session_type", "run_status")
    assert statuses == [("R", "skipped_exists"), ("S", "success")]


def test_restart_skips_sessions_written_since_failure(ingest):
    with stop_before_writing(ingest.lake.bronze), pytest.raises(InjectedFailure):
        ingest.run("slow")
    store_bronze(ingest.lake, [lap(round_number=2)])
    statuses = values(ingest.run("slow").manifest, "session_type", "run_status")
    assert statuses == [("R", "skipped_exists"), ("S", "success")]


def test_run_without_concurrent_writes_scans_bronze_once_and_feed_twice(
    spark, ingest, monkeypatch
):
    feed_df = ingest._feed()
    feed_rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        IngestJob, "_feed", lambda _: with_read_counter(feed_df, feed_rows_read)
    )
    with rows_read_from(ingest.lake.bronze) as bronze_rows_read:
        result = ingest.run()
    assert bronze_rows_read.value == 4 and feed_rows_read.value == 2 * feed_df.count()
    assert sessions(result.laps) == [("R", 2), ("S", 1)]


def test_ingest_keeps_duplicate_rows_and_drops_null_keys(lake, tmp_path):
    null_key_laps = [
        lap(**{name: None}) for name in ("series_id", "round_number", "session_type")
    ]
    feed_laps = [lap(feed_seq=1)] * 2 + null_key_laps
    input_dir = write_inputs(tmp_path, event_schedule=[event(1)], feed_laps=feed_laps)
    assert values(
        IngestJob.from_folder(lake, input_dir, RUN_TIME).run().laps, "lap_seq"
    ) == [1, 1]
    assert values(lake.not_started.read(), "series_id", "season") == [(None, 2026)]


@pytest.mark.parametrize("table", ["bronze", "manifest"])
def test_restart_resumes_interrupted_run(ingest, table):
    with stop_before_writing(getattr(ingest.lake, table)), pytest.raises(
        InjectedFailure
    ):
        ingest.run("nightly")
    manifest_df = ingest.run("nightly").manifest
    assert values(manifest_df, "round_number", "run_status") == [
        (1, "success"),
        (2, "success"),
    ]
    assert read_inventory(ingest.lake) == [
        ("R", 2, 2),
        ("R", 3, 1),
        ("R", 4, 2),
        ("S", 1, 2),
        ("S", 3, 1),
    ]


def test_raw_lap_columns_are_written_unchanged(spark, awkward_dir):
    laps_df = (
        IngestJob.from_folder(Lake.scratch(spark, awkward_dir), awkward_dir, RUN_TIME)
        .run()
        .laps
    )
    feed_df = read_input(spark, awkward_dir, "feed_laps").withColumnRenamed(
        "feed_seq", "lap_seq"
    )
    columns = ["lap_seq", *schemas.RAW_LAP]
    assert_same_rows(
        laps_df.select(columns),
        feed_df.join(laps_df, "lap_seq", "left_semi").select(columns),
    )


def test_manifest_matches_reference_sql(spark, any_dir):
    manifest_df = ingest_with_manifest(spark, any_dir)
    expected = fetch(connect(any_dir), catalogue.load_query_sql("ingest_attempts"))
    assert_same_rows(manifest_df.drop("run_status", "file_path"), expected)
    assert manifest_df.filter("(outcome = 'failed') <> (file_path IS NULL)").isEmpty()
