"""Tests that each stream produces the correct table after a mid-batch failure and a restart."""

import os
import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lapworks import schemas
from lapworks.catalogue import load_query_sql, prepend_ctes
from lapworks.defaults import RELEASE_TIME, RUN_TIME
from lapworks.errors import JobError
from lapworks.ingest.routing import plan_routes, release_laps
from lapworks.silver.cleaning import as_raw_laps
from lapworks.sources.inputs import input_path, read_input
from lapworks.sources.lake import Lake
from lapworks.sources.tables import Table
from lapworks.streaming import ingest, telemetry, timing
from lapworks.streaming.streams import replay, watch_folder
from tests.builders import (
    NOON,
    SECOND,
    event,
    frame,
    lap,
    sample,
    store_bronze,
    values,
    write_file,
)
from tests.compare import assert_same_rows, connect, fetch
from tests.faults import InjectedFailure, stop_before_writing
from tests.plans import get_shuffle_columns


class TwoBatchFeeder:
    """Streams each edge-case table in two micro-batches, with the higher ids first."""

    def __init__(self, spark, tables, folder):
        self.tables, self.folder = tables, folder
        self.lake = Lake(spark, str(folder / "lake"), input_path(tables, "bronze_laps"))

    def deliver(self, table_name, halves=(1, 0)):
        table = pq.read_table(input_path(self.tables, table_name))
        folder = self.folder / table_name
        folder.mkdir(exist_ok=True)
        batch_size = len(table) // 2 + 1
        for half in halves:
            pq.write_table(
                table.slice(half * batch_size, batch_size),
                folder / f"{1 - half}.parquet",
            )
        return watch_folder(
            self.lake.spark, str(folder), schemas.INPUTS[table_name], files_per_batch=1
        )

    def check(self, actual_df, query_name):
        assert_same_rows(
            actual_df, fetch(connect(self.tables), load_query_sql(query_name))
        )


@pytest.fixture
def source(spark, awkward_dir, tmp_path):
    return TwoBatchFeeder(spark, awkward_dir, tmp_path)


def stop_and_restart(table, start_query):
    expect_failure = pytest.raises(StreamingQueryException, match="stopped")
    with stop_before_writing(table, after=1), expect_failure:
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_ingest_recovers_after_restart(spark, source):
    lake = source.lake
    feed_stream = source.deliver("feed_laps")
    schedule_df = read_input(spark, source.tables, "event_schedule")
    stop_and_restart(
        lake.held_laps,
        lambda: ingest.route_laps(lake, feed_stream, schedule_df, RUN_TIME),
    )
    source.check(ingest.build_routing_report(lake), "stream_ingest_bronze")


def test_latest_attempts_recover_after_restart(source):
    lake = source.lake
    log_stream = source.deliver("ingest_log")
    stop_and_restart(
        lake.live_manifest, lambda: ingest.track_latest_attempts(lake, log_stream)
    )
    source.check(lake.live_manifest.read(), "stream_latest_manifest")


def test_pace_windows_recover_after_restart(source):
    lake = source.lake
    feed_stream = source.deliver("feed_laps")
    stop_and_restart(lake.pace_windows, lambda: ingest.monitor_pace(lake, feed_stream))
    source.check(lake.pace_windows.read().drop("season"), "stream_pace_windows")


def test_lap_cleaning_recovers_after_restart(source):
    lake = source.lake
    feed_stream = as_raw_laps(source.deliver("feed_laps"))
    stop_and_restart(lake.live_laps, lambda: timing.keep_laps_clean(lake, feed_stream))
    source.check(
        lake.live_laps.read().withColumnRenamed("lap_seq", "feed_seq"), "stream_silver"
    )
    invalid_laps_sql = (
        "SELECT lap_seq FROM typed_laps WHERE origin = 'feed' AND NOT is_usable"
    )
    expected = fetch(
        connect(source.tables), prepend_ctes(f"-- uses: typed_laps\n{invalid_laps_sql}")
    )
    assert_same_rows(lake.live_quarantine.read().select("lap_seq"), expected)


def test_leaderboard_recovers_after_restart(source):
    lake = source.lake
    feed_stream = as_raw_laps(source.deliver("feed_laps"))
    stop_and_restart(
        lake.live_board, lambda: timing.keep_leaderboard(lake, feed_stream)
    )
    source.check(lake.live_board.read(), "stream_leaderboard")


def test_standings_recover_after_restart(source):
    lake = source.lake
    bronze_stream = source.deliver("bronze_laps")
    stop_and_restart(
        lake.live_standings, lambda: timing.keep_standings(lake, bronze_stream)
    )
    source.check(lake.live_standings.read(), "stream_standings")


def test_logging_runs_recover_after_restart(source):
    lake = source.lake
    sample_stream = source.deliver("car_samples")
    stop_and_restart(
        lake.telemetry_runs, lambda: telemetry.keep_logging_runs(lake, sample_stream)
    )
    source.check(lake.telemetry_runs.read(), "stream_telemetry_runs")


def test_sample_tagging_recovers_after_restart(source):
    lake = source.lake
    streams = source.deliver("bronze_laps"), source.deliver("car_samples")
    stop_and_restart(lake.tagged_samples, lambda: telemetry.tag_samples(lake, *streams))
    source.check(lake.tagged_samples.read(), "stream_lap_telemetry")


def test_samples_are_tagged_when_both_streams_receive_data_after_restart(source):
    for half in (1, 0):
        streams = source.deliver("bronze_laps", [half]), source.deliver(
            "car_samples", [1 - half]
        )
        telemetry.tag_samples(source.lake, *streams).awaitTermination()
    source.check(source.lake.tagged_samples.read(), "stream_lap_telemetry")


def deliver_batch_to_stream(spark, folder, table_name, batch_number, rows):
    write_file(
        folder / table_name / f"{batch_number}.parquet",
        schemas.INPUTS[table_name],
        rows,
    )
    return watch_folder(spark, str(folder / table_name), schemas.INPUTS[table_name])


def run_tagging_stream(lake, folder, batch_number, laps, samples):
    streams = (
        deliver_batch_to_stream(lake.spark, folder, "bronze_laps", batch_number, laps),
        deliver_batch_to_stream(
            lake.spark, folder, "car_samples", batch_number, samples
        ),
    )
    query = telemetry.tag_samples(lake, *streams)
    query.awaitTermination()
    return query


def test_tagging_reads_batch_once_and_shuffles_samples_once(
    cramped_spark, tmp_path, monkeypatch
):
    lake = Lake(cramped_spark, str(tmp_path / "lake"))
    shuffles_by_path = {}
    original_append = Table.append

    def spy_append(table, df, run):
        shuffles_by_path[table.path] = get_shuffle_columns(df)
        return original_append(table, df, run)

    monkeypatch.setattr(Table, "append", spy_append)
    query = run_tagging_stream(
        lake, tmp_path, 0, [lap()], [sample(1, 100), sample(2, 110)]
    )
    assert [source.numInputRows for source in query.lastProgress.sources] == [1, 2]
    assert (
        sum(
            "sample_time" in columns
            for columns in shuffles_by_path[lake.tagged_samples.path]
        )
        == 1
    )
    assert values(lake.tagged_samples.read(), "speed") == [100, 110]


def test_tagging_keeps_duplicate_laps_and_drops_duplicate_samples_and_null_keys(
    lake, tmp_path
):
    null_key_laps = [lap(lap_seq=None), lap(driver_number=None), lap(round_number=None)]
    samples = [sample(1, -0.0), sample(2, None), sample(2, float("nan")), sample(90, 5)]
    null_key_samples = [
        sample(3, 5, **{column: None}) for column in ("driver_number", "round_number")
    ]
    null_time_samples = [sample(4, 6, sampled_at=None), sample(5, 7, session_time=None)]
    run_tagging_stream(
        lake,
        tmp_path,
        0,
        [lap(lap_seq=1)] * 2 + null_key_laps,
        samples + null_key_samples + null_time_samples,
    )
    run_tagging_stream(lake, tmp_path, 1, [], [])
    run_tagging_stream(lake, tmp_path, 2, [lap(lap_seq=9)], samples + null_time_samples)
    expected_matches = [(SECOND, "0.0"), (2 * SECOND, None), (None, "7.0")]
    assert values(
        lake.tagged_samples.read(), "sample_time", "string(speed)", "lap_seq"
    ) == [(*match, lap_seq) for match in expected_matches for lap_seq in (1, 1, 9)]


def test_tagging_resumes_from_separate_lap_and_sample_buffers(spark, lake, tmp_path):
    for lap_seq, run_id in ((1, "earlier"), (2, "tagging-0")):
        start_us = int(NOON.timestamp()) * 10**6
        buffered_sample = sample(
            lap_seq, 100, sample_time=lap_seq * SECOND, arrived_in=run_id
        )
        buffered_lap = buffered_sample | {
            "lap_seq": lap_seq,
            "first_us": start_us,
            "last_us": start_us + 10**7,
        }
        lake.waiting_laps.append(frame(spark, schemas.BUFFERED_LAPS, [buffered_lap]))
        lake.waiting_samples.append(
            frame(spark, schemas.BUFFERED_SAMPLES, [buffered_sample])
        )
    run_tagging_stream(lake, tmp_path, 0, [lap(lap_seq=2)], [sample(2, 100)])
    run_tagging_stream(lake, tmp_path, 1, [], [sample(1, 100), sample(3, 100)])
    pairs = values(lake.tagged_samples.read(), "lap_seq", f"sample_time div {SECOND}")
    assert pairs == [(1, 2), (1, 3), (2, 1), (2, 2), (2, 3)]


def test_standings_retract_points_without_rewriting_other_championships(
    spark, lake, tmp_path
):
    later_lap = lap(
        lap_seq=9, lap_number=2, session_time=200 * SECOND, track_position=11
    )
    for batch_number, laps in enumerate(
        [[lap(series_id=1), lap(series_id=2)], [later_lap]]
    ):
        bronze_stream = deliver_batch_to_stream(
            spark, tmp_path, "bronze_laps", batch_number, laps
        )
        timing.keep_standings(lake, bronze_stream).awaitTermination()
    table = lake.live_standings
    rows_per_load = [
        values(table.rows_of(load), "series_id", "points") for load in table.loads()
    ]
    assert rows_per_load == [[(1, 25), (2, 25)], [(1, 0)]]
    assert values(table.read(), "series_id", "points") == [(1, 0), (2, 25)]


def count_scanned_rows(df):
    """Execute the DataFrame and return the total number of rows output by its file scans."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    leaves = plan.collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_scan_size_per_batch_stays_bounded_as_history_grows(
    spark, tmp_path, monkeypatch
):
    """Each batch has a new round for two distant series ids and a late lap from the prior round."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("parquet.page.row.count.limit", "100")
    for batch_number in range(33):
        laps = [
            lap(series_id=series_id, round_number=batch_number, lap_number=lap_number)
            for series_id in (1, 900)
            for lap_number in range(100)
        ]
        late_lap = lap(round_number=batch_number - 1, lap_number=200)
        write_file(
            tmp_path / "feed" / f"{batch_number:02}.parquet",
            schemas.BRONZE_LAPS,
            [*laps, late_lap],
        )
        os.utime(
            tmp_path / "feed" / f"{batch_number:02}.parquet",
            (10**9 + batch_number,) * 2,
        )

    scan_metrics = []
    original_read_near = Table.read_near

    def spy_read_near(table, *args):
        df = original_read_near(table, *args)
        scan_metrics.append((len(df.inputFiles()), count_scanned_rows(df)))
        return df

    monkeypatch.setattr(Table, "read_near", spy_read_near)
    lake = Lake(session, str(tmp_path / "lake"))
    feed_stream = watch_folder(
        session, str(tmp_path / "feed"), schemas.BRONZE_LAPS, files_per_batch=1
    )
    timing.keep_laps_clean(lake, feed_stream).awaitTermination()
    assert lake.live_laps.read().count() == 33 * 201 and len(scan_metrics) == 33
    assert max(file_count for file_count, _ in scan_metrics) <= 7
    assert max(row_count for _, row_count in scan_metrics[16:]) <= 2 * max(
        row_count for _, row_count in scan_metrics[:5]
    )


def test_stream_fails_to_start_when_checkpoint_is_lost(spark, lake, tmp_path):
    feed_stream = deliver_batch_to_stream(spark, tmp_path, "bronze_laps", 0, [lap()])
    timing.keep_laps_clean(lake, feed_stream).awaitTermination()
    restored_root = shutil.copytree(
        lake.root, tmp_path / "copy", ignore=lambda *_: ["checkpoints"]
    )
    with pytest.raises(JobError, match="holds batch 0"):
        timing.keep_laps_clean(Lake(spark, str(restored_root)), feed_stream)


def test_later_run_releases_held_laps_and_stores_late_arrivals(spark, lake, tmp_path):
    schedule_df = frame(
        spark, schemas.EVENT_SCHEDULE, [event(1), event(2, event_date="2026-09-10")]
    )
    for batch_number, run_time in enumerate([RUN_TIME, RELEASE_TIME]):
        laps = [
            lap(feed_seq=10 * batch_number + number, round_number=number)
            for number in (1, 2, 3)
        ]
        feed_stream = deliver_batch_to_stream(
            spark, tmp_path, "feed_laps", batch_number, laps
        )
        ingest.route_laps(lake, feed_stream, schedule_df, run_time).awaitTermination()
    assert values(lake.bronze.read(), "lap_seq") == [1, 2, 11, 12]
    assert values(lake.held_laps.read(), "feed_seq") == [3, 13]
    report_df = ingest.build_routing_report(lake)
    assert values(report_df, "round_number", "route", "row_count", "written_rows") == [
        (1, "stored", 2, 2),
        (2, "stored", 2, 2),
        (3, "held", 2, 2),
    ]


@pytest.mark.parametrize("table", ["bronze", "held_laps"])
def test_interrupted_release_completes_on_retry_and_is_idempotent(spark, lake, table):
    schedule_df = frame(
        spark, schemas.EVENT_SCHEDULE, [event(1), event(2, event_date="2026-09-10")]
    )
    store_bronze(lake, [lap(lap_seq=9, session_type="S")])
    held_laps = [
        lap(),
        lap(session_type="S"),
        lap(round_number=2),
        lap(session_type="Q"),
    ]
    lake.held_laps.append(frame(spark, schemas.FEED_LAPS, held_laps))

    def release_and_list_paths(run_time):
        release_laps(lake, plan_routes(lake, schedule_df, run_time), run_time)
        return set(Path(lake.root).rglob("*"))

    with stop_before_writing(getattr(lake, table)), pytest.raises(InjectedFailure):
        release_and_list_paths(RUN_TIME)
    assert release_and_list_paths(RELEASE_TIME) == release_and_list_paths(RELEASE_TIME)
    assert values(lake.bronze.read(), "lap_seq") == [1, 3, 9]
    assert values(lake.held_laps.read(), "feed_seq") == [4]


def test_state_store_does_not_retain_expired_rows(spark, lake, tmp_path):
    for round_number in (1, 2, 3):
        start_time = NOON + timedelta(days=10 * round_number)
        laps = [
            lap(
                lap_seq=round_number,
                round_number=round_number,
                lap_start_date=start_time,
            )
        ]
        samples = [sample(1, 100, round_number=round_number, sampled_at=start_time)] * 2
        bronze_stream = deliver_batch_to_stream(
            spark, tmp_path, "bronze_laps", round_number, laps
        )
        feed_stream = deliver_batch_to_stream(
            spark, tmp_path, "feed_laps", round_number, laps
        )
        sample_stream = deliver_batch_to_stream(
            spark, tmp_path, "car_samples", round_number, samples
        )
    tagging_query = telemetry.tag_samples(lake, bronze_stream, sample_stream)
    pace_query = ingest.monitor_pace(lake, feed_stream, max_delay="1 day")
    # Tagging keeps nothing in the state store; the monitor keeps only the last race's two windows.
    for query, expected_state_rows in ((tagging_query, 0), (pace_query, 2)):
        query.awaitTermination()
        assert (
            sum(state.numRowsTotal for state in query.lastProgress.stateOperators)
            == expected_state_rows
        )
    assert values(lake.tagged_samples.read(), "lap_seq") == [1, 2, 3]
    assert lake.pace_windows.read().count() == 6


@pytest.mark.parametrize("file_count", [1, 6])
def test_replay_emits_each_row_exactly_once_across_batches(spark, tmp_path, file_count):
    for file_index in range(file_count):
        rows = [lap(feed_seq=seq) for seq in range(file_index, 30, file_count)]
        write_file(
            tmp_path / "feed_laps.parquet" / f"{file_index}.parquet",
            schemas.FEED_LAPS,
            rows,
        )
    batches = []
    writer = replay(spark, str(tmp_path), "feed_laps").writeStream.trigger(
        availableNow=True
    )
    writer.option("checkpointLocation", str(tmp_path / "checkpoint"))
    writer.foreachBatch(
        lambda batch_df, _: batches.append(values(batch_df, "feed_seq"))
    )
    writer.start().awaitTermination()
    assert len(batches) == 3 and sorted(sum(batches, [])) == list(range(30))
