"""End-to-end CLI tests on a small season, from feed ingestion to exports."""

from itertools import product
from pathlib import Path

import pytest

from lapworks import catalogue, schemas
from lapworks.cli import main
from lapworks.gold.site import read_index
from tests.builders import (
    event,
    lap,
    sample,
    store_bronze,
    values,
    write_file,
    write_inputs,
)
from tests.golden import golden_laps


@pytest.fixture
def inputs(tmp_path):
    laps = golden_laps()
    schedule = [event(1), event(2)]
    return write_inputs(
        tmp_path / "in", event_schedule=schedule, feed_laps=laps, bronze_laps=laps
    )


def test_jobs_run_in_sequence(lake, inputs):
    commands = [
        ["ingest", "--inputs", inputs, "--backfill", "--run-time", "2026-09-01"],
        ["silver", "--strict"],
        ["reports", "--seasons", "2026"],
        ["standings"],
        ["leader"],
        ["export", "standings"],
        ["corrected"],
        ["compact", "driver_standings"],
        ["release", "--inputs", inputs],
        ["refresh-changed"],
    ]
    for command in commands:
        assert main([*command, "--lake", lake.root]) == 0
    assert values(lake.driver_standings.read(), "points") == [0, 7, 43, 43]
    assert lake.classifications.read().count() == 10
    assert list(Path(lake.path("site/leader")).rglob("part-*"))
    assert read_index(lake).count() == 6


def test_failed_job_returns_nonzero_exit_code(lake, inputs):
    assert main(["silver", "--lake", lake.root]) == 1
    assert main(
        [
            "ingest",
            "--lake",
            lake.root,
            "--inputs",
            inputs,
            "--backfill",
            "--no-fallback",
        ]
    )
    assert lake.bronze.read().count() == 13


def test_stream_processes_available_data_and_stops(lake, tmp_path):
    write_file(
        tmp_path / "feed_laps.parquet" / "1.parquet", schemas.FEED_LAPS, golden_laps()
    )
    assert main(["stream", "laps", "--lake", lake.root, "--inputs", str(tmp_path)]) == 0
    assert lake.live_laps.read().count() == 12


def test_queries_are_listed_and_run(spark, inputs, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(catalogue.queries())
    main(
        [
            "query",
            "driver_careers",
            "--inputs",
            inputs,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "out")), "points") == [0, 7, 43, 51]


def test_query_and_briefing_filter_by_season_location_session_and_driver(
    spark, lake, tmp_path
):
    cars = [
        {
            "season": season,
            "round_number": number,
            "session_type": session_type,
            "driver": f"D{car}",
        }
        for season, number, session_type, car in product(
            (2025, 2026), (1, 2), "RS", (1, 2)
        )
    ]
    store_bronze(lake, [lap(**car, driver_number=car["driver"][1]) for car in cars])
    samples = [
        sample(1, 100, **car, driver_number=int(car["driver"][1])) for car in cars
    ]
    inputs = write_inputs(
        tmp_path / "in",
        event_schedule=[
            event(2, season=year, event_location="Harbour") for year in (2025, 2026)
        ],
        car_samples=samples,
        session_results=samples,
    )
    common_args = ["--inputs", inputs, "--seasons", "2026", "--output"]
    query_args = [
        "query",
        "speed_trace",
        "--from-lake",
        lake.root,
        *common_args,
        str(tmp_path / "trace"),
    ]
    assert (
        main(
            [*query_args, "--place", "harbour", "--session-type", "s", "--driver", "d2"]
        )
        == 0
    )
    briefing_args = [
        "briefing",
        "--lake",
        lake.root,
        *common_args,
        str(tmp_path / "cars"),
    ]
    briefing_args += ["--places", "harbour", "--types", "s", "--drivers", "d2"]
    assert main([*briefing_args, "--traces", str(tmp_path / "traces")]) == 0

    for name in ("trace", "traces", "cars"):
        output_df = spark.read.parquet(str(tmp_path / name))
        assert values(output_df, *cars[0]) == [(2026, 2, "S", "D2")]
    assert values(output_df, "result_order", "sample_count") == [(2, 1)]


@pytest.mark.parametrize(
    "words", ["pit_stops --driver AAA", "clean_silver --seasons 2026"]
)
def test_query_rejects_unsupported_filters(spark, inputs, words):
    assert main(["query", *words.split(), "--inputs", inputs]) == 1
