"""Tests for the silver cleaning rules and the jobs that write their output."""

import math
from dataclasses import replace

import pytest

from lapworks import schemas
from lapworks.errors import MissingInputError
from lapworks.silver import cleaning, jobs
from lapworks.sources.documents import read_csv
from tests.builders import NOON, SECOND, frame, lap, store_bronze, values, write_file
from tests.faults import InjectedFailure, stop_before_writing
from tests.golden import golden_laps
from tests.plans import explain_plan, get_shuffle_columns


def test_classic_rules_drop_sprint_lap_that_corrected_rules_keep(spark):
    bronze_df = frame(spark, schemas.BRONZE_LAPS, golden_laps())
    all_lap_seqs = set(range(1, 14))
    assert all_lap_seqs - set(
        values(cleaning.build_classic_laps(bronze_df), "lap_seq")
    ) == {8, 12}
    assert all_lap_seqs - set(values(cleaning.session_laps(bronze_df), "lap_seq")) == {
        8
    }


def test_classic_rules_deduplicate_on_raw_values_before_validation(spark):
    rows = [lap(), lap(driver=" aaa"), lap(lap_number=2, stint=None), lap(lap_number=2)]
    rows += [
        lap(lap_number=math.nan, track_status="?"),
        lap(lap_number=None),
        lap(stint=None),
    ]
    bronze_df = frame(spark, schemas.BRONZE_LAPS, rows)
    assert values(cleaning.build_classic_laps(bronze_df), "lap_seq", "driver") == [
        (1, "AAA"),
        (2, "AAA"),
    ]
    assert values(
        cleaning.build_classic_quarantine(bronze_df), "lap_seq", "offending_columns"
    ) == [
        (3, "stint"),
        (5, "lap_number,track_status"),
    ]
    assert values(cleaning.session_laps(bronze_df), "lap_seq") == [1, 4]


def test_quarantine_finds_duplicate_laps_without_shuffling_redundant_key(spark):
    rows = [lap(lap_number=0.0), lap(lap_number=-0.0, stint=None)]
    rows += [
        lap(driver=None),
        lap(driver=None, stint=None),
        lap(lap_number=2, stint=None),
    ]
    quarantine_df = cleaning.build_classic_quarantine(
        frame(spark, schemas.BRONZE_LAPS, rows)
    )
    assert values(quarantine_df, "lap_seq") == [5]
    lookup_shuffles = [
        columns
        for columns in get_shuffle_columns(quarantine_df)
        if "offending_columns" not in columns
    ]
    assert ["lap" in columns for columns in lookup_shuffles if "driver" in columns] == [
        False
    ]


@pytest.mark.parametrize("max_keys", [100, 1])
@pytest.mark.parametrize(("sprints_last", "sprint"), [(False, [9]), (True, [])])
def test_quarantine_is_identical_with_and_without_validation_summary(
    spark, monkeypatch, max_keys, sprints_last, sprint
):
    monkeypatch.setattr("lapworks.operators.joins.MAX_BROADCAST_KEYS", max_keys)
    null_keys = dict.fromkeys(
        ["series_id", "season", "round_number", "session_type", "driver"]
    )
    rows = [lap(lap_number=0.0), lap(lap_number=-0.0, stint=None)]
    rows += [lap(lap_number=math.nan), lap(lap_number=None)]
    rows += [lap(**null_keys, stint=None), lap(**null_keys)]
    rows += [lap(lap_seq=7, lap_number=2, stint=None)] * 2
    rows += [lap(lap_number=3, session_type="S", stint=None), lap(lap_number=3)]
    bronze_df = frame(spark, schemas.BRONZE_LAPS, rows)
    quarantine_df = cleaning.build_classic_quarantine(
        bronze_df, sprints_last, cleaning.build_validation_summary(bronze_df)
    )
    assert values(quarantine_df, "lap_seq") == [3, 5, 7, 7, *sprint]
    baseline_df = cleaning.build_classic_quarantine(bronze_df, sprints_last)
    assert values(quarantine_df, "to_json(struct(*))") == values(
        baseline_df, "to_json(struct(*))"
    )
    assert ", 1, Partial" in explain_plan(quarantine_df)


@pytest.mark.parametrize("rows", [[], [lap()]])
def test_quarantine_is_empty_when_validation_summary_has_no_invalid_laps(spark, rows):
    bronze_df = frame(spark, schemas.BRONZE_LAPS, rows)
    assert cleaning.build_classic_quarantine(
        bronze_df, census=cleaning.build_validation_summary(bronze_df)
    ).isEmpty()


def test_race_lap_takes_precedence_over_sprint_lap_ingested_first(lake):
    store_bronze(lake, [lap(session_type="S", lap_seq=1), lap(lap_seq=2)])
    assert values(jobs.build_silver(lake), "session_type") == ["R"]


@pytest.mark.parametrize("lacking", ["stint", "is_deleted"])
def test_build_silver_raises_on_empty_bronze_or_missing_column(lake, tmp_path, lacking):
    with pytest.raises(MissingInputError, match="no bronze"):
        jobs.build_silver(lake)
    partial_schema = {
        name: dtype for name, dtype in schemas.BRONZE_LAPS.items() if name != lacking
    }
    history_path = write_file(tmp_path / "narrow.parquet", partial_schema, [lap()])
    with pytest.raises(MissingInputError, match=lacking):
        jobs.build_silver(replace(lake, bronze_history=history_path))


@pytest.mark.parametrize(
    ("build", "laps", "quarantine"),
    [
        (jobs.build_silver, "silver", "silver_quarantine"),
        (jobs.build_session_laps, "session_laps", "session_quarantine"),
    ],
)
def test_rebuild_overwrites_only_selected_seasons(lake, build, laps, quarantine):
    season_laps = [lap(), lap(lap_number=2), lap(lap_number=3, driver_number="n/a")]
    store_bronze(
        lake, [{**row, "season": year} for row in season_laps for year in (2025, 2026)]
    )
    build(lake)
    store_bronze(lake, [lap(season=year, lap_number=9) for year in (2025, 2026)])
    build(lake, [2026])
    stored_rows = values(getattr(lake, laps).read(), "season", "lap_number")
    assert stored_rows == [(2025, 1), (2025, 2), (2026, 9)]
    quarantine_df = getattr(lake, quarantine).read()
    assert values(quarantine_df, "season", "driver_number", "offending_columns") == [
        (2025, "n/a", "driver_number")
    ]


def test_championship_failing_strict_validation_keeps_existing_silver_rows(lake):
    store_bronze(lake, [lap(series_id=1), lap(series_id=2)])
    jobs.build_silver_strictly(lake)
    updated_laps = [lap(series_id=series_id, team="New") for series_id in (1, 2)]
    store_bronze(lake, [*updated_laps, lap(series_id=2, lap_number=2, tyre_life=None)])
    outcomes_df = jobs.build_silver_strictly(lake)
    assert values(outcomes_df, "series_id", "outcome", "first_bad_seq") == [
        (1, "written", None),
        (2, "failed", 3),
    ]
    assert values(lake.silver.read(), "series_id", "team") == [(1, "New"), (2, "Red")]


def test_merge_recovers_from_failure_and_is_idempotent(spark, lake):
    store_bronze(
        lake, [lap(lap_number=number, track_position=None) for number in (1, 2, 3)]
    )
    jobs.build_session_laps(lake)
    corrections = [
        lap(lap_number=1, track_position=math.nan, tyre_compound="WET"),
        lap(lap_number=2, lap_time=None, landed_at=NOON.replace(hour=13)),
        lap(lap_number=2, lap_time=1),
        lap(lap_number=4),
        lap(lap_number=5, stint=None),
    ]
    feed_df = frame(spark, schemas.FEED_LAPS, corrections)

    with stop_before_writing(lake.session_laps), pytest.raises(InjectedFailure):
        jobs.merge_corrections(lake, feed_df)
    assert values(lake.session_laps.read(), "lap_number") == [1, 2, 3]
    for _ in range(2):
        jobs.merge_corrections(lake, feed_df)
        merged_df = lake.session_laps.read()
        assert values(
            merged_df, "lap_number", "lap_time", "tyre_compound", "merge_action"
        ) == [
            (1, 90 * SECOND, "SOFT", "unchanged"),
            (2, None, "SOFT", "updated"),
            (3, 90 * SECOND, "SOFT", "unchanged"),
            (4, 90 * SECOND, "SOFT", "inserted"),
        ]
        quarantine_df = lake.merge_quarantine.read()
        assert values(quarantine_df, "lap_seq", "offending_columns") == [(5, "stint")]


def test_inspection_export_keeps_duplicates_and_laps_with_invalid_driver_numbers(
    spark, lake
):
    store_bronze(lake, [lap(), lap(), lap(driver_number="4b"), lap(track_status=None)])
    raw_df, cleaned_df = jobs.export_for_inspection(lake)
    assert values(raw_df, "lap_seq") == [1, 2, 3, 4]
    assert values(cleaned_df, "lap_seq", "driver_number") == [(1, 1), (2, 1), (3, None)]
    schema = schemas.BRONZE_LAPS | {"offending_columns": "string"}
    quarantine_df = read_csv(spark, lake.path("exports/quarantined_laps"), schema)
    assert values(quarantine_df, "lap_seq", "offending_columns") == [
        (4, "track_status")
    ]
