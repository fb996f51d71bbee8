"""Tests for the physical plan properties that let jobs scale to large tables."""

import re

from lapworks import schemas
from lapworks.analysis import queries as analysis
from lapworks.gold import reports
from lapworks.gold.classification import compute_car_results
from lapworks.gold.reports import compute_car_points
from lapworks.ingest.inventory import count_rows_by_session
from lapworks.keys import SESSION_KEYS
from lapworks.quality import queries as quality
from lapworks.silver.cleaning import (
    REQUIRED_COLUMNS,
    build_classic_laps,
    build_classic_quarantine,
    read_session_laps,
)
from lapworks.silver.jobs import build_silver
from lapworks.sources.inputs import read_input
from lapworks.sources.lake import Lake
from lapworks.telemetry import queries as telemetry
from tests.builders import frame, lap, store_bronze, values
from tests.plans import (
    has_broadcast_join_before_shuffle,
    explain_plan,
    get_scan_columns,
    get_shuffle_columns,
)


def test_car_results_prune_unused_columns(spark, data_dir):
    used_columns = {
        "lap_seq",
        "driver",
        "team",
        "session_time",
        "lap_time",
        "track_position",
    }
    assert get_scan_columns(
        compute_car_results(read_session_laps(spark, data_dir))
    ) == [{*SESSION_KEYS, *REQUIRED_COLUMNS, *used_columns}]


def test_inventory_reads_only_keys_and_pushes_down_season_filter(spark, data_dir):
    inventory_df = count_rows_by_session(
        Lake.scratch(spark, data_dir).bronze.read([2025])
    )
    assert get_scan_columns(inventory_df) == [set(SESSION_KEYS)]
    assert "EqualTo(season,2025)" in explain_plan(inventory_df)


def test_profiles_scan_bronze_once(spark, data_dir):
    for profile in (
        quality.table_profile,
        quality.null_rows,
        quality.duplicate_key_count,
        quality.group_sizes,
        quality.approx_distinct_drivers,
        quality.approx_frequent_teams,
    ):
        assert len(get_scan_columns(profile(spark, data_dir))) == 1


def test_duplicate_count_shuffles_only_keys_and_hash(spark, data_dir):
    shuffled_columns = set().union(
        *get_shuffle_columns(quality.duplicate_key_count(spark, data_dir))
    )
    assert shuffled_columns & set(schemas.BRONZE_LAPS) == {
        *SESSION_KEYS,
        "driver",
        "lap_number",
    }


def test_car_points_scan_laps_once_and_shuffle_them_twice(spark, data_dir):
    points_df = compute_car_points(
        build_classic_laps(read_input(spark, data_dir, "bronze_laps"))
    )
    # The third shuffle moves per-car rows rather than laps.
    assert len(get_scan_columns(points_df)) == 1
    assert ["lap_seq" in columns for columns in get_shuffle_columns(points_df)] == [
        True,
        True,
        False,
    ]


def test_null_driver_laps_are_distributed_across_partitions(cramped_spark):
    laps = [lap(driver=None, lap_number=lap_number) for lap_number in range(50)]
    silver_df = build_classic_laps(frame(cramped_spark, schemas.BRONZE_LAPS, laps))
    assert (
        len(
            set(
                values(
                    reports._prepare_race_and_sprint_laps(silver_df),
                    "spark_partition_id()",
                )
            )
        )
        == 5
    )


def test_quarantine_shuffles_only_laps_with_an_invalid_version(spark, data_dir):
    quarantine_df = build_classic_quarantine(read_input(spark, data_dir, "bronze_laps"))
    assert has_broadcast_join_before_shuffle(quarantine_df, "bronze_laps")


def test_speed_trace_filters_out_other_cars_before_shuffle(spark, data_dir):
    trace_df = telemetry.speed_trace(spark, data_dir, place="park", session_type="R")
    assert has_broadcast_join_before_shuffle(trace_df, "car_samples")


def test_cumulative_distance_needs_no_extra_shuffle_of_samples(spark, data_dir):
    shuffled_columns = set().union(
        *get_shuffle_columns(telemetry.speed_trace(spark, data_dir))
    )
    assert "step_m" not in shuffled_columns


def test_lap_rankings_do_not_materialise_laps(spark, data_dir):
    for query in (
        analysis.lap_chart,
        analysis.pit_stops,
        analysis.caution_periods,
        quality.lap_time_outliers,
    ):
        assert "ExistingRDD" not in explain_plan(query(spark, data_dir))


def test_laps_are_partially_deduplicated_before_shuffle(spark, data_dir):
    bronze_df = read_input(spark, data_dir, "bronze_laps")
    for laps_df in (build_classic_laps(bronze_df), read_session_laps(spark, data_dir)):
        assert "row_number(), 1, Partial" in explain_plan(laps_df)


def test_cleaning_codegen_stays_below_jit_method_size_limit(spark, data_dir):
    """The JVM does not JIT-compile methods over 8,000 bytes, so they run several times slower."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session_laps_df = read_session_laps(session, data_dir).select(*schemas.SESSION_LAPS)
    for laps_df in (
        session_laps_df,
        build_classic_laps(read_input(session, data_dir, "bronze_laps")),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain_plan(laps_df, "codegen")
        )
        assert max(map(int, method_sizes)) < 8000


def test_plans_avoid_python_udfs_non_equi_joins_and_single_partitions(spark, data_dir):
    for df in (
        compute_car_points(
            build_classic_laps(read_input(spark, data_dir, "bronze_laps"))
        ),
        telemetry.lap_telemetry(spark, data_dir),
        telemetry.speed_trace(spark, data_dir),
        telemetry.braking_zones(spark, data_dir),
    ):
        assert not re.search(
            "Python|Pandas|Cartesian|NestedLoop|SinglePartition", explain_plan(df)
        )


def test_rebuilt_season_is_read_without_join(lake):
    store_bronze(lake, [lap(season=2025), lap(season=2026)])
    build_silver(lake)
    build_silver(lake, [2026])
    assert "Join" in explain_plan(lake.silver.read([2026]))
    lake.silver.retire_superseded([2026])
    season_df = lake.silver.read([2026])
    assert "Join" not in explain_plan(season_df) and len(season_df.inputFiles()) == 1
