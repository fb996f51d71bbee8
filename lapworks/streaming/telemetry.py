"""Streaming telemetry: logger dropout detection and sample-to-lap joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapworks import schemas
from lapworks.functions.clauses import all_present, aliased_exprs
from lapworks.functions.numbers import parse_integer_part, nan_to_null
from lapworks.functions.text import normalise_code_or_default
from lapworks.keys import CAR_KEYS, ROUND_KEYS
from lapworks.operators.intervals import join_points_to_intervals, bin_expr
from lapworks.operators.ordering import keep_first
from lapworks.sources.lake import Lake
from lapworks.sources.tables import Table
from lapworks.streaming.streams import for_each_batch
from lapworks.telemetry.segments import find_logging_runs, merge_logging_runs
from lapworks.workspace import run_concurrently, materialize_as_parquet

_BIN_WIDTH_US = 60 * 10**6
_IS_LAP = "lap_seq IS NOT NULL"
_IS_SAMPLE = "lap_seq IS NULL"


def keep_logging_runs(
    lake: Lake, samples: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each car's contiguous logging runs. A late sample that fills a gap merges two runs.

    New samples in each micro-batch are merged into the existing runs. Previous samples are read
    only for deduplication, and only within the batch's time range.
    """

    def upsert_runs(batch: DataFrame, run_id: str) -> None:
        time_ranges = _time_ranges_by_car(
            batch, "unix_micros(sampled_at)", "unix_micros(sampled_at)"
        )
        seen_samples = _samples_in_time_ranges(lake.seen_samples, time_ranges)
        new_samples = batch.join(seen_samples, [*CAR_KEYS, "session_time"], "left_anti")
        runs = find_logging_runs(new_samples).unionByName(
            lake.telemetry_runs.read_matching(time_ranges, CAR_KEYS)
        )
        # Upsert before marking samples as seen, so a retry cannot drop unprocessed ones as duplicates.
        lake.telemetry_runs.upsert(merge_logging_runs(runs), run_id)
        lake.seen_samples.append(batch, run_id)

    readings = samples.selectExpr(*schemas.SEEN_SAMPLES)
    tables = [lake.seen_samples, lake.telemetry_runs]
    return for_each_batch(lake, "runs", readings, upsert_runs, tables, every)


def tag_samples(
    lake: Lake, raw: DataFrame, samples: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Join the raw lap and sample streams on wall-clock time and append to `lake.tagged_samples`.

    Each match is written by the micro-batch in which its second side arrives. Both sides are
    buffered in a lake table: lateness is unbounded, so a native stream-stream join would retain
    every sample in the state store.
    """
    lap_intervals = raw.filter("lap_time > 0").selectExpr(
        "lap_seq",
        *ROUND_KEYS,
        f"{normalise_code_or_default('session_type', 'R')} AS session_type",
        f"{parse_integer_part('driver_number')} AS driver_number",
        "unix_micros(lap_start_date) AS first_us",
        # The lap's end instant belongs to the next lap, so use the last whole microsecond before it.
        "unix_micros(lap_start_date) + (lap_time - 1) div 1000 AS last_us",
    )
    readings = samples.selectExpr(
        *CAR_KEYS,
        "session_time AS sample_time",
        "sampled_at",
        f"{nan_to_null('speed')} AS speed",
    )
    valid_intervals = lap_intervals.filter(all_present(["driver_number", "first_us"]))
    arrivals = valid_intervals.unionByName(readings, allowMissingColumns=True)
    start_expr, end_expr = (
        f"coalesce({bound}, unix_micros(sampled_at))"
        for bound in ("first_us", "last_us")
    )

    def join_batch(batch: DataFrame, run_id: str) -> None:
        _migrate_legacy_logs(lake, run_id)
        # Write the batch once and read it back to avoid rescanning both sources on every use.
        load = lake.arrivals.append(batch, run_id)
        new_rows = lake.arrivals.rows_of(load)
        history = lake.arrivals.before(load)
        flagged_rows = new_rows.selectExpr("*", "true AS is_new")
        lap_rows = flagged_rows.filter(_IS_LAP)
        sample_rows = flagged_rows.filter(_IS_SAMPLE)
        if not history.is_new():
            time_ranges = _time_ranges_by_car(new_rows, start_expr, end_expr)
            existing_laps, existing_samples = run_concurrently(
                lake.spark,
                lambda: history.read_matching(time_ranges, CAR_KEYS).filter(_IS_LAP),
                lambda: _samples_in_time_ranges(history, time_ranges).filter(
                    _IS_SAMPLE
                ),
            )
            lap_rows = lap_rows.unionByName(
                existing_laps.selectExpr("*", "false AS is_new")
            )
            sample_rows = sample_rows.unionByName(
                existing_samples.selectExpr("*", "false AS is_new")
            )
        lake.tagged_samples.append(
            _join_new_samples_and_laps(lap_rows, sample_rows), run_id
        )

    tables = [lake.arrivals, lake.tagged_samples]
    return for_each_batch(lake, "tagging", arrivals, join_batch, tables, every)


def _join_new_samples_and_laps(laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Join deduplicated samples to laps where the lap or every copy of the sample `is_new`."""
    time_expr = "unix_micros(sampled_at)"
    partition_keys = [*CAR_KEYS, "slot"]
    binned_samples = samples.selectExpr(
        *CAR_KEYS,
        "sample_time",
        "sampled_at",
        # Adding zero normalises -0.0 to 0.0, so it does not matter which duplicate is kept.
        "speed + 0D AS speed",
        f"{bin_expr(time_expr, _BIN_WIDTH_US)} AS slot",
        "is_new AS is_new_sample",
    )
    # Duplicates fall in the same bin, so deduplication and the join share one shuffle and sort.
    dedup_keys = [*partition_keys, "sample_time", "sampled_at", "speed"]
    distinct_samples = keep_first(
        binned_samples.repartition(*partition_keys), dedup_keys, ["is_new_sample"]
    )
    matches = join_points_to_intervals(
        distinct_samples,
        laps.selectExpr("lap_seq", *CAR_KEYS, "first_us", "last_us", "is_new"),
        CAR_KEYS,
        at=time_expr,
        start="first_us",
        end="last_us",
        slot_width=_BIN_WIDTH_US,
        slot="slot",
    )
    return matches.filter("is_new_sample OR is_new")


def _migrate_legacy_logs(lake: Lake, run_id: str) -> None:
    """Backfill `lake.arrivals` from the legacy lap and sample logs, excluding a retried batch."""
    if not lake.waiting_laps.is_new() and not lake.arrivals.loads():
        laps = lake.waiting_laps.read()
        samples = lake.waiting_samples.read()
        legacy_rows = laps.unionByName(samples, allowMissingColumns=True)
        lake.arrivals.append(legacy_rows.filter(f"arrived_in <> '{run_id}'"))


def _time_ranges_by_car(batch: DataFrame, start_expr: str, end_expr: str) -> DataFrame:
    bounds = aliased_exprs(first_us=f"min({start_expr})", last_us=f"max({end_expr})")
    return materialize_as_parquet(batch.groupBy(*CAR_KEYS).agg(*bounds))


def _samples_in_time_ranges(log_table: Table, time_ranges: DataFrame) -> DataFrame:
    """Read the given cars' logged samples between their overall earliest and latest times."""
    if log_table.is_new():
        return log_table.read()
    start_us, end_us = time_ranges.selectExpr(
        "coalesce(min(first_us), 0)", "coalesce(max(last_us), 0)"
    ).first()
    is_in_range = f"sampled_at BETWEEN timestamp_micros({start_us}) AND timestamp_micros({end_us})"
    return log_table.read_matching(time_ranges, CAR_KEYS).filter(is_in_range)
