"""Segmentation of car samples into braking zones, time in gear and contiguous logging runs.

Samples are shuffled once, by car and time block of a few minutes, and pre-aggregated within each
block. The partial aggregates are then merged per car, so no task needs all of a car's samples.
"""

from pyspark.sql import DataFrame

from lapworks.functions.clauses import PRECEDING_ROWS_FRAME, aliased_exprs, over
from lapworks.functions.numbers import nan_to_null
from lapworks.keys import CAR_KEYS
from lapworks.operators.intervals import with_run_number

# Block width, as a multiple of the maximum allowed gap between consecutive samples.
_GAPS_PER_BLOCK = 100


def find_braking_zones(samples: DataFrame, max_gap_s: int = 2) -> DataFrame:
    """Find runs of consecutive braking samples, ending at a brake release or a logging gap."""
    valid_samples = samples.filter("brake IS NOT NULL")
    braking_samples = _with_previous(
        valid_samples, "session_time", max_gap_s * 10**9, "brake"
    ).filter("brake")
    column_mapping = {
        "run": "zone_number",
        "first_at": "start_time",
        "last_at": "end_time",
    }
    return (
        _summarise_runs(braking_samples, "previous.brake IS NOT TRUE")
        .drop("max_speed")
        .withColumnsRenamed(column_mapping)
    )


def find_logging_runs(samples: DataFrame, max_gap_s: int = 5) -> DataFrame:
    """Sessionize samples into runs, treating gaps longer than `max_gap_s` as logger dropouts."""
    lagged_samples = _with_previous(
        samples, "unix_micros(sampled_at)", max_gap_s * 10**6, "session_time"
    )
    return _summarise_runs(lagged_samples, "previous IS NULL").selectExpr(
        *CAR_KEYS,
        "timestamp_micros(first_at) AS run_start",
        "timestamp_micros(last_at) AS run_end",
        "sample_count",
        "max_speed",
    )


def merge_logging_runs(runs: DataFrame, max_gap_s: int = 5) -> DataFrame:
    """Merge runs that overlap or are at most `max_gap_s` apart. Runs must not share samples."""
    order_by = ["run_start", "run_end", "sample_count", "max_speed"]
    gap_us = f"unix_micros(run_start) - unix_micros(max(run_end) {over(CAR_KEYS, order_by, PRECEDING_ROWS_FRAME)})"
    return (
        with_run_number(
            runs, CAR_KEYS, order_by, f"{gap_us} > {max_gap_s * 10**6}", "run"
        )
        .groupBy(*CAR_KEYS, "run")
        .agg(
            *aliased_exprs(
                run_start="min(run_start)",
                run_end="max(run_end)",
                sample_count="sum(sample_count)",
                max_speed="max(max_speed)",
            )
        )
        .drop("run")
    )


def time_in_gears(samples: DataFrame, max_gap_s: int = 2) -> DataFrame:
    """Compute each car's time in and shifts out of every gear, excluding gaps over `max_gap_s`."""
    return (
        _with_previous(
            samples.filter("gear IS NOT NULL"),
            "session_time",
            max_gap_s * 10**9,
            "gear",
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            *CAR_KEYS, "previous.gear", "gear AS next_gear", "at - previous.at AS held"
        )
        .groupBy(*CAR_KEYS, "gear")
        .agg(
            *aliased_exprs(
                time_in_gear="sum(held)",
                upshifts="count_if(next_gear > gear)",
                downshifts="count_if(next_gear < gear)",
            )
        )
        .selectExpr(
            "*", f"time_in_gear / sum(time_in_gear) {over(CAR_KEYS)} AS time_share"
        )
    )


def _with_previous(
    samples: DataFrame, time_expr: str, max_gap: int, value_col: str
) -> DataFrame:
    """Deduplicate samples and add their time `at` and the `previous` sample if within `max_gap`."""
    block_width = max_gap * _GAPS_PER_BLOCK
    # Replicate samples near the end of a block into the next so the lag works across boundaries.
    lookahead_end = f"coalesce(try_add(at, {max_gap}), {2**63 - 1})"
    blocks_expr = f"explode(sequence(at div {block_width}, {lookahead_end} div {block_width})) AS block"
    return (
        samples.selectExpr(
            *CAR_KEYS,
            f"{time_expr} AS at",
            f"{nan_to_null('speed')} AS speed",
            value_col,
        )
        .selectExpr("*", blocks_expr)
        .groupBy(*CAR_KEYS, "block")
        .agg(
            *aliased_exprs(
                packet=f"sort_array(collect_set(struct(at, speed, {value_col})))"
            )
        )
        .selectExpr("*", "posexplode(packet) AS (place, one)")
        .selectExpr(
            *CAR_KEYS, "block", "place", "one.*", "get(packet, place - 1) AS neighbour"
        )
        .filter(f"at div {block_width} = block")
        .selectExpr(
            "*", f"if(at - neighbour.at <= {max_gap}, neighbour, NULL) AS previous"
        )
    )


def _summarise_runs(samples: DataFrame, start_condition: str) -> DataFrame:
    """Aggregate runs within each block, then merge the partial runs across block boundaries."""
    partial_runs = (
        with_run_number(
            samples, [*CAR_KEYS, "block"], ["place"], start_condition, "piece"
        )
        .groupBy(*CAR_KEYS, "block", "piece")
        .agg(
            *aliased_exprs(
                first_at="min(at)",
                last_at="max(at)",
                sample_count="count(*)",
                entry_speed="min_by(speed, at) FILTER (WHERE speed IS NOT NULL)",
                min_speed="min(speed)",
                max_speed="max(speed)",
            )
        )
    )
    # Piece 0 precedes the first run start in its block, so it continues the previous block's run.
    return (
        with_run_number(partial_runs, CAR_KEYS, ["first_at"], "piece > 0", "run")
        .groupBy(*CAR_KEYS, "run")
        .agg(
            *aliased_exprs(
                first_at="min(first_at)",
                last_at="max(last_at)",
                sample_count="sum(sample_count)",
                entry_speed="min_by(entry_speed, first_at) FILTER (WHERE entry_speed IS NOT NULL)",
                min_speed="min(min_speed)",
                max_speed="max(max_speed)",
            )
        )
    )
