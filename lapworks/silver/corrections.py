"""Change detection between redelivered and stored laps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lapworks.functions.clauses import aliased_exprs
from lapworks.keys import LAP_KEYS, ROUND_KEYS, SESSION_KEYS
from lapworks.operators.ordering import keep_first
from lapworks.silver.cleaning import as_raw_laps, clean_lap_versions, session_laps
from lapworks.workspace import materialize_as_parquet

_TIMING = ["session_time", "lap_time", "track_position"]


def _comparison_struct(columns: Sequence[str]) -> str:
    """Return a SQL struct expression for null-safe comparison of `columns`."""
    return f"struct({', '.join(columns)})"


def detect_lap_changes(stored_laps: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the latest feed version of each new or changed lap, with its `merge_action`."""
    comparison_expr = _comparison_struct(["driver", "team", *_TIMING])
    latest_laps = keep_first(
        clean_lap_versions(as_raw_laps(feed)),
        LAP_KEYS,
        ["landed_at DESC", "feed_seq DESC"],
    )
    return (
        latest_laps.join(
            stored_laps.selectExpr(*LAP_KEYS, f"{comparison_expr} AS stored"),
            LAP_KEYS,
            "left",
        )
        .filter(f"NOT stored <=> {comparison_expr}")
        .selectExpr("*", "if(stored IS NULL, 'inserted', 'updated') AS merge_action")
        .drop("stored")
    )


def compare_deliveries(bronze: DataFrame, feed: DataFrame) -> DataFrame:
    """Count added, removed, changed and unchanged laps for each session present in both inputs."""
    feed_rounds = materialize_as_parquet(feed.selectExpr(*ROUND_KEYS).distinct())
    stored_laps = session_laps(bronze.join(feed_rounds, ROUND_KEYS, "left_semi"))
    old_laps = stored_laps.selectExpr(
        *LAP_KEYS, f"{_comparison_struct(_TIMING)} AS old"
    )
    new_laps = session_laps(as_raw_laps(feed)).selectExpr(
        *LAP_KEYS, f"{_comparison_struct(_TIMING)} AS new"
    )
    return (
        old_laps.join(new_laps, LAP_KEYS, "full")
        .groupBy(*SESSION_KEYS)
        .agg(
            *aliased_exprs(
                added_laps="count_if(old IS NULL)",
                removed_laps="count_if(new IS NULL)",
                changed_laps="count_if(old <> new)",
                same_laps="count_if(old = new)",
                needs_reload="bool_or(NOT old <=> new)",
                is_on_both_sides="count(old) > 0 AND count(new) > 0",
            )
        )
        .filter("is_on_both_sides")
        .drop("is_on_both_sides")
    )
