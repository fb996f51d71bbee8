"""Inventory, checksums and freshness metrics for the bronze table.

Bronze stores two sessions per round. A row belongs to the sprint if its session type normalises
to S, and to the race otherwise.
"""

from pyspark.sql import DataFrame

from lapworks.functions.clauses import aliased_exprs
from lapworks.functions.numbers import widened
from lapworks.functions.paths import OBJECT_PATH
from lapworks.functions.racing import IS_RACE, normalise_session_type
from lapworks.functions.times import parse_iso_timestamp
from lapworks.keys import CHAMPIONSHIP_KEYS, ROUND_KEYS, SESSION_KEYS


def select_with_session_key(bronze: DataFrame, *columns: str) -> DataFrame:
    """Select each row's normalised session key along with the given columns."""
    return bronze.selectExpr(
        *ROUND_KEYS,
        f"{normalise_session_type('session_type')} AS session_type",
        *columns,
    )


def count_rows_by_session(bronze: DataFrame) -> DataFrame:
    """Count rows per session as `stored_rows`. Reads only the key columns."""
    return (
        select_with_session_key(bronze)
        .groupBy(*SESSION_KEYS)
        .agg(*aliased_exprs(stored_rows="count(*)"))
    )


def describe_sessions(bronze: DataFrame) -> DataFrame:
    """Return each stored session's row count, event name, latest ingest time and object path."""
    # A session has few distinct ingest timestamps, so pre-aggregate before parsing them.
    ingest_batches = (
        select_with_session_key(bronze, "lap_seq", "event_name", "ingested_at_utc")
        .groupBy(*SESSION_KEYS, "ingested_at_utc", "event_name")
        .agg(*aliased_exprs(row_count="count(*)", first_seq="min(lap_seq)"))
    )
    return (
        ingest_batches.groupBy(*SESSION_KEYS)
        .agg(
            *aliased_exprs(
                row_count="sum(row_count)",
                event_name="min_by(event_name, first_seq)",
                last_ingested_at=f"max({parse_iso_timestamp('ingested_at_utc')})",
            )
        )
        .selectExpr("*", f"{OBJECT_PATH} AS object_path")
    )


def compute_session_checksums(bronze: DataFrame) -> DataFrame:
    """Compute row counts and total lap time per session, to detect changes after a reload."""
    lap_time_sum = f"try_cast(sum({widened('lap_time')}) AS bigint)"
    agg_exprs = aliased_exprs(
        row_count="count(*)", timed_rows="count(lap_time)", lap_time_sum=lap_time_sum
    )
    return (
        select_with_session_key(bronze, "lap_time")
        .groupBy(*SESSION_KEYS)
        .agg(*agg_exprs)
    )


def compute_freshness(completed_rounds: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per championship, count completed races missing from bronze and measure ingest latency."""
    races = describe_sessions(bronze).filter(IS_RACE).drop("event_name")
    delay_hours_expr = (
        "(unix_micros(last_ingested_at) - unix_micros(event_ts)) / 3600e6"
    )
    return (
        completed_rounds.join(races, ROUND_KEYS, "left")
        .groupBy(*CHAMPIONSHIP_KEYS)
        .agg(
            *aliased_exprs(
                completed_rounds="count(*)",
                missing_races="count_if(row_count IS NULL)",
                missing_since="min(event_ts) FILTER (WHERE row_count IS NULL)",
                median_delay_h=f"median({delay_hours_expr})",
                max_delay_h=f"max({delay_hours_expr})",
            )
        )
    )
