"""Deduplicate the event schedule and look up completed rounds, venues and events."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapworks.functions.clauses import aliased_exprs, over
from lapworks.functions.text import normalise_code
from lapworks.functions.times import timestamp_literal, parse_iso_timestamp
from lapworks.keys import CHAMPIONSHIP_KEYS, ROUND_KEYS
from lapworks.operators.ordering import keep_first
from lapworks.sources.inputs import Seasons, filter_seasons


def get_latest_rounds(schedule: DataFrame) -> DataFrame:
    """Return the latest entry for each numbered round, excluding tests and exhibitions."""
    entries = schedule.filter("is_testing IS NOT TRUE AND round_number IS NOT NULL")
    return keep_first(entries, ROUND_KEYS, ["entry_id DESC"])


def completed_rounds(
    schedule: DataFrame, run_time: datetime, seasons: Seasons = None
) -> DataFrame:
    """Return rounds dated at or before `run_time`. The highest round has `ingest_priority` 1.

    A round whose latest entry has a null or unparseable date is treated as not completed.
    """
    priority_window = over(CHAMPIONSHIP_KEYS, ["round_number DESC"])
    return (
        get_latest_rounds(filter_seasons(schedule, seasons))
        .selectExpr(
            *ROUND_KEYS,
            "event_name",
            "event_location",
            f"{parse_iso_timestamp('event_date')} AS event_ts",
        )
        .filter(f"event_ts <= {timestamp_literal(run_time)}")
        .selectExpr("*", f"bigint(row_number() {priority_window}) AS ingest_priority")
    )


def with_venue(rounds: DataFrame) -> DataFrame:
    """Add `venue`, the normalised event location, and drop rounds where it is null or empty."""
    rounds_with_venue = rounds.selectExpr(
        "*", f"{normalise_code('event_location')} AS venue"
    )
    return rounds_with_venue.filter("venue <> ''")


def find_events(schedule: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Find each championship's first round with each term in its name or location, ignoring case."""
    search_term = F.explode(F.lit(sorted(set(terms))).cast("array<string>"))
    return (
        get_latest_rounds(schedule)
        .withColumn("search_term", search_term)
        .filter(
            "contains(lower(event_name), lower(search_term))"
            " OR contains(lower(event_location), lower(search_term))"
        )
        .groupBy("search_term", *CHAMPIONSHIP_KEYS)
        .agg(
            *aliased_exprs(
                event="min(struct(round_number, event_name, event_location))",
                match_count="count(*)",
            )
        )
        .selectExpr("search_term", *CHAMPIONSHIP_KEYS, "event.*", "match_count")
    )
