"""Select the sessions for an ingest run, across all championships at once."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapworks.functions.clauses import aliased_exprs
from lapworks.ingest.inventory import count_rows_by_session
from lapworks.keys import SESSION_TYPE_KEYS, SESSION_KEYS
from lapworks.operators.ordering import keep_first

SESSION_TYPES = ("R", "S")


@dataclass(frozen=True)
class IngestPolicy:
    """Options for an ingest run. The defaults select the latest missing session that has laps.

    skip_existing: skip sessions that are already in bronze.
    force: select the latest completed round even if it is stored, and never an older one.
    fallback: skip rounds for which the feed has no laps, instead of failing on them.
    backfill: select every eligible round, not just the latest.
    """

    session_types: Sequence[str] = SESSION_TYPES
    skip_existing: bool = True
    force: bool = False
    fallback: bool = True
    backfill: bool = False

    def __post_init__(self) -> None:
        if not self.session_types or not set(self.session_types) <= set(SESSION_TYPES):
            raise ValueError(
                f"session types must be R or S, got {list(self.session_types)}"
            )

    @property
    def keeps_stored(self) -> bool:
        """Whether sessions already in bronze are protected from being overwritten."""
        return self.skip_existing and not self.force

    @property
    def eligible(self) -> str:
        """The SQL predicate that filters `with_session_row_counts` output to eligible sessions."""
        conditions = {
            "stored_rows = 0": self.keeps_stored,
            "ingest_priority = 1": self.force,
            "feed_rows > 0": self.fallback,
        }
        return (
            " AND ".join(
                predicate for predicate, enabled in conditions.items() if enabled
            )
            or "true"
        )


_RUN_MODES = {"skip": {}, "no_skip": {"skip_existing": False}, "force": {"force": True}}


def get_expected_sessions(
    completed_rounds: DataFrame, session_types: Sequence[str] = SESSION_TYPES
) -> DataFrame:
    """Return one row per completed round and session type, even if the event had no sprint."""
    return completed_rounds.withColumn(
        "session_type", F.explode(F.lit(sorted(set(session_types))))
    )


def with_session_row_counts(
    expected_sessions: DataFrame, bronze: DataFrame, feed: DataFrame
) -> DataFrame:
    """Add the bronze and feed row counts (`stored_rows`, `feed_rows`) to each expected session."""
    feed_counts = feed.groupBy(*SESSION_KEYS).agg(*aliased_exprs(feed_rows="count(*)"))
    return (
        expected_sessions.join(count_rows_by_session(bronze), SESSION_KEYS, "left")
        .join(feed_counts, SESSION_KEYS, "left")
        .fillna(0, ["stored_rows", "feed_rows"])
    )


def select_sessions(session_counts: DataFrame, policy: IngestPolicy) -> DataFrame:
    """Filter `with_session_row_counts` output to the sessions to attempt under `policy`."""
    eligible = session_counts.filter(policy.eligible)
    return (
        eligible
        if policy.backfill
        else keep_first(eligible, SESSION_TYPE_KEYS, ["round_number DESC"])
    )


def compare_policies(session_counts: DataFrame) -> DataFrame:
    """Find the round each run mode would select, with and without fallback, in one aggregation."""
    selection_exprs = [
        f"""struct(
            '{mode}' AS run_mode,
            {fallback} AS with_fallback,
            max(struct(round_number, feed_rows, stored_rows))
                FILTER (WHERE {IngestPolicy(fallback=fallback, **policy_options).eligible}) AS chosen)"""
        for mode, policy_options in _RUN_MODES.items()
        for fallback in (True, False)
    ]
    return (
        session_counts.groupBy(*SESSION_TYPE_KEYS)
        .agg(*aliased_exprs(choices=f"array({', '.join(selection_exprs)})"))
        .selectExpr(*SESSION_TYPE_KEYS, "inline(choices)")
        .selectExpr(
            *SESSION_TYPE_KEYS,
            "run_mode",
            "with_fallback",
            "chosen.round_number",
            "coalesce(chosen.feed_rows, 0) AS feed_rows",
            "coalesce(chosen.stored_rows > 0, false) AS overwrites",
        )
    )
