"""Summarise the ingest log and reconcile it with bronze."""

from pyspark.sql import DataFrame

from lapworks.functions.clauses import aliased_exprs
from lapworks.functions.times import parse_iso_timestamp
from lapworks.ingest.inventory import count_rows_by_session
from lapworks.keys import SESSION_TYPE_KEYS, SESSION_KEYS
from lapworks.operators.ordering import keep_first

# The values of `run_status`. A failure is 'failed: ' followed by its reason.
SUCCESS = "success"
SKIPPED = "skipped_exists"
NO_LAPS = "failed: the feed has no laps for this session"

IS_FAILED = "startswith(run_status, 'failed')"
# Matches the timing source's error when a sprint is requested for an event that had none.
_NO_SUCH_SESSION = "contains(lower(run_status), 'session type') AND contains(lower(run_status), 'does not exist')"


def summarise_attempts(ingest_log: DataFrame) -> DataFrame:
    """Count attempts by outcome per championship and session type.

    Requests for nonexistent sessions are excluded from `real_failures`. `open_rounds` counts the
    rounds with a real failure and no successful or skipped attempt.
    """
    outcome_expr = f"""CASE
        WHEN run_status IN ('{SUCCESS}', '{SKIPPED}') THEN run_status
        WHEN {IS_FAILED} THEN if({_NO_SUCH_SESSION}, 'missing', 'failed') END"""
    attempt_counts = (
        ingest_log.selectExpr("attempt_id", *SESSION_KEYS, f"{outcome_expr} AS outcome")
        .distinct()
        .groupBy(*SESSION_KEYS)
        .agg(
            *aliased_exprs(
                tried="count(*)",
                stored=f"count_if(outcome = '{SUCCESS}')",
                skipped=f"count_if(outcome = '{SKIPPED}')",
                missing="count_if(outcome = 'missing')",
                failed="count_if(outcome = 'failed')",
            )
        )
    )
    return attempt_counts.groupBy(*SESSION_TYPE_KEYS).agg(
        *aliased_exprs(
            attempts="sum(tried)",
            successes="sum(stored)",
            skips="sum(skipped)",
            failures="sum(missing + failed)",
            missing_sessions="sum(missing)",
            real_failures="sum(failed)",
            open_rounds="count_if(failed > 0 AND stored + skipped = 0)",
        )
    )


def reconcile_with_bronze(ingest_log: DataFrame, bronze: DataFrame) -> DataFrame:
    """Compare the row count of each session's latest successful attempt with that in bronze."""
    successes = ingest_log.filter(f"run_status = '{SUCCESS}'").selectExpr(
        *SESSION_KEYS,
        "attempt_id",
        "rows_written AS logged_rows",
        f"{parse_iso_timestamp('ingested_at_utc')} AS attempted_at",
    )
    verdict_expr = """CASE
        WHEN attempt_id IS NULL THEN 'not_logged'
        WHEN stored_rows IS NULL THEN 'not_stored'
        WHEN logged_rows = stored_rows THEN 'match'
        ELSE 'count_differs' END"""
    return (
        keep_first(successes, SESSION_KEYS, ["attempted_at DESC", "attempt_id DESC"])
        .join(count_rows_by_session(bronze), SESSION_KEYS, "full")
        .selectExpr(
            *SESSION_KEYS,
            "attempt_id",
            "logged_rows",
            "stored_rows",
            f"{verdict_expr} AS verdict",
        )
    )
