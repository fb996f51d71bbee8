"""ISO 8601 times. Nothing here depends on the time zone of the session or the machine."""

from datetime import UTC, datetime, timedelta

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SECONDS = ":[0-9]{2}(?:[.][0-9]+)?"
_TIME = f"[0-9][0-9](?::[0-9][0-9](?:{_SECONDS})?)?"
_OFFSET = "Z|[+-][0-9]{2}(?::?[0-9]{2})?"
_STRICT_ISO_PATTERN = rf"^{_DATE}T[0-9][0-9]:[0-9][0-9]{_SECONDS}(?:{_OFFSET})\z"
_LENIENT_ISO_PATTERN = rf"(?U)^\s*({_DATE})(?:[T ]({_TIME})({_OFFSET})?)?\s*\z"


def parse_iso_timestamp(text: str) -> str:
    """ISO 8601 text as a timestamp, or null if it is unreadable or impossible.

    A date alone is midnight, and a time without an offset is UTC. A plain cast would use the
    session's zone instead, and would accept fragments such as '2026'.
    """
    date, clock, offset = (
        f"regexp_extract({text}, r'{_LENIENT_ISO_PATTERN}', {part})"
        for part in (1, 2, 3)
    )
    completed = f"""concat(
        {date}, 'T', overlay('00:00:00' PLACING {clock} FROM 1),
        if({offset} = '', 'Z', {offset}))"""
    return f"""CASE
        WHEN {text} RLIKE r'{_STRICT_ISO_PATTERN}' THEN try_cast({text} AS timestamp_ltz)
        WHEN {text} RLIKE r'{_LENIENT_ISO_PATTERN}' THEN try_cast({completed} AS timestamp_ltz) END"""


def format_iso_timestamp(moment: datetime, zone: str = "+00:00") -> str:
    """A moment as ISO 8601 text in UTC that ends in `zone`. A naive moment is taken as UTC."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return moment.isoformat() + zone


def timestamp_literal(moment: datetime) -> str:
    """A moment as a SQL constant."""
    return f"TIMESTAMP_LTZ '{format_iso_timestamp(moment)}'"


def is_at_or_after(text: str, moment: datetime) -> str:
    """Whether ISO 8601 text is at or after a moment; false if it is unreadable.

    No offset reaches a whole day, so text dated before the moment's eve is not parsed at all.
    """
    eve = format_iso_timestamp(moment - timedelta(days=1))[:10]
    return f"""CASE
        WHEN {text} >= '0' AND {text} < '{eve}' THEN false
        ELSE coalesce({parse_iso_timestamp(text)} >= {timestamp_literal(moment)}, false) END"""
