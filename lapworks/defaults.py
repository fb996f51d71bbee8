"""Fixed parameters for the predefined queries. The underlying jobs take these as arguments."""

from datetime import UTC, datetime

# Fixed as-of time that keeps query results deterministic for the same input tables.
RUN_TIME = datetime(2026, 9, 1, tzinfo=UTC)
# As-of time for the first of the two runs in the incremental refresh query.
PREVIOUS_RUN_TIME = datetime(2026, 5, 1, tzinfo=UTC)
# Time of the initial website publication, one week before RUN_TIME.
FIRST_PUBLICATION_TIME = datetime(2026, 8, 25, tzinfo=UTC)
# Release time for laps that were held at RUN_TIME.
RELEASE_TIME = datetime(2026, 9, 20, tzinfo=UTC)
# Location search terms for the event lookup and the event briefing.
SEARCH_TERMS = ("Velmorath", "PARK", "CÔTE")
