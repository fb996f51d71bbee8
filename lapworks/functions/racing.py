"""Racing rules: points, session types and track statuses."""

from collections.abc import Sequence

from lapworks.functions.text import normalise_code

# Points by finishing position, starting with first place.
RACE_POINTS = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)
SPRINT_POINTS = (8, 7, 6, 5, 4, 3, 2, 1)

IS_SCORING_SESSION = "session_type IN ('R', 'S')"
IS_RACE = "session_type = 'R'"

# `track_status` has one digit per status seen during the lap: 1 green, 2 yellow, 4 safety car,
# 5 red flag, 6 and 7 virtual safety car.
UNDER_CAUTION = "(string(track_status) RLIKE '[4567]')"
UNDER_RED_FLAG = "contains(string(track_status), '5')"

# Aggregate over cars that returns the fastest lap's driver number. Ties go to the lowest number.
FASTEST_DRIVER_NUMBER = """
    min_by(driver_number, struct(personal_best, driver_number))
    FILTER (WHERE personal_best IS NOT NULL)"""


def _lookup_points(position: str, points_table: Sequence[int]) -> str:
    cases = " ".join(
        f"WHEN {rank} THEN {points}L" for rank, points in enumerate(points_table, 1)
    )
    return f"CASE {position} {cases} ELSE 0L END"


def points_for(position: str) -> str:
    """Look up a position's points: race points for session type R, sprint points otherwise."""
    return f"if({IS_RACE}, {_lookup_points(position, RACE_POINTS)}, {_lookup_points(position, SPRINT_POINTS)})"


def normalise_session_type(session_type: str) -> str:
    """Map sprints to 'S', ignoring case and padding, and anything else (including null) to 'R'."""
    return f"if({normalise_code(session_type)} = 'S', 'S', 'R')"
