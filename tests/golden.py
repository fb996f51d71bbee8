"""Golden dataset: a synthetic season of 13 laps whose expected results were calculated by hand."""

from tests.builders import SECOND, lap

_COLUMNS = (
    "round_number",
    "session_type",
    "driver",
    "driver_number",
    "team",
    "lap_number",
    "session_time",
    "lap_time",
    "track_position",
)
_LAPS = [
    (1, "R", "AAA", "1", "Red", 1, 91, 91, 2),
    (
        1,
        "R",
        "AAA",
        "1",
        "Red",
        2,
        181,
        90,
        1,
    ),  # the last lap sets the finishing position
    (1, "R", "BBB", "2", "Red", 1, 90, 90, 1),  # ties for the fastest lap
    (1, "R", "BBB", "2", "Red", 2, 182, 92, 2),
    (1, "R", "CCC", "3", "Blue", 1, 93, 93, 3),
    (1, "R", "CCC", "3", "Blue", 2, 200, None, None),  # retires
    (1, "R", "DDD", "4", "Blue", 1, 50, None, None),  # never sets a lap time
    (1, "R", "AAA", "1", "Red", 2, 181, 80, 1),  # a duplicate that must be dropped
    (2, "R", "AAA", "1", "Red", 1, 96, 96, 2),
    (2, "R", " bbb ", "2", " Blue ", 1, 95, 95, 1),  # has changed teams
    (2, "R", "CCC", "3", "Blue", 1, 94, 94, 11),  # fastest, but outside the points
    (2, "S", "AAA", "1", "Red", 1, 88, 88, 1),  # same lap number as a race lap
    (2, "S", "DDD", "4", "Blue", 1, 89, 89, 2),
]


def golden_laps(**overrides: object) -> list[dict]:
    """Return the season's raw laps in read order, with `overrides` applied to every row."""
    rows = [dict(zip(_COLUMNS, row)) for row in _LAPS]
    for row in rows:
        row["session_time"] *= SECOND
        row["lap_time"] = row["lap_time"] and row["lap_time"] * SECOND
    return [lap(**row | overrides) for row in rows]
