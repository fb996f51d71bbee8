"""Key columns that identify entities in the racing domain."""

CHAMPIONSHIP_KEYS = ["series_id", "season"]
ROUND_KEYS = [*CHAMPIONSHIP_KEYS, "round_number"]
SESSION_KEYS = [*ROUND_KEYS, "session_type"]
CAR_KEYS = [*SESSION_KEYS, "driver_number"]
LAP_KEYS = [*CAR_KEYS, "lap_number"]

# Groups all sessions of one type in a championship, such as its sprints.
SESSION_TYPE_KEYS = [*CHAMPIONSHIP_KEYS, "session_type"]
# Identifies a car number within a championship, the grain at which points are totalled.
ENTRANT_KEYS = [*CHAMPIONSHIP_KEYS, "driver_number"]
# A driver code identifies one person within a series, regardless of car number.
DRIVER_KEYS = ["series_id", "driver"]
# Identifies one row of an entry list.
ENTRY_KEYS = ["driver_number", "driver", "team"]
