"""Schemas for all input and output tables, as mappings of column name to SQL type.

Durations and session times are in nanoseconds; timestamps are instants with microsecond precision.
"""

from collections.abc import Iterable

Schema = dict[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def _fields(dtype: str, *names: str) -> Schema:
    return dict.fromkeys(names, dtype)


def select_fields(schema: Schema, names: Iterable[str]) -> Schema:
    """Return a schema containing only the named columns, in the given order."""
    return {name: schema[name] for name in names}


SECTOR_TIMES = ["sector1_time", "sector2_time", "sector3_time"]
SPEED_TRAPS = ["speed_i1", "speed_i2", "speed_fl", "speed_st"]

CHAMPIONSHIP_KEY = {"series_id": "bigint", "season": "int"}
ROUND_KEY = {**CHAMPIONSHIP_KEY, "round_number": "int"}
SESSION_KEY = {**ROUND_KEY, "session_type": "string"}
CAR_KEY = {**SESSION_KEY, "driver_number": "bigint"}

# Source tables

RAW_LAP = {
    **_fields("string", "driver", "driver_number", "team"),
    "lap_number": "double",
    **_fields("bigint", "session_time", "lap_time", "lap_start_time"),
    "lap_start_date": "timestamp",
    "stint": "double",
    **_fields("bigint", "pit_out_time", "pit_in_time", *SECTOR_TIMES),
    **_fields(
        "bigint", "sector1_session_time", "sector2_session_time", "sector3_session_time"
    ),
    **_fields("double", *SPEED_TRAPS),
    "is_personal_best": "boolean",
    "tyre_compound": "string",
    "tyre_life": "double",
    "fresh_tyre": "boolean",
    "track_status": "string",
    "track_position": "double",
    "is_deleted": "boolean",
    "deleted_reason": "string",
    **_fields("boolean", "is_reconstructed", "is_accurate"),
}
BRONZE_LAPS = {
    "lap_seq": "bigint",
    **SESSION_KEY,
    **RAW_LAP,
    **_fields("string", "event_name", "ingested_at_utc", "data_source"),
}
FEED_LAPS = {"feed_seq": "bigint", **SESSION_KEY, **RAW_LAP, "landed_at": "timestamp"}
EVENT_SCHEDULE = {
    "entry_id": "bigint",
    **ROUND_KEY,
    **_fields("string", "event_name", "event_location", "event_format", "event_date"),
    "is_testing": "boolean",
}
LANDED_LINES = {"line_id": "bigint", "file_path": "string", "line_text": "string"}
CAR_SAMPLES = {
    **CAR_KEY,
    "session_time": "bigint",
    "sampled_at": "timestamp",
    **_fields("double", "speed", "throttle"),
    "brake": "boolean",
    "gear": "int",
}
SESSION_RESULTS = {
    "result_id": "bigint",
    **CAR_KEY,
    **_fields("string", "abbreviation", "team_name"),
    "finish_position": "double",
    "finish_status": "string",
    "published_at": "timestamp",
}
MANIFEST = {
    **SESSION_KEY,
    "event_name": "string",
    "rows_written": "bigint",
    **_fields("string", "run_status", "file_path", "ingested_at_utc"),
}
INGEST_LOG = {"attempt_id": "bigint", **MANIFEST}
POINTS_SCHEMES = {
    **_fields("string", "scheme_name", "session_type"),
    **_fields("bigint", "place", "points"),
}

INPUTS = {
    "event_schedule": EVENT_SCHEDULE,
    "bronze_laps": BRONZE_LAPS,
    "feed_laps": FEED_LAPS,
    "landed_lines": LANDED_LINES,
    "car_samples": CAR_SAMPLES,
    "session_results": SESSION_RESULTS,
    "ingest_log": INGEST_LOG,
    "points_schemes": POINTS_SCHEMES,
}

# Bronze

STORED_BRONZE = {**BRONZE_LAPS, "stored_as": "string"}
INGEST_PLAN = {**SESSION_KEY, "event_name": "string"}
LANDED_FIELDS = {
    "driver": "string",
    "driver_number": "bigint",
    "team": "string",
    **_fields("bigint", "lap_number", "session_time", "lap_time"),
    "tyre_compound": "string",
}
LANDED_LAPS = {
    "line_id": "bigint",
    "file_path": "string",
    **SESSION_KEY,
    **LANDED_FIELDS,
}
MALFORMED_LINES = {**LANDED_LINES, **SESSION_KEY}

# Silver

TYPED_LAP = {
    "lap_seq": "bigint",
    **CAR_KEY,
    **_fields("string", "event_name", "driver", "team"),
    **_fields("bigint", "lap_number", "session_time", "lap_time", "stint"),
    **_fields("bigint", "pit_out_time", "pit_in_time", *SECTOR_TIMES),
    **_fields("double", *SPEED_TRAPS),
    "is_personal_best": "boolean",
    "tyre_compound": "string",
    "tyre_life": "bigint",
    "fresh_tyre": "boolean",
    "track_status": "bigint",
    "track_position": "double",
}
SILVER_LAPS = {
    **TYPED_LAP,
    **_fields(
        "boolean",
        "is_lap_time_not_na",
        "is_pit_out_time_not_na",
        "is_pit_in_time_not_na",
    ),
    **_fields(
        "boolean", "is_s1_notna", "is_s2_notna", "is_s3_notna", "is_sector_complete"
    ),
    **_fields("boolean", "is_speed_complete", "is_green_flag", "is_position_not_na"),
}
SESSION_LAPS = {**TYPED_LAP, "is_clean": "boolean"}
MERGED_LAPS = {**SESSION_LAPS, "merge_action": "string"}
QUARANTINE = {
    "lap_seq": "bigint",
    **SESSION_KEY,
    **RAW_LAP,
    "offending_columns": "string",
}

# Gold

_REPORT_LINE = {
    "row_order": "bigint",
    "event_name": "string",
    "driver_number": "bigint",
    **_fields("string", "driver", "team"),
    "lap_number": "bigint",
}
_REPORT_RESULT = {
    "position_text": "string",
    "points": "bigint",
    "personal_best": "bigint",
}
SESSION_REPORT = {
    **SESSION_KEY,
    **_REPORT_LINE,
    **_REPORT_RESULT,
    "is_fastest_lap": "boolean",
}
POOLED_REPORT = {
    **ROUND_KEY,
    **_REPORT_LINE,
    "session_time": "bigint",
    **_REPORT_RESULT,
}
CLASSIFICATION = {
    **CAR_KEY,
    "has_laps": "boolean",
    **_fields("string", "driver", "team"),
    **_fields("bigint", "lap_number", "place"),
    "outcome": "string",
    **_fields("bigint", "points", "personal_best"),
    "is_fastest_lap": "boolean",
}
DRIVER_STANDINGS = {
    **CHAMPIONSHIP_KEY,
    "driver_number": "bigint",
    **_fields("string", "driver", "team"),
    **_fields("bigint", "points", "row_order"),
}
TEAM_STANDINGS = {
    **CHAMPIONSHIP_KEY,
    "team": "string",
    **_fields("bigint", "points", "row_order"),
}
PROGRESS = {**CHAMPIONSHIP_KEY, **_fields("bigint", "row_count", "lineage_hash")}
SITE_INDEX = {"address": "string", **CHAMPIONSHIP_KEY, "file_path": "string"}

# Tables maintained by streaming jobs

STREAM_ROUTES = {**SESSION_KEY, "route": "string", "event_name": "string"}
ROUTED_COUNTS = {**STREAM_ROUTES, "row_count": "bigint"}
LIVE_LAPS = {
    "lap_seq": "bigint",
    **CAR_KEY,
    **_fields("string", "driver", "team"),
    **_fields("bigint", "lap_number", "session_time", "lap_time", "stint"),
    "tyre_compound": "string",
    **_fields("bigint", "tyre_life", "track_status"),
    "track_position": "double",
    "is_clean": "boolean",
}
LAP_VERSIONS = select_fields(
    LIVE_LAPS,
    [
        "lap_seq",
        *CAR_KEY,
        "driver",
        "team",
        "lap_number",
        "session_time",
        "lap_time",
        "track_position",
    ],
)
LIVE_BOARD = {
    **CAR_KEY,
    "driver": "string",
    **_fields(
        "bigint", "lap_count", "lap_number", "session_time", "place", "personal_best"
    ),
    "is_fastest_lap": "boolean",
}
LIVE_RESULTS = {**CAR_KEY, **_fields("bigint", "place", "points")}
LIVE_STANDINGS = {
    **CHAMPIONSHIP_KEY,
    **_fields("bigint", "driver_number", "points", "sessions", "wins", "row_order"),
}
LIVE_MANIFEST = {
    **CHAMPIONSHIP_KEY,
    "session_type": "string",
    "attempt_id": "bigint",
    "round_number": "int",
    "rows_written": "bigint",
    **_fields("string", "run_status", "file_path"),
    "attempted_at": "timestamp",
    "is_failed": "boolean",
}
PACE_WINDOWS = {
    **CHAMPIONSHIP_KEY,
    **_fields("timestamp", "window_start", "window_end"),
    **_fields("bigint", "row_count", "timed_rows", "best_lap_time"),
    "mean_lap_s": "double",
    "late_rows": "bigint",
}
SEEN_SAMPLES = select_fields(
    CAR_SAMPLES, [*CAR_KEY, "session_time", "sampled_at", "speed"]
)
_TIMED_SAMPLE = {
    **CAR_KEY,
    "sample_time": "bigint",
    "sampled_at": "timestamp",
    "speed": "double",
}
BUFFERED_SAMPLES = {**_TIMED_SAMPLE, "arrived_in": "string"}
BUFFERED_LAPS = {
    "lap_seq": "bigint",
    **CAR_KEY,
    **_fields("bigint", "first_us", "last_us"),
    "arrived_in": "string",
}
# Laps and samples in one table. Only laps have a `lap_seq`.
ARRIVALS = {**_TIMED_SAMPLE, **_fields("bigint", "lap_seq", "first_us", "last_us")}
TAGGED_SAMPLES = {"lap_seq": "bigint", **_TIMED_SAMPLE}
TELEMETRY_RUNS = {
    **CAR_KEY,
    **_fields("timestamp", "run_start", "run_end"),
    "sample_count": "bigint",
    "max_speed": "double",
}
