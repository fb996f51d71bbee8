"""Small edge-case tables with many ties, duplicates, nulls and unparseable values.

All data is synthetic, and the malformed text is intentional.
"""

import json
import math
import random
from datetime import timedelta
from itertools import product
from pathlib import Path

from lapworks.schemas import RAW_LAP
from tests.builders import EM_SPACE, NO_BREAK_SPACE, NOON, SECOND, write_inputs

NAN = math.nan
INT64_BOUNDS = [-(2**63), 2**63 - 1]
DURATION_COLUMNS = [name for name in RAW_LAP if name.endswith("_time")]
TEAMS = ["Red", "Blue, Sons & Co", 'Garage "Grün"', "レーシング"]
TIMESTAMP_STRINGS = [
    "2026-03-01",
    " 2026-04-30T23:59:59.999999Z",
    "2026-05-01T02:00:00+02:00",
    "2026-05-01 00:00",
    "2026-08-31T19:00-05:00",
    "2026-09-01T00:00:01",
    "2026-06-01T10+0530",
    "2026-02-30",
    "2026-03-01T25:00:00",
    "2026",
    "TBC",
    "",
]
EDGE_CASE_LAP_VALUES = {
    "session_type": [None, "", " r", f"s{NO_BREAK_SPACE}", "Q", "FP1"],
    "driver": [None, "", " d1", f"{EM_SPACE}D2\t", "straße"],
    "driver_number": [
        None,
        "",
        "n/a",
        "4b",
        "7d",
        " 3",
        "02",
        "1.9",
        "-4",
        "1e1",
        "9" * 19,
    ],
    "team": [None, "", " Red ", "red", "Two\nLines", "Back\\slash", *TEAMS],
    "event_name": [None, "", " große fahrt "],
    "lap_number": [None, NAN, 0.0, -1.0, 2.5, 40.0, 1e30],
    "stint": [None, NAN, 1.0, 7.0],
    "tyre_life": [None, 3.9, math.inf, 0.0],
    "tyre_compound": [None, "", "nan", " soft", "UNKNOWN", "WET"],
    "track_status": [None, "?", "01", "12", "4", "41", "5", "671", "124"],
    "track_position": [None, NAN, 0.0, -2.0, 1.0, 2.7, 100.0, 250.0, 1e30],
    "session_time": [None, 0, 120 * SECOND],
    "lap_time": [None, 0, -SECOND, 30 * SECOND + 1, 300 * SECOND, 10**7 * SECOND],
    "lap_start_date": [None],
    "sector1_time": [None, 0, 9 * SECOND],
    "sector3_time": [None, -5],
    "speed_i1": [None, NAN],
    "speed_st": [None, NAN, 999.0],
    "pit_in_time": [60 * SECOND],
    "pit_out_time": [60 * SECOND, None],
    "is_personal_best": [None],
    "fresh_tyre": [None],
    "is_deleted": [None, True],
    "deleted_reason": [
        'Off, "again"\nand\r\nagain\r',
        " padded ",
        "\\",
        "a\rb",
        "NULL",
        "#",
        '""',
    ],
    "ingested_at_utc": TIMESTAMP_STRINGS,
    "data_source": [None],
}
STATUSES = [
    "success",
    "success",
    "skipped_exists",
    "failed: timeout",
    "Failed: shouting",
    " failed",
    "failed: Does Not Exist\nsuch a SESSION TYPE",
]


def write_edge_case_inputs(folder: Path, seed: int = 7) -> str:
    """Write all input tables and return their folder."""
    rng = random.Random(seed)
    key_columns = ("series_id", "season", "round_number", "session_type")
    keys = product((1, 2), (2025, 2026), (1, 2, 3, 123), "RS")
    sessions = [dict(zip(key_columns, key)) for key in keys]
    bronze_sessions = rng.sample(sessions, 22)
    bronze = [
        row for session in bronze_sessions for row in _generate_laps(rng, session)
    ]
    # Add a championship whose only lap is invalid, and one with a single car.
    bronze.append({**bronze[0], "series_id": 3, "stint": None})
    bronze += [{**row, "series_id": 4, "driver_number": "1"} for row in bronze[:6]]
    rng.shuffle(bronze)
    feed = [
        {**row, "session_type": row["session_type"] or "R"}
        for session in rng.sample(sessions, 18)
        for row in _generate_laps(rng, session)
    ]
    feed += [row for row in bronze[:300] if row["session_type"] is not None]
    extreme_laps = _generate_extreme_laps(random.Random(seed), bronze_sessions[:6])
    return write_inputs(
        folder,
        bronze_laps=bronze + extreme_laps,
        feed_laps=feed + extreme_laps,
        event_schedule=_schedule(rng, sessions),
        landed_lines=_generate_landed_lines(rng),
        car_samples=[
            row
            for session in bronze_sessions[:6]
            for row in _generate_samples(rng, session)
        ],
        session_results=_with_duplicates(
            rng, "result_id", _generate_results(rng, sessions)
        ),
        ingest_log=_with_duplicates(
            rng, "attempt_id", _generate_ingest_attempts(rng, sessions)
        ),
        points_schemes=[
            {
                "scheme_name": name,
                "session_type": session_type,
                "place": place,
                "points": points,
            }
            for name, session_type, place, points in [
                ("winner", "R", 1, 9),
                ("winner", "S", 1, 3),
                ("deep", "R", 2, 5),
                ("deep", "R", 100, 1),
                ("never", "Q", 1, 1),
            ]
        ],
    )


def _generate_laps(rng: random.Random, session: dict) -> list[dict]:
    rows = []
    for driver_number in rng.sample(range(1, 10), 7):
        elapsed = 0
        stint = 1
        tyre_life = 0
        is_out_lap = False
        for lap_number in range(1, rng.randint(6, 11)):
            lap_time = rng.choice([28, 29, 30, 30, 31]) * SECOND
            tyre_life = tyre_life + 1
            is_in_lap = rng.random() < 0.2
            start = NOON + timedelta(seconds=elapsed / SECOND)
            row = {
                **session,
                "driver": f"D{driver_number}",
                "driver_number": str(driver_number),
                "event_name": "Event",
                "team": TEAMS[
                    (driver_number + session["season"] * (driver_number % 2)) % 4
                ],
                "lap_number": lap_number,
                "session_time": elapsed + lap_time,
                "lap_time": lap_time,
                "sector1_time": 10 * SECOND,
                "sector2_time": 10 * SECOND,
                "sector3_time": lap_time
                - 20 * SECOND
                + rng.choice([0, 0, 10**6, 10**6 + 1]),
                **{
                    f"speed_{trap}": rng.randint(200, 204)
                    for trap in ("i1", "i2", "fl", "st")
                },
                "stint": stint,
                "tyre_life": tyre_life,
                "fresh_tyre": stint == 1,
                "tyre_compound": ["SOFT", "HARD"][stint % 2],
                "pit_in_time": elapsed + lap_time - SECOND if is_in_lap else None,
                "pit_out_time": (
                    elapsed + rng.choice([3, 4]) * SECOND if is_out_lap else None
                ),
                "track_status": "1",
                "track_position": rng.randint(1, 12),
                "is_deleted": False,
                "is_personal_best": rng.random() < 0.6,
                "deleted_reason": "",
                "ingested_at_utc": TIMESTAMP_STRINGS[0],
                "data_source": "feed",
                "lap_start_date": start,
                "landed_at": start + timedelta(minutes=rng.choice([1, 60, 61])),
            }
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 3])):
                edge_case_columns = rng.sample(
                    sorted(EDGE_CASE_LAP_VALUES), rng.choice([0, 0, 1, 2, 4])
                )
                rows.append(
                    row
                    | {
                        name: rng.choice(EDGE_CASE_LAP_VALUES[name])
                        for name in edge_case_columns
                    }
                )
            elapsed = elapsed + lap_time
            is_out_lap = is_in_lap
            if is_in_lap:
                stint, tyre_life = stint + 1, 0
    return rows


def _generate_extreme_laps(rng: random.Random, sessions: list[dict]) -> list[dict]:
    """Generate extra laps for cars with samples, with int64 bounds in one or all durations."""
    overrides = [{name: value} for name in DURATION_COLUMNS for value in INT64_BOUNDS]
    overrides += [dict.fromkeys(DURATION_COLUMNS, INT64_BOUNDS[0])]
    overrides += [
        dict.fromkeys(DURATION_COLUMNS, INT64_BOUNDS[1])
        | {"session_time": INT64_BOUNDS[0]}
    ]
    rows = []
    for session in sessions:
        base_laps = [
            row
            for row in _generate_laps(rng, session)
            if row["driver_number"] in ("1", "2", "3")
        ]
        for override in rng.sample(overrides, len(overrides)):
            lap_fields = {
                "lap_number": rng.randint(11, 22),
                "track_status": rng.choice("114"),
            }
            rows.append(rng.choice(base_laps) | session | lap_fields | override)
    return rows


def _generate_samples(rng: random.Random, session: dict) -> list[dict]:
    rows = []
    for driver_number in (1, 2, 3, 4):
        elapsed_s = -3
        while elapsed_s < 300:
            elapsed_s += rng.choice([1] * 25 + [2, 3, 5, 6])
            row = {
                **session,
                "driver_number": driver_number,
                "session_time": elapsed_s * SECOND,
                "gear": 3,
                "sampled_at": NOON + timedelta(seconds=elapsed_s),
                "speed": rng.choice(
                    [0, 36, 72, 90, 180, 180, 180, 360, -36, None, NAN]
                ),
                "throttle": rng.choice([0, 50, 97.9, 98, 100, 104, -1, None, NAN]),
                "brake": rng.choice([True, True, False, False, None]),
            }
            rows += [row] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows + [
        rows[0] | {"session_time": time, "speed": 90} for time in INT64_BOUNDS
    ]


def _schedule(rng: random.Random, sessions: list[dict]) -> list[dict]:
    locations = [
        "Velmorath",
        f" velmorath{NO_BREAK_SPACE}",
        "Côte Park",
        "Cote",
        "Straße",
        "",
        None,
    ]
    return [
        {
            **session,
            "round_number": rng.choice([session["round_number"]] * 9 + [None, 0]),
            "event_name": rng.choice([" Open ", "Parkland Cup", None]),
            "event_location": rng.choice(locations),
            "event_format": rng.choice(["sprint", "conventional", "Sprint", None]),
            "event_date": rng.choice(
                [*TIMESTAMP_STRINGS[:5] * 4, *TIMESTAMP_STRINGS, None]
            ),
            "is_testing": rng.choice([False, False, False, None, True]),
        }
        for session in sessions
    ]


def _generate_results(rng: random.Random, sessions: list[dict]) -> list[dict]:
    qualifying = [{**session, "session_type": "Q"} for session in sessions[::2]]
    return [
        {
            **session,
            "driver_number": rng.randint(1, 10),
            "abbreviation": rng.choice(["A", " A", "b", "É", None]),
            "team_name": rng.choice([*TEAMS, None]),
            "finish_position": rng.choice([1, 2, 2.5, 3, 4, 9, None, NAN]),
            "finish_status": rng.choice(["Finished", None]),
            "published_at": NOON,
        }
        for session in rng.sample(sessions, 20) + qualifying
        for _ in range(rng.randint(2, 14))
    ]


def _generate_ingest_attempts(rng: random.Random, sessions: list[dict]) -> list[dict]:
    return [
        {
            **session,
            "session_type": rng.choice([session["session_type"]] * 5 + ["r"]),
            "rows_written": rng.randint(55, 70),
            "run_status": rng.choice(STATUSES),
            "file_path": rng.choice(["somewhere", None]),
            "ingested_at_utc": rng.choice(TIMESTAMP_STRINGS),
        }
        for session in rng.choices(sessions, k=90)
    ]


def _with_duplicates(
    rng: random.Random, id_column: str, rows: list[dict]
) -> list[dict]:
    rows = [{id_column: row_id, **row} for row_id, row in enumerate(rows)]
    return rows + rng.sample(rows, len(rows) // 5)


def _generate_landed_lines(rng: random.Random) -> list[dict]:
    fields = {
        "driver": [" AAA ", "", None],
        "team": TEAMS,
        "driver_number": [7, -1, None, 2**63 - 1],
        "lap_time": [90 * SECOND] * 6 + ["1:12.345", 1.5, 2**63],
        "lap_number": [1, 2],
        "remark": ["unknown, and ignored"],
    }
    folders = [
        "series=1/season=2026/round=03",
        "series=x/season=2025/round=123/batch_01",
        "loose",
    ]
    file_names = [
        "laps.jsonl",
        "sprint_laps.jsonl",
        "laps.csv",
        "sprint_laps.csv",
        "laps.csv.bak",
    ]
    rows = []
    for folder, name in product(folders, file_names):
        columns = rng.sample(sorted(fields), 5)
        records = [
            {column: rng.choice(fields[column]) for column in columns}
            for _ in range(12)
        ]
        if ".csv" in name:
            lines = [",".join(map(_csv_field, record.values())) for record in records]
            lines = [",".join(columns), *lines, ",".join(columns), lines[0] + ",extra"]
        else:
            lines = [*map(json.dumps, records), "[]", "null", '{"driver": 7} trailing']
        truncated_lines = [line[: rng.randrange(len(line))] for line in lines[1:8]]
        texts = ["", *lines, *truncated_lines, lines[1], f" {NO_BREAK_SPACE}"]
        rows += [
            {"file_path": f"landing/{folder}/{name}", "line_text": text}
            for text in texts
        ]
    return rows


def _csv_field(value: object) -> str:
    text = "" if value is None else str(value)
    return '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text
