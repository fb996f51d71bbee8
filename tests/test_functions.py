"""Tests for scalar functions on synthetic values, including deliberately malformed input."""

import math
import sys
from datetime import UTC, datetime, timedelta, timezone

from lapworks.functions import numbers, racing, text, times
from lapworks.functions.paths import OBJECT_PATH, SESSION_FROM_PATH
from tests.builders import EM_SPACE, NO_BREAK_SPACE, frame


def check(spark, sql_expr, data_type, cases):
    df = frame(
        spark, {"row_id": "bigint", "x": data_type}, [{"x": value} for value in cases]
    )
    results = [row[1] for row in sorted(df.selectExpr("row_id", sql_expr).collect())]
    assert dict(zip(cases, results)) == cases


def test_whitespace_constant_matches_unicode_whitespace():
    separators = set(map(chr, range(0x1C, 0x20)))
    whitespace = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == whitespace - separators


def test_normalise_code_trims_and_applies_unicode_uppercase(spark):
    cases = {
        f"\t a b{NO_BREAK_SPACE}{EM_SPACE}\n": "A B",
        "straße": "STRASSE",
        " ": "",
        None: None,
    }
    check(spark, text.normalise_code("x"), "string", cases)


def test_parse_integer_part_has_no_precision_loss(spark):
    valid_cases = {
        " 7": 7,
        "07": 7,
        "7.0": 7,
        "3.9": 3,
        "-3.9": -3,
        "+2.": 2,
        ".5": 0,
        "1e2": 100,
    }
    edge_cases = {
        str(2**63 - 1): 2**63 - 1,
        f"{2**63 - 1}.9": 2**63 - 1,
        f"7{NO_BREAK_SPACE}": 7,
    }
    nines = "9" * 25
    edge_cases |= {
        f"7.{nines}": 7,
        f"-7{nines}e-25": -7,
        f"0.{nines}E+1": 9,
        "-5e-9": 0,
        "0e999": 0,
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "n/a",
        "7d",
        "0x10",
        "1 2",
        "NaN",
        "Infinity",
        "1e30",
        str(2**63),
    ]
    check(
        spark,
        numbers.parse_integer_part("x"),
        "string",
        valid_cases | edge_cases | dict.fromkeys(invalid_inputs),
    )


def test_truncation_returns_null_outside_bigint_range(spark):
    invalid_cases = dict.fromkeys([None, math.nan, math.inf, -math.inf, 2.0**63, -1e19])
    cases = {2.9: 2, -2.9: -2, -(2.0**63): -(2**63), **invalid_cases}
    check(spark, numbers.truncated("x"), "double", cases)


def test_parse_iso_timestamp_defaults_to_utc(spark):
    def to_micros(*parts):
        return round(datetime(*parts, tzinfo=UTC).timestamp() * 10**6)

    cases = {
        " 2026-03-01 ": to_micros(2026, 3, 1),
        "2026-03-01 13:05": to_micros(2026, 3, 1, 13, 5),
        "2026-03-01T13:05Z": to_micros(2026, 3, 1, 13, 5),
        "2026-03-01T01:00:00+02:00": to_micros(2026, 2, 28, 23),
        "2026-03-01T08:00:00.123456789-0500": to_micros(2026, 3, 1, 13, 0, 0, 123456),
        **dict.fromkeys([None, "", "TBC", "now", "2026", "2026-3-1"]),
        **dict.fromkeys(["2026-02-30", "2026-03-01T25"]),
    }
    check(spark, f"unix_micros({times.parse_iso_timestamp('x')})", "string", cases)


def test_format_iso_timestamp_converts_to_utc():
    timestamp = datetime(2026, 9, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert times.format_iso_timestamp(timestamp) == "2026-09-01T00:00:00+00:00"
    assert (
        times.format_iso_timestamp(datetime(2026, 9, 1), zone="Z")
        == "2026-09-01T00:00:00Z"
    )


def test_points_are_awarded_to_top_ten_in_races_and_top_eight_in_sprints(spark):
    places_df = spark.range(-1, 12).selectExpr(
        "id", "explode(array('R', 'S')) AS session_type"
    )
    rows = sorted(
        places_df.selectExpr("session_type", "id", racing.points_for("id")).collect()
    )
    assert [row[2] for row in rows] == [
        0,
        0,
        25,
        18,
        15,
        12,
        10,
        8,
        6,
        4,
        2,
        1,
        0,
        0,
        0,
        8,
        7,
        6,
        5,
        4,
        3,
        2,
        1,
        0,
        0,
        0,
    ]


def test_session_keys_round_trip_through_object_path(spark):
    sessions_df = spark.sql(
        "VALUES (1L, 2026, 3, 'R'), (2L, 2025, 123, 'S')"
        " AS t(series_id, season, round_number, session_type)"
    )
    paths_df = sessions_df.selectExpr(f"{OBJECT_PATH} AS file_path")
    assert [row.file_path for row in paths_df.collect()] == [
        "series=1/season=2026/round=03/laps.parquet",
        "series=2/season=2025/round=123/sprint_laps.parquet",
    ]
    assert (
        paths_df.selectExpr(*SESSION_FROM_PATH.values()).collect()
        == sessions_df.collect()
    )
