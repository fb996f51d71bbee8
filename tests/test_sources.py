"""Tests for reading externally produced files and round-tripping our own exports.

The file contents are synthetic, and the malformed lines are intentional.
"""

import math
from datetime import timedelta

import pytest

from lapworks import schemas
from lapworks.errors import MissingInputError
from lapworks.keys import SESSION_KEYS
from lapworks.sources import landed
from lapworks.sources.documents import read_csv, with_line_number, write_csv
from lapworks.sources.folders import count_laps_by_file_name, scan_files
from tests.builders import NOON, frame, lap, values, write_file
from tests.compare import assert_same_rows


def make_landed_lines_df(spark, file_name, *lines):
    path = f"landing/series=4/season=2026/round=07/{file_name}"
    return frame(
        spark,
        schemas.LANDED_LINES,
        [{"file_path": path, "line_text": line} for line in lines],
    )


def test_json_line_must_be_single_object_with_valid_integer_fields(spark):
    valid_lines = [
        "{}",
        ' {"lap_time": null, "extra": [1, {}]} ',
        '{"lap_time": -9223372036854775808}',
    ]
    malformed_lines = [
        '{"lap_time": 1.0}',
        '{"lap_time": "1"}',
        '{"lap_time": 9223372036854775808}',
        '{"lap_time": true}',
        '{"lap_time": 1',
        "{'lap_time': 1}",
        '{"extra": NaN}',
        "[{}]",
        "null",
        "7",
        "{} x",
        "{}{}",
        "{},{}",
        "{}] {}",
        "{},",
    ]
    parsed_df = landed.parse_json_lines(
        make_landed_lines_df(spark, "laps.jsonl", *valid_lines, *malformed_lines, " ")
    )
    assert dict(values(parsed_df, "line_text", "is_valid")) == {
        line: line in valid_lines for line in valid_lines + malformed_lines
    }


def test_json_string_fields_coerce_numbers_and_booleans(spark):
    line = r'{"tyre_compound": true, "team": " a\"b ", "driver": 44}'
    parsed_df = landed.parse_json_lines(
        make_landed_lines_df(spark, "sprint_laps.jsonl", line)
    )
    assert values(parsed_df, *SESSION_KEYS, "driver", "team", "tyre_compound") == [
        (4, 2026, 7, "S", "44", ' a"b ', "true")
    ]


@pytest.mark.parametrize(
    "number", ["1.50", "1e3", "-0", "2E+02", "12345678901234567890.123"]
)
def test_json_string_field_preserves_number_formatting(spark, number):
    lookalike_fields = (
        r'"note": "\"driver\": 9.90 \\", "more": {"driver": 8.80}, "team": "No. 1.0"'
    )
    line = f'{{{lookalike_fields}, "driver" : {number}, "lap_number": 7}}'
    parsed_df = landed.parse_json_lines(make_landed_lines_df(spark, "laps.jsonl", line))
    assert values(parsed_df, "driver", "team", "lap_number") == [(number, "No. 1.0", 7)]


def test_csv_lines_are_parsed_using_file_header(spark):
    header = f'{chr(0xFEFF)}"team",note,lap_number'
    long_team = '""' * 5000
    lines_df = make_landed_lines_df(
        spark,
        "laps.csv",
        "",
        header,
        '"A, ""B""",x,1',
        " C ,,",
        header,
        f'"{long_team}",x,"2"',
        '"open,x,1',
        "D,x",
        "D,x,1,2",
        "D,x,1.5",
        "D,x,1:12.345",
    )
    assert values(
        landed.parse_csv_lines(lines_df), "line_id", "is_valid", "team", "lap_number"
    ) == [
        (3, True, 'A, "B"', 1),
        (4, True, " C ", None),
        (6, True, '"' * 5000, 2),
        *((line_id, False, None, None) for line_id in range(7, 12)),
    ]


def test_malformed_lines_are_quarantined_with_path_and_text(spark, lake, tmp_path):
    partition_dir = tmp_path / "series=4" / "season=2026" / "round=07"
    partition_dir.mkdir(parents=True)
    for file_name in ("laps.jsonl", "laps.jsonl.tmp"):
        (partition_dir / file_name).write_text('{"lap_number": 1}\n{"lap_num\n')
    parsed_df = landed.parse_json_lines(landed.read_lines(spark, str(tmp_path)))
    for _ in range(2):
        landed.store_landed(lake, parsed_df, "delivery-1")
    assert values(lake.landed_laps.read(), "line_id", "round_number", "lap_number") == [
        (1, 7, 1)
    ]
    [(path, text)] = values(lake.broken_lines.read(), "file_path", "line_text")
    assert path.endswith("round=07/laps.jsonl") and text == '{"lap_num'


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    (tmp_path / "lines.txt").write_text(
        "".join(f"{number}\n" for number in range(1, 3001))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    lines_df = session.read.text(str(tmp_path)).selectExpr("value", "1 AS file")
    assert lines_df.rdd.getNumPartitions() > 3
    assert (
        with_line_number(lines_df, ["file"]).filter("line_number = int(value)").count()
        == 3000
    )


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        'a,"b"',
        "one\ntwo\r\nthree\r",
        "x\ry",
        " padded\t",
        "\\",
        "#",
        "レーシング",
        "z" * 10_000,
    ]
    precision_fields = {
        "lap_time": 2**63 - 1,
        "lap_start_date": NOON + timedelta(microseconds=1),
    }
    rows = [
        lap(deleted_reason=text, speed_st=math.nan, speed_fl=0.1, **precision_fields)
        for text in texts
    ]
    bronze_df = frame(spark, schemas.BRONZE_LAPS, rows)
    write_csv(bronze_df, str(tmp_path / "dump"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "dump"), schemas.BRONZE_LAPS), bronze_df
    )


def test_recursive_scan_filters_files_and_resolves_columns_by_name(spark, tmp_path):
    legacy_schema = schemas.select_fields(
        schemas.BRONZE_LAPS, ["lap_time", "season", "series_id", "lap_seq"]
    )
    race_path = tmp_path / "season=2026" / "round=01" / "laps.parquet"
    write_file(
        race_path, schemas.BRONZE_LAPS, [lap(data_source="feed"), lap(lap_time=None)]
    )
    write_file(race_path.with_name("laps.parquet.bak"), schemas.BRONZE_LAPS, [lap()])
    sprint_path = tmp_path / "season=2025" / "deep" / "down" / "sprint_laps.parquet"
    write_file(sprint_path, legacy_schema, [lap(season=2025, lap_seq=9)])

    counts_df = count_laps_by_file_name(scan_files(spark, str(tmp_path)))
    assert values(counts_df, *counts_df.columns) == [
        (1, 2025, "sprint_laps.parquet", 1, 0, 1, 9, 9),
        (1, 2026, "laps.parquet", 2, 1, 1, 1, 2),
    ]
    assert scan_files(spark, str(tmp_path / "season=2025")).count() == 1
    lineage = values(scan_files(spark, str(race_path)), "source_row", "source_file")
    assert [
        (row_index, file.endswith(str(race_path))) for row_index, file in lineage
    ] == [(0, True), (1, True)]


def test_scan_raises_when_no_files_match(spark, tmp_path):
    write_file(tmp_path / "laps.parquet.bak", schemas.BRONZE_LAPS, [lap()])
    for input_dir in (tmp_path, tmp_path / "absent"):
        with pytest.raises(MissingInputError):
            scan_files(spark, str(input_dir))
