"""Partition layout of lap files: `series=N/season=Y/round=NN/[sprint_]laps.<format>`."""

from lapworks.functions.numbers import parse_strict_integer
from lapworks.functions.racing import IS_RACE


def file_name(path: str) -> str:
    """Extract the file name from a path."""
    return f"substring_index({path}, '/', -1)"


def _parse_partition_value(key: str, data_type: str) -> str:
    return parse_strict_integer(
        f"regexp_extract(file_path, '(?:^|/){key}=([^/]*)/', 1)", data_type
    )


# Session key columns parsed from `file_path`. Missing or non-integer partition values are null.
SESSION_FROM_PATH = {
    "series_id": _parse_partition_value("series", "bigint"),
    "season": _parse_partition_value("season", "int"),
    "round_number": _parse_partition_value("round", "int"),
    "session_type": f"if(startswith({file_name('file_path')}, 'sprint_'), 'S', 'R')",
}


def championship_path(basename: str) -> str:
    """Build the path of a file in the row's championship partition."""
    return f"format_string('series=%d/season=%d/{basename}', series_id, season)"


def session_path(basename: str) -> str:
    """Build the path of a file for the row's session, prefixing the file name for sprints."""
    return f"""format_string(
        'series=%d/season=%d/round=%02d/%s{basename}', series_id, season, round_number,
        if({IS_RACE}, '', 'sprint_'))"""


# Object path used when a row's session is exchanged as a single file.
OBJECT_PATH = session_path("laps.parquet")
