"""Parsers for landed JSON Lines and CSV lap files, whose paths identify the session.

The parsers take rows of `line_id`, `file_path` and `line_text` and validate each line
independently, so a malformed line affects only one lap and large files are parsed in parallel.
"""

from pyspark.sql import DataFrame, SparkSession

from lapworks.functions.clauses import aliased_exprs
from lapworks.functions.numbers import parse_strict_integer
from lapworks.functions.paths import SESSION_FROM_PATH
from lapworks.functions.text import strip_whitespace
from lapworks.keys import SESSION_KEYS
from lapworks.operators.joins import null_safe_join
from lapworks.schemas import LANDED_FIELDS, LANDED_LINES, to_ddl
from lapworks.sources.documents import with_line_number
from lapworks.sources.lake import Lake
from lapworks.workspace import checkpoint, run_concurrently

_STRICT_JSON = """map(
    'columnNameOfCorruptRecord', '_broken',
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false')"""
# Captures the text up to the next number outside a string, then the number itself.
_JSON_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'
# Detects lines that may contain a number the JSON parser would reformat.
_NON_CANONICAL_NUMBER = r":\s*(-?[0-9]+[.eE]|-0)"

_BYTE_ORDER_MARK = chr(0xFEFF)
# Matches one CSV field and its trailing comma, anchored to the end of the previous match.
_CSV_FIELD = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all lap files under `path`. `line_id` starts at 1 in each file."""
    reader = spark.read.option("pathGlobFilter", "*laps.{jsonl,csv}")
    lines_df = reader.text(path, recursiveFileLookup=True)
    lines_df = lines_df.selectExpr(
        "_metadata.file_path AS file_path", "value AS line_text"
    )
    numbered_df = with_line_number(lines_df, ["file_path"])
    return numbered_df.selectExpr("line_number AS line_id", "file_path", "line_text")


def parse_json_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the lines of `*laps.jsonl` files into typed columns.

    A line is valid if it is exactly one JSON object whose integer fields are absent, null or
    64-bit integers. Unknown fields are ignored. Numbers in string fields are preserved verbatim.
    """
    # from_json ignores trailing content after the first value. To detect it, wrap the line in an
    # array with its hash as a sentinel, which is the second element only if nothing follows.
    sentinel = "string(xxhash64(line_text))"
    is_single_value = f"get_json_object(concat('[', line_text, ',', {sentinel}, ']'), '$[1]') = {sentinel}"
    schema = to_ddl({**LANDED_FIELDS, "_broken": "string"})
    string_fields = {
        name: dtype for name, dtype in LANDED_FIELDS.items() if dtype == "string"
    }
    quoted_json = f"""regexp_replace(line_text, r'{_JSON_NUMBER}', '$1"$2"')"""
    quoted_json = f"if(line_text RLIKE r'{_NON_CANONICAL_NUMBER}', {quoted_json}, NULL)"
    parsed_df = _filter_lines_by_suffix(lines_df, "laps.jsonl").selectExpr(
        "*",
        f"from_json(line_text, '{schema}', {_STRICT_JSON}) AS lap",
        f"from_json({quoted_json}, '{to_ddl(string_fields)}') AS raw",
    )
    is_valid = f"lap IS NOT NULL AND lap._broken IS NULL AND {is_single_value}"
    field_exprs = {name: f"lap.{name}" for name in LANDED_FIELDS}
    field_exprs |= {name: f"coalesce(raw.{name}, lap.{name})" for name in string_fields}
    return _to_typed_lines(parsed_df, is_valid, field_exprs)


def parse_csv_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the lines of `*laps.csv` files into typed columns using each file's header.

    A line is valid if its quotes are balanced, its field count matches the header, and its integer
    fields are absent, empty or 64-bit integers. Repeated header lines are skipped.
    """
    lines_df = _filter_lines_by_suffix(lines_df, "laps.csv")
    headers_df = (
        lines_df.groupBy("file_path")
        .agg(*aliased_exprs(header="min_by(line_text, line_id)"))
        .selectExpr("*", f"trim(LEADING '{_BYTE_ORDER_MARK}' FROM header) AS bare")
        .selectExpr(
            "*",
            f"transform({_split_csv_fields('bare')}, name -> {_unquote('name')}) AS names",
        )
        .selectExpr(
            "file_path",
            "header",
            "size(names) AS width",
            *(
                f"int(array_position(names, '{name}')) - 1 AS {name}_at"
                for name in LANDED_FIELDS
            ),
        )
    )
    records_df = (
        null_safe_join(
            lines_df, headers_df, ["file_path"], condition="line_text <> header"
        )
        .selectExpr("*", f"{_split_csv_fields('line_text')} AS fields")
        .selectExpr(
            "*",
            *(
                f"{_unquote(f'get(fields, {name}_at)')} AS {name}"
                for name in LANDED_FIELDS
            ),
        )
    )
    integer_fields = [
        name for name, dtype in LANDED_FIELDS.items() if dtype == "bigint"
    ]
    field_exprs = {
        name: parse_strict_integer(name) if name in integer_fields else name
        for name in LANDED_FIELDS
    }
    checks = [
        "array_join(fields, ',') = line_text",
        "size(fields) = width",
        *(
            f"({name} IS NULL OR {field_exprs[name]} IS NOT NULL)"
            for name in integer_fields
        ),
    ]
    return _to_typed_lines(records_df, " AND ".join(checks), field_exprs)


def store_landed(lake: Lake, parsed_df: DataFrame, run: str | None = None) -> DataFrame:
    """Store typed laps and malformed lines (with path and text), then read back their union.

    Writes are idempotent for a given `run`.
    """
    parsed_df = checkpoint(parsed_df)
    valid_load, invalid_load = run_concurrently(
        lake.spark,
        lambda: lake.landed_laps.append(parsed_df.filter("is_valid"), run),
        lambda: lake.broken_lines.append(parsed_df.filter("NOT is_valid"), run),
    )
    valid_df = lake.landed_laps.rows_of(valid_load).selectExpr("*", "true AS is_valid")
    invalid_df = lake.broken_lines.rows_of(invalid_load).selectExpr(
        "*", "false AS is_valid"
    )
    return valid_df.unionByName(invalid_df, allowMissingColumns=True).selectExpr(
        "line_id", *SESSION_KEYS, "is_valid", *LANDED_FIELDS
    )


def _filter_lines_by_suffix(lines_df: DataFrame, suffix: str) -> DataFrame:
    return lines_df.filter(
        f"endswith(file_path, '{suffix}') AND {strip_whitespace('line_text')} <> ''"
    )


def _split_csv_fields(line: str) -> str:
    """Build SQL that extracts raw CSV fields, including quotes, up to the first malformed one."""
    return f"regexp_extract_all(concat({line}, ','), r'{_CSV_FIELD}', 1)"


def _unquote(field: str) -> str:
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""nullif(if(startswith({field}, '"'), {unquoted}, {field}), '')"""


def _to_typed_lines(
    lines_df: DataFrame, is_valid: str, field_exprs: dict[str, str]
) -> DataFrame:
    return lines_df.selectExpr(
        "*", f"coalesce({is_valid}, false) AS is_valid"
    ).selectExpr(
        *LANDED_LINES,
        *(f"{expr} AS {name}" for name, expr in SESSION_FROM_PATH.items()),
        "is_valid",
        *(
            f"if(is_valid, {expr}, NULL) AS {name}"
            for name, expr in field_exprs.items()
        ),
    )
