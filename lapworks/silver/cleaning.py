"""Cleaning and deduplication of raw laps under two rule sets.

The *classic* rules produce the published silver table. They deduplicate before cleaning, on a key
that excludes the session type, so a sprint lap is dropped if a race lap has the same number.
The *corrected* rules clean first and keep one row per car and lap. All analysis uses these rules.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapworks import schemas
from lapworks.functions.clauses import (
    CUMULATIVE_FRAME,
    all_present,
    aliased_exprs,
    over,
)
from lapworks.functions.numbers import truncated, parse_integer_part, nan_to_null
from lapworks.functions.racing import normalise_session_type
from lapworks.functions.text import (
    normalise_code,
    normalise_code_or_default,
    strip_whitespace,
)
from lapworks.keys import CHAMPIONSHIP_KEYS, ROUND_KEYS
from lapworks.operators.groups import LargeGroups
from lapworks.operators.joins import null_safe_join, prefilter_by_keys
from lapworks.operators.ordering import keep_first
from lapworks.schemas import SECTOR_TIMES, SPEED_TRAPS
from lapworks.sources.inputs import read_input
from lapworks.workspace import materialize_as_parquet

_INTEGER_EXPRS = {
    "driver_number": parse_integer_part("driver_number"),
    "lap_number": truncated("lap_number"),
    "stint": truncated("stint"),
    "tyre_life": truncated("tyre_life"),
    "track_status": parse_integer_part("track_status"),
}
# Cleaning expression for each column. Unlisted columns pass through unchanged.
CLEANING_EXPRS = {
    **_INTEGER_EXPRS,
    **{
        name: normalise_code(name) for name in ("driver", "tyre_compound", "event_name")
    },
    "session_type": normalise_code("session_type"),
    "team": strip_whitespace("team"),
    **{name: nan_to_null(name) for name in (*SPEED_TRAPS, "track_position")},
}
# A lap is invalid if any of these columns cannot be parsed as an integer.
REQUIRED_COLUMNS = tuple(_INTEGER_EXPRS)

# Season comes first so that deduplication leaves the rows in the order used for table writes,
# which avoids a second sort.
_ROUND_STORAGE_KEY = ["season", "series_id", "round_number"]
_CLASSIC_KEY = [*_ROUND_STORAGE_KEY, "driver", nan_to_null("lap_number")]
_CORRECTED_KEY = [*_ROUND_STORAGE_KEY, "session_type", "driver_number", "lap_number"]
# A hash is cheaper to look up than the composite key. Collisions are resolved downstream.
_LAP_HASH = f"xxhash64({', '.join(_CLASSIC_KEY)})"

_PRESENCE_FLAGS = {
    "is_lap_time_not_na": ["lap_time"],
    "is_pit_out_time_not_na": ["pit_out_time"],
    "is_pit_in_time_not_na": ["pit_in_time"],
    "is_s1_notna": ["sector1_time"],
    "is_s2_notna": ["sector2_time"],
    "is_s3_notna": ["sector3_time"],
    "is_sector_complete": SECTOR_TIMES,
    "is_speed_complete": SPEED_TRAPS,
    "is_position_not_na": ["track_position"],
}
# A lap at racing speed: timed, after lap 1, under green flags, no pit entry or exit, not deleted.
_IS_CLEAN = """(
    lap_time > 0 AND lap_number > 1 AND track_status = 1
    AND pit_in_time IS NULL AND pit_out_time IS NULL AND is_deleted IS NOT TRUE) IS TRUE"""


def _clean_and_cast(
    raw_laps: DataFrame, required_columns: Sequence[str], **overrides: str
) -> DataFrame:
    # A generator keeps the optimizer from inlining the parsing into the filter, which would double
    # its cost and make the generated code too long for the JVM to compile.
    parsed_columns = {name: f"_parsed_{name}" for name in _INTEGER_EXPRS}
    parse_expr = f"stack(1, {', '.join(_INTEGER_EXPRS.values())}) AS ({', '.join(parsed_columns.values())})"
    valid_laps = raw_laps.selectExpr("*", parse_expr).filter(
        all_present(parsed_columns[name] for name in required_columns)
    )
    column_exprs = CLEANING_EXPRS | parsed_columns | overrides
    return valid_laps.selectExpr(
        *(f"{column_exprs.get(name, name)} AS {name}" for name in raw_laps.columns)
    )


def is_invalid(required_columns: Sequence[str] = REQUIRED_COLUMNS) -> str:
    """Return a SQL predicate that matches raw rows to quarantine."""
    return f"NOT {all_present(_INTEGER_EXPRS[name] for name in required_columns)}"


def find_invalid_laps(
    raw_laps: DataFrame, required_columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return raw rows that fail validation, listing the failed columns in `offending_columns`."""
    invalid_name_exprs = ", ".join(
        f"if({_INTEGER_EXPRS[name]} IS NULL, '{name}', NULL)"
        for name in required_columns
    )
    offending_columns_expr = (
        f"concat_ws(',', {invalid_name_exprs}) AS offending_columns"
    )
    return raw_laps.filter(is_invalid(required_columns)).selectExpr(
        "*", offending_columns_expr
    )


def clean_and_flag_laps(
    raw_laps: DataFrame, required_columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return cleaned valid rows with the ten silver quality flags. Does not deduplicate."""
    flag_exprs = [
        f"{all_present(columns)} AS {flag}" for flag, columns in _PRESENCE_FLAGS.items()
    ]
    return (
        _clean_and_cast(raw_laps, required_columns)
        .selectExpr("*", *flag_exprs, "track_status <=> 1 AS is_green_flag")
        .selectExpr(*schemas.SILVER_LAPS)
    )


def deduplicate_raw_laps(bronze: DataFrame, sprints_last: bool = False) -> DataFrame:
    """Deduplicate raw laps on the classic key, keeping the first row by `lap_seq`.

    If sessions were ingested separately, `lap_seq` only orders rows within a session. Set
    `sprints_last` to order each round's sprint after its race.
    """
    return keep_first(bronze, _CLASSIC_KEY, _delivery_order(sprints_last))


def _delivery_order(sprints_last: bool) -> list[str]:
    return (
        [normalise_session_type("session_type"), "lap_seq"]
        if sprints_last
        else ["lap_seq"]
    )


def _deduplicate_raw_laps_with_ties(bronze: DataFrame, sprints_last: bool) -> DataFrame:
    """Like `deduplicate_raw_laps`, but keep every stored copy of each lap's first row."""
    lap_window = over(_CLASSIC_KEY, _delivery_order(sprints_last), CUMULATIVE_FRAME)
    is_first = (
        f"rank() {lap_window} = 1 AND session_type <=> first(session_type) {lap_window}"
    )
    return (
        bronze.selectExpr("*", f"{is_first} AS _is_first")
        .filter("_is_first")
        .drop("_is_first")
    )


def build_classic_laps(bronze: DataFrame, sprints_last: bool = False) -> DataFrame:
    """Build silver laps using the classic rules."""
    return clean_and_flag_laps(deduplicate_raw_laps(bronze, sprints_last))


def build_validation_summary(bronze: DataFrame, **agg_exprs: str) -> DataFrame:
    """Materialize a summary of valid and invalid rows per championship in a single scan.

    Invalid rows are grouped by `lap_hash`; a championship's valid rows form one group with a null
    hash. Each group has a `row_count` and the aggregates in `agg_exprs`.
    """
    flagged_laps = bronze.selectExpr(
        "*", f"if({is_invalid()}, {_LAP_HASH}, NULL) AS lap_hash"
    )
    grouped_laps = flagged_laps.groupBy(*CHAMPIONSHIP_KEYS, "lap_hash")
    return materialize_as_parquet(
        grouped_laps.agg(*aliased_exprs(row_count="count(*)", **agg_exprs))
    )


def build_classic_quarantine(
    bronze: DataFrame, sprints_last: bool = False, census: DataFrame | None = None
) -> DataFrame:
    """Return the invalid rows that remain after deduplication under the classic rules.

    Pass the result of `build_validation_summary(bronze)` as `census` to avoid one of the two scans.
    """
    # Deduplicate only the few laps that have an invalid version.
    lap_hash_expr = f"{_LAP_HASH} AS lap_hash"
    all_laps = bronze.selectExpr("*", lap_hash_expr)
    if census is not None:
        candidate_laps = prefilter_by_keys(
            all_laps, census.filter("lap_hash IS NOT NULL"), ["lap_hash"]
        )
        # Shuffle full rows only if there are few candidates. The fallback below shuffles only keys.
        if candidate_laps is not all_laps:
            first_versions = _deduplicate_raw_laps_with_ties(
                candidate_laps, sprints_last
            )
            return find_invalid_laps(first_versions).selectExpr(*schemas.QUARANTINE)

    row_keys = [*ROUND_KEYS, "session_type", "lap_seq"]
    lap_key_expr = f"struct({', '.join(_CLASSIC_KEY)}) AS lap"
    invalid_laps = materialize_as_parquet(
        find_invalid_laps(bronze).selectExpr(*schemas.QUARANTINE)
    )
    candidate_laps = prefilter_by_keys(
        all_laps, invalid_laps.selectExpr(lap_hash_expr), ["lap_hash"]
    )
    first_versions = deduplicate_raw_laps(candidate_laps, sprints_last).selectExpr(
        *row_keys, lap_key_expr
    )
    return null_safe_join(
        invalid_laps.selectExpr("*", lap_key_expr),
        first_versions,
        [*row_keys, "lap"],
        "left_semi",
    ).drop("lap")


def clean_lap_versions(raw_laps: DataFrame) -> DataFrame:
    """Return valid rows cleaned by the corrected rules, with `is_clean`. Does not deduplicate."""
    typed_laps = _clean_and_cast(
        raw_laps,
        REQUIRED_COLUMNS,
        session_type=normalise_code_or_default("session_type", "R"),
    )
    return typed_laps.selectExpr("*", f"{_IS_CLEAN} AS is_clean")


def keep_first_versions(lap_versions: DataFrame) -> DataFrame:
    """Deduplicate by car and lap, keeping the version with the lowest `lap_seq`."""
    return keep_first(lap_versions, _CORRECTED_KEY, ["lap_seq"])


def session_laps(raw_laps: DataFrame) -> DataFrame:
    """Build silver laps using the corrected rules: one cleaned row per car and lap."""
    return keep_first_versions(clean_lap_versions(raw_laps))


def read_session_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `session_laps` to bronze in `data_dir`. Unused columns are pruned from the scan."""
    return session_laps(read_input(spark, data_dir, "bronze_laps"))


def find_large_rounds(spark: SparkSession, data_dir: str) -> LargeGroups:
    """Find rounds in the bronze table that have too many laps for a single task."""
    return LargeGroups.among(read_input(spark, data_dir, "bronze_laps"), ROUND_KEYS)


def as_raw_laps(feed: DataFrame) -> DataFrame:
    """Adapt feed rows to the schema that cleaning expects. The feed has no event name."""
    return feed.selectExpr("*", "feed_seq AS lap_seq", "string(NULL) AS event_name")
