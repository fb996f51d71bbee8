"""Data profiling for raw bronze laps. Each profile scans its input once and treats NaN as null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lapworks.functions.clauses import aliased_exprs
from lapworks.functions.numbers import nan_to_null
from lapworks.functions.text import normalise_code
from lapworks.keys import CHAMPIONSHIP_KEYS, ROUND_KEYS, SESSION_KEYS
from lapworks.operators.ordering import with_row_number
from lapworks.silver.cleaning import CLEANING_EXPRS

# Columns to check for nulls, in reporting order.
INSPECTED_COLUMNS = (
    "session_time",
    "driver",
    "driver_number",
    "lap_time",
    "lap_number",
    "stint",
    "pit_out_time",
    "pit_in_time",
    "speed_i1",
    "speed_i2",
    "speed_st",
    "speed_fl",
    "is_personal_best",
    "tyre_life",
    "fresh_tyre",
    "team",
    "track_status",
    "track_position",
    "event_name",
    "session_type",
)
CATEGORICAL_COLUMNS = (
    "tyre_compound",
    "fresh_tyre",
    "team",
    "season",
    "round_number",
    "event_name",
    "session_type",
)


def _nan_to_null_exprs(df: DataFrame) -> dict[str, str]:
    """Map each column name to a SQL expression for its value, with NaN replaced by null."""
    return {
        name: nan_to_null(name) if dtype == "double" else name
        for name, dtype in df.dtypes
    }


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, null count and non-null count per championship."""
    column_exprs = _nan_to_null_exprs(df)
    column_stats = ", ".join(
        f"struct('{name}' AS name, '{dtype}' AS kind, count({column_exprs[name]}) AS filled)"
        for name, dtype in df.dtypes
    )
    return (
        df.groupBy(*CHAMPIONSHIP_KEYS)
        .agg(*aliased_exprs(row_count="count(*)", columns=f"array({column_stats})"))
        .selectExpr(*CHAMPIONSHIP_KEYS, "row_count", "inline(columns)")
        .selectExpr(
            *CHAMPIONSHIP_KEYS,
            "name AS column_name",
            "kind AS data_type",
            "row_count",
            "row_count - filled AS null_count",
            "filled AS filled_count",
        )
    )


def find_rows_with_nulls(
    bronze: DataFrame, columns: Sequence[str] = INSPECTED_COLUMNS
) -> DataFrame:
    """Return laps with a null in any of `columns`, along with the names of the null columns."""
    column_exprs = _nan_to_null_exprs(bronze)
    null_name_exprs = ", ".join(
        f"if({column_exprs[name]} IS NULL, '{name}', NULL)" for name in columns
    )
    null_count_expr = " + ".join(
        f"bigint({column_exprs[name]} IS NULL)" for name in columns
    )
    return bronze.selectExpr(
        "lap_seq",
        *SESSION_KEYS,
        "driver",
        f"concat_ws(',', {null_name_exprs}) AS null_columns",
        f"{null_count_expr} AS null_count",
    ).filter("null_count > 0")


def count_duplicates(bronze: DataFrame) -> DataFrame:
    """Count duplicate rows per championship under four increasingly strict deduplication keys.

    Only the keys and a 256-bit digest of the remaining columns are shuffled.
    """
    column_exprs = _nan_to_null_exprs(bronze.drop("lap_seq"))
    key_exprs = [
        f"{column_exprs.pop(name)} AS {name}"
        for name in (*SESSION_KEYS, "driver", "lap_number")
    ]
    # xxhash64 skips nulls, so include a bitmask of the null columns in the hash.
    null_mask = " | ".join(
        f"(bigint({expr} IS NULL) << {i})"
        for i, expr in enumerate(column_exprs.values())
    )
    hash_inputs = ", ".join(["nulls", *column_exprs.values()])
    hashed_laps = bronze.selectExpr("*", f"{null_mask} AS nulls").selectExpr(
        *key_exprs,
        *(f"xxhash64({seed}, {hash_inputs}) AS digest{seed}" for seed in range(4)),
    )
    # These three keys share the lap and normalised driver, leaving few distinct values per group.
    subkey_exprs = {
        "surplus_by_round": "driver",
        "surplus_by_session": "driver, session_type",
        "surplus_cleaned": normalise_code("session_type"),
    }
    count_exprs = {
        "row_count": "sum(count)",
        **{
            name: f"sum(count) - size(collect_set(struct({expr})))"
            for name, expr in subkey_exprs.items()
        },
        "exact_copies": "sum(count) - count(*)",
    }
    return (
        hashed_laps.groupBy(*hashed_laps.columns)
        .count()
        .groupBy(
            *ROUND_KEYS, "lap_number", *aliased_exprs(person=normalise_code("driver"))
        )
        .agg(*aliased_exprs(**count_exprs))
        .groupBy(*CHAMPIONSHIP_KEYS)
        .agg(*aliased_exprs(**{name: f"sum({name})" for name in count_exprs}))
    )


def count_laps_by_raw_driver_code(bronze: DataFrame) -> DataFrame:
    """Rank raw driver codes by descending lap count and include the normalised code for each."""
    lap_counts = (
        bronze.filter("driver IS NOT NULL")
        .groupBy(*CHAMPIONSHIP_KEYS, "driver")
        .agg(*aliased_exprs(lap_count="count(*)"))
        .selectExpr("*", f"{normalise_code('driver')} AS cleaned_driver")
        .selectExpr("*", "cleaned_driver <> driver AS needs_cleaning")
    )
    return with_row_number(lap_counts, CHAMPIONSHIP_KEYS, ["lap_count DESC", "driver"])


def count_laps_by_value(
    bronze: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Count laps per championship for each cleaned, non-null value in each of `columns`."""
    stack_args = ", ".join(
        f"'{name}', string({CLEANING_EXPRS.get(name, name)})" for name in columns
    )
    # Pre-aggregate on the raw values so there are few rows to clean and unpivot.
    return (
        bronze.groupBy(*dict.fromkeys([*CHAMPIONSHIP_KEYS, *columns]))
        .count()
        .selectExpr(
            "*", f"stack({len(columns)}, {stack_args}) AS (column_name, column_value)"
        )
        .filter("column_value IS NOT NULL")
        .groupBy(*CHAMPIONSHIP_KEYS, "column_name", "column_value")
        .agg(*aliased_exprs(row_count="sum(count)"))
    )
