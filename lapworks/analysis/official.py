"""Official classifications, which are revised after penalties and may differ from the lap data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapworks.functions.clauses import aliased_exprs, over
from lapworks.functions.numbers import truncated, widened, nan_to_null
from lapworks.functions.racing import IS_RACE, IS_SCORING_SESSION, points_for
from lapworks.keys import CAR_KEYS, ENTRANT_KEYS, ROUND_KEYS, SESSION_KEYS
from lapworks.operators.ordering import keep_first, top_n_per_group, with_row_number

_RESULT_COLUMNS = ["abbreviation", "team_name", "finish_position"]
_OFFICIAL_ORDER = ["finish_position", "abbreviation", "driver_number"]


def get_latest_results(official_results: DataFrame) -> DataFrame:
    """Return the latest official result for each car and session."""
    latest = keep_first(official_results, CAR_KEYS, ["result_id DESC"])
    return latest.withColumn("finish_position", F.expr(nan_to_null("finish_position")))


def get_top_finishers(official_results: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the first `top_n` cars in each session's latest classification."""
    return top_n_per_group(
        get_latest_results(official_results), SESSION_KEYS, _OFFICIAL_ORDER, top_n
    ).selectExpr(*SESSION_KEYS, "row_order", "driver_number", *_RESULT_COLUMNS)


def get_ordered_results(official_results: DataFrame) -> DataFrame:
    """Return each session's latest classification in full, numbered by `result_order`."""
    results = get_latest_results(official_results).selectExpr(
        *CAR_KEYS, *_RESULT_COLUMNS
    )
    return with_row_number(results, SESSION_KEYS, _OFFICIAL_ORDER, "result_order")


def find_result_revisions(official_results: DataFrame) -> DataFrame:
    """Find revisions that changed a car's place or status, with the resulting points change."""
    version_expr = (
        f"struct({truncated('finish_position')} AS place, finish_status AS status)"
    )
    revision_window = over(CAR_KEYS, ["result_id"])
    points_change_expr = f"{points_for('new.place')} - {points_for('old.place')}"
    return (
        official_results.selectExpr(
            *CAR_KEYS, "result_id", "published_at", f"{version_expr} AS new"
        )
        .distinct()
        .selectExpr("*", f"lag(new) {revision_window} AS old")
        .filter("old <> new")
        .selectExpr(
            *CAR_KEYS,
            "result_id",
            "published_at",
            "old.place AS old_place",
            "new.place AS new_place",
            "old.status AS old_status",
            "new.status AS new_status",
            f"if({IS_SCORING_SESSION}, {points_change_expr}, 0) AS points_change",
        )
    )


def get_qualifying_positions(official_results: DataFrame) -> DataFrame:
    """Return `qualifying_place` per round and driver number, excluding unclassified cars."""
    return (
        get_latest_results(official_results.filter("session_type = 'Q'"))
        .selectExpr(
            *ROUND_KEYS,
            "driver_number",
            f"{truncated('finish_position')} AS qualifying_place",
        )
        .filter("qualifying_place IS NOT NULL")
    )


def compute_positions_gained(
    results: DataFrame, official_results: DataFrame
) -> DataFrame:
    """Compare each driver number's qualifying and race positions over rounds that have both."""
    gain_expr = f"{widened('qualifying_place')} - place"
    return (
        results.filter(f"{IS_RACE} AND place IS NOT NULL")
        .join(
            get_qualifying_positions(official_results), [*ROUND_KEYS, "driver_number"]
        )
        .groupBy(*ENTRANT_KEYS)
        .agg(
            *aliased_exprs(
                rounds="count(*)",
                poles="count_if(qualifying_place = 1)",
                mean_qualifying="avg(qualifying_place)",
                mean_finish="avg(place)",
                places_gained=f"try_cast(sum({gain_expr}) AS bigint)",
                best_gain=f"try_cast(max({gain_expr}) AS bigint)",
            )
        )
    )
