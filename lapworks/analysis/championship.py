"""Standings under the corrected rules: tie-breaks, history, title contention and points schemes."""

from pyspark.sql import DataFrame

from lapworks.functions.clauses import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    aliased_exprs,
    over,
)
from lapworks.functions.racing import IS_RACE, RACE_POINTS, SPRINT_POINTS
from lapworks.gold.standings import BY_POINTS, with_championship_rank
from lapworks.keys import CHAMPIONSHIP_KEYS, ENTRANT_KEYS, ROUND_KEYS, SESSION_KEYS
from lapworks.operators.joins import null_safe_join
from lapworks.operators.ordering import SortedGroups, top_n_per_group, with_row_number
from lapworks.workspace import checkpoint, run_concurrently

_WINS = f"count_if({IS_RACE} AND place = 1)"


def _points(results: DataFrame) -> DataFrame:
    return results.groupBy(*ENTRANT_KEYS).agg(*aliased_exprs(points="sum(points)"))


def compute_driver_standings(results: DataFrame) -> DataFrame:
    """Compute driver standings with session and race win counts per driver number."""
    agg_exprs = aliased_exprs(points="sum(points)", sessions="count(*)", wins=_WINS)
    return with_championship_rank(results.groupBy(*ENTRANT_KEYS).agg(*agg_exprs))


def compute_team_standings(results: DataFrame) -> DataFrame:
    """Compute team standings, attributing points to the team they were scored for."""
    agg_exprs = aliased_exprs(
        race_points=f"sum(if({IS_RACE}, points, 0))",
        sprint_points=f"sum(if({IS_RACE}, 0, points))",
        points="sum(points)",
        wins=_WINS,
        drivers="count(DISTINCT driver_number)",
    )
    team_totals = (
        results.filter("team IS NOT NULL")
        .groupBy(*CHAMPIONSHIP_KEYS, "team")
        .agg(*agg_exprs)
    )
    return with_championship_rank(team_totals, ["points DESC", "team"])


def compute_countback_standings(results: DataFrame) -> DataFrame:
    """Compute driver standings, breaking ties by most wins, then most second places, and so on."""
    # Comparing sorted arrays lexicographically finds the first place whose count differs between
    # two drivers. The trailing sentinel makes any additional finish rank higher than none.
    sorted_places_expr = f"sort_array(collect_list(if({IS_RACE}, place, NULL)))"
    totals = results.groupBy(*ENTRANT_KEYS).agg(
        *aliased_exprs(
            points="sum(points)",
            wins=_WINS,
            best_place=f"min(if({IS_RACE}, place, NULL))",
            places=f"array_append({sorted_places_expr}, {2**63 - 1}L)",
        )
    )
    return (
        SortedGroups.of(
            totals, CHAMPIONSHIP_KEYS, ["points DESC", "places", "driver_number"]
        )
        .with_totals(before={"ahead": "count(*)"})
        .with_totals(overall={"level": "count(*)"}, within=["points"])
        .rows.selectExpr(
            *ENTRANT_KEYS,
            "points",
            "wins",
            "best_place",
            "level > 1 AS is_tied",
            "ahead + 1 AS row_order",
        )
    )


def compare_scorings(original: DataFrame, corrected: DataFrame) -> DataFrame:
    """Compare each driver number's points and rank for the same sessions under two rule sets."""

    def build_standings(results: DataFrame, prefix: str) -> DataFrame:
        standings = with_championship_rank(_points(results), name=f"{prefix}_order")
        return standings.withColumnRenamed("points", f"{prefix}_points")

    original_standings, corrected_standings = run_concurrently(
        original.sparkSession,
        lambda: build_standings(original, "original"),
        lambda: build_standings(corrected, "corrected"),
    )
    change_expr = "coalesce(corrected_points, 0) - coalesce(original_points, 0)"
    return original_standings.join(
        corrected_standings, ENTRANT_KEYS, "full"
    ).selectExpr("*", f"{change_expr} AS points_change")


def compute_standings_by_round(results: DataFrame) -> DataFrame:
    """Compute each driver number's cumulative points, rank and gap to the leader per round.

    Tied drivers share a rank.
    """
    round_points = checkpoint(
        results.groupBy(*ROUND_KEYS, "driver_number").agg(
            *aliased_exprs(round_points="sum(points)")
        )
    )
    entrants = round_points.selectExpr(*ENTRANT_KEYS).distinct()
    rounds = round_points.selectExpr(*ROUND_KEYS).distinct()
    cumulative_window = over(ENTRANT_KEYS, ["round_number"], CUMULATIVE_FRAME)
    running_totals = checkpoint(
        null_safe_join(entrants, rounds, CHAMPIONSHIP_KEYS)
        .join(round_points, [*ROUND_KEYS, "driver_number"], "left")
        .fillna(0, "round_points")
        .selectExpr("*", f"sum(round_points) {cumulative_window} AS total_points")
    )
    # Rank distinct totals so window size is bounded by the points available, not the entrant count.
    higher_totals_window = over(ROUND_KEYS, ["total_points DESC"], PRECEDING_ROWS_FRAME)
    rank_lookup = (
        running_totals.groupBy(*ROUND_KEYS, "total_points")
        .count()
        .selectExpr(
            *ROUND_KEYS,
            "total_points",
            f"1 + coalesce(sum(count) {higher_totals_window}, 0) AS standing",
            f"coalesce(max(total_points) {higher_totals_window} - total_points, 0) AS gap_to_leader",
        )
    )
    return null_safe_join(running_totals, rank_lookup, [*ROUND_KEYS, "total_points"])


def compute_title_contention(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Flag who can still win or has clinched the title, given scheduled sessions with no result."""
    results = checkpoint(results.selectExpr(*SESSION_KEYS, "driver_number", "points"))
    session_types_expr = (
        "explode(if(event_format = 'sprint', array('R', 'S'), array('R')))"
    )
    remaining_points = (
        calendar.selectExpr(*ROUND_KEYS, f"{session_types_expr} AS session_type")
        .join(results.selectExpr(*SESSION_KEYS).distinct(), SESSION_KEYS, "left_anti")
        .groupBy(*CHAMPIONSHIP_KEYS)
        .agg(
            *aliased_exprs(
                points_left=f"sum(if({IS_RACE}, {RACE_POINTS[0]}, {SPRINT_POINTS[0]}))"
            )
        )
    )
    totals = _points(results)
    championship_summary = (
        top_n_per_group(totals, CHAMPIONSHIP_KEYS, BY_POINTS, 2)
        .groupBy(*CHAMPIONSHIP_KEYS)
        .agg(
            *aliased_exprs(
                top="max(points)", runner_up="max(if(row_order = 2, points, NULL))"
            )
        )
        .join(remaining_points, CHAMPIONSHIP_KEYS, "left")
        .fillna(0, "points_left")
    )
    return null_safe_join(totals, championship_summary, CHAMPIONSHIP_KEYS).selectExpr(
        *ENTRANT_KEYS,
        "points",
        "points_left",
        "points + points_left AS max_points",
        "points + points_left >= top AS can_win",
        "runner_up IS NULL OR points > runner_up + points_left AS has_clinched",
    )


def compare_points_schemes(results: DataFrame, schemes: DataFrame) -> DataFrame:
    """Compute driver standings under each points scheme alongside the actual standings."""
    results = checkpoint(
        results.selectExpr(*ENTRANT_KEYS, "session_type", "place", "points")
    )
    points_lookup = schemes.withColumnRenamed("points", "award")
    scheme_points = (
        results.join(points_lookup, ["session_type", "place"])
        .groupBy("scheme_name", *ENTRANT_KEYS)
        .agg(*aliased_exprs(scheme_points="sum(award)"))
    )
    scheme_names = schemes.agg(
        *aliased_exprs(names="collect_set(scheme_name)")
    ).scalar()
    totals = (
        with_championship_rank(_points(results), name="actual_order")
        .withColumn("names", scheme_names)
        .selectExpr(
            "explode(names) AS scheme_name",
            *ENTRANT_KEYS,
            "points AS actual_points",
            "actual_order",
        )
        .join(scheme_points, ["scheme_name", *ENTRANT_KEYS], "left")
        .fillna(0, "scheme_points")
    )
    partition_by = ["scheme_name", *CHAMPIONSHIP_KEYS]
    order_by = ["scheme_points DESC", "driver_number"]
    return with_row_number(totals, partition_by, order_by, "scheme_order").selectExpr(
        "scheme_name",
        *ENTRANT_KEYS,
        "scheme_points",
        "scheme_order",
        "actual_points",
        "actual_order",
    )
