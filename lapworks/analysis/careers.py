"""Entry lists, driver team history, career statistics and teammate comparisons."""

from pyspark.sql import DataFrame

from lapworks.functions.clauses import aliased_exprs, over
from lapworks.functions.racing import IS_RACE
from lapworks.gold.classification import with_fastest_lap_flag
from lapworks.keys import (
    CHAMPIONSHIP_KEYS,
    ENTRY_KEYS,
    DRIVER_KEYS,
    SESSION_TYPE_KEYS,
    ROUND_KEYS,
)
from lapworks.operators.intervals import with_run_number
from lapworks.operators.joins import null_safe_join
from lapworks.operators.ordering import (
    SortedGroups,
    keep_first,
    with_rank_counts,
    with_row_number,
)
from lapworks.workspace import checkpoint

RACE_ORDER = ["season", "round_number"]


def deduplicate_race_results(results: DataFrame) -> DataFrame:
    """Return one result per driver code and race, keeping the lowest car number."""
    race_results = results.filter(f"{IS_RACE} AND driver IS NOT NULL")
    return keep_first(race_results, [*ROUND_KEYS, "driver"], ["driver_number"])


def build_entry_lists(laps: DataFrame) -> DataFrame:
    """Build the entry list per season and session type, with each entry's missed sessions."""
    entries = checkpoint(
        laps.groupBy(*SESSION_TYPE_KEYS, *ENTRY_KEYS).agg(
            *aliased_exprs(present="collect_set(round_number)")
        )
    )
    rounds_held = (
        entries.selectExpr(*SESSION_TYPE_KEYS, "explode(present) AS round_number")
        .groupBy(*SESSION_TYPE_KEYS)
        .agg(*aliased_exprs(held="sort_array(collect_set(round_number))"))
    )
    return (
        null_safe_join(
            with_row_number(entries, SESSION_TYPE_KEYS, ENTRY_KEYS),
            rounds_held,
            SESSION_TYPE_KEYS,
        )
        .selectExpr("*", "array_except(held, present) AS missed")
        .selectExpr(
            *SESSION_TYPE_KEYS,
            "row_order",
            *ENTRY_KEYS,
            "bigint(size(present)) AS sessions_present",
            "array_min(present) AS first_round",
            "array_max(present) AS last_round",
            "bigint(size(missed)) AS sessions_missed",
            "array_join(CAST(missed AS array<string>), ',') AS missed_rounds",
        )
    )


def build_team_history(results: DataFrame) -> DataFrame:
    """Build each driver's team history (SCD Type 2). Each row is valid until the next begins."""
    team_changed = f"NOT team <=> lag(team) {over(DRIVER_KEYS, RACE_ORDER)}"
    race_results = deduplicate_race_results(results.filter("team IS NOT NULL"))
    return (
        with_run_number(
            race_results, DRIVER_KEYS, RACE_ORDER, team_changed, "spell_number"
        )
        .groupBy(*DRIVER_KEYS, "spell_number", "team")
        .agg(
            *aliased_exprs(first="min(struct(season, round_number))", races="count(*)")
        )
        .selectExpr("*", f"lead(first) {over(DRIVER_KEYS, ['spell_number'])} AS next")
        .selectExpr(
            *DRIVER_KEYS,
            "spell_number",
            "team",
            "first.season AS from_season",
            "first.round_number AS from_round",
            "next.season AS until_season",
            "next.round_number AS until_round",
            "races",
            "next IS NULL AS is_current",
        )
    )


def compute_career_stats(results: DataFrame) -> DataFrame:
    """Aggregate career totals per driver and series. Only seasons and points include sprints."""
    driver_results = with_fastest_lap_flag(results).filter("driver IS NOT NULL")
    # Gaps and islands: races in a scoring streak share the same count of prior scoreless races.
    streak_groups = (
        SortedGroups.of(
            driver_results, DRIVER_KEYS, [*RACE_ORDER, "driver_number", "session_type"]
        )
        .with_totals(before={"blanks": f"sum(int({IS_RACE} AND points = 0))"})
        .rows.groupBy(*DRIVER_KEYS, "blanks")
    )
    metric_exprs = {
        "points": "sum(points)",
        "races": f"count_if({IS_RACE})",
        "wins": f"count_if({IS_RACE} AND place = 1)",
        "podiums": f"count_if({IS_RACE} AND place BETWEEN 1 AND 3)",
        "retirements": f"count_if({IS_RACE} AND outcome = 'DNF')",
        "fastest_laps": f"count_if({IS_RACE} AND is_fastest_lap)",
    }
    streak_length_expr = f"count_if({IS_RACE} AND points > 0)"
    return (
        streak_groups.agg(
            *aliased_exprs(
                years="collect_set(season)",
                run_length=streak_length_expr,
                **metric_exprs,
            )
        )
        .groupBy(*DRIVER_KEYS)
        .agg(
            *aliased_exprs(
                seasons="bigint(size(array_distinct(flatten(collect_set(sort_array(years))))))",
                **{name: f"sum({name})" for name in metric_exprs},
                longest_scoring_run="max(run_length)",
            )
        )
    )


def compare_teammates(results: DataFrame) -> DataFrame:
    """Compute each driver number's race record against teammates, using ranks, not a self-join."""
    race_results = results.filter(f"{IS_RACE} AND team IS NOT NULL").selectExpr(
        *ROUND_KEYS, "team", "driver_number", "place"
    )
    return (
        with_rank_counts(
            race_results, [*ROUND_KEYS, "team"], "place", ["driver_number"]
        )
        .filter("ahead + level + behind > 0")
        .groupBy(*CHAMPIONSHIP_KEYS, "team", "driver_number")
        .agg(
            *aliased_exprs(
                races="count(*)",
                wins="sum(behind)",
                losses="sum(ahead)",
                draws="sum(level)",
            )
        )
    )
