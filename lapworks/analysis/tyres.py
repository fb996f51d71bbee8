"""Stints, pit stops, tyre strategies and tyre degradation."""

from pyspark.sql import DataFrame

from lapworks.functions.clauses import CUMULATIVE_FRAME, aliased_exprs, over
from lapworks.functions.numbers import nanos_to_seconds
from lapworks.functions.racing import IS_RACE, points_for
from lapworks.gold.classification import LAST_LAP
from lapworks.keys import CAR_KEYS, LAP_KEYS, ROUND_KEYS, SESSION_KEYS
from lapworks.operators.groups import LargeGroups
from lapworks.operators.ordering import with_rank_counts

# The most frequent compound in a stint. `true` breaks ties deterministically, by code point order.
_STINT_COMPOUND = "mode(tyre_compound, true)"


def summarise_stints(laps: DataFrame) -> DataFrame:
    """Return one row per car and stint, with its lap range, compound and pace."""
    clean_time_expr = "if(is_clean, lap_time, NULL)"
    return laps.groupBy(*CAR_KEYS, "stint").agg(
        *aliased_exprs(
            first_lap="min(lap_number)",
            last_lap="max(lap_number)",
            lap_count="count(*)",
            tyre_compound=_STINT_COMPOUND,
            start_tyre_life="min_by(tyre_life, lap_number)",
            fresh_tyre="min_by(fresh_tyre, lap_number)",
            clean_laps="count_if(is_clean)",
            best_clean_time=f"min({clean_time_expr})",
            mean_clean_s=nanos_to_seconds(f"avg({clean_time_expr})"),
        )
    )


def extract_pit_stops(
    laps: DataFrame, large_rounds: LargeGroups | None = None
) -> DataFrame:
    """Pair each pit entry with the next lap's exit to get lane time, rank and tyre change."""
    lap_window = over(CAR_KEYS, ["lap_number"])
    lane_time_expr = "try_subtract(out.pit_out_time, pit_in_time)"
    stops = (
        laps.selectExpr(
            *LAP_KEYS,
            "pit_in_time",
            "tyre_compound",
            f"count(pit_in_time) {over(CAR_KEYS, ['lap_number'], CUMULATIVE_FRAME)} AS stop_number",
            f"lead(struct(lap_number, pit_out_time, tyre_compound)) {lap_window} AS next",
        )
        .filter("pit_in_time IS NOT NULL")
        .selectExpr("*", "if(next.lap_number - 1 = lap_number, next, NULL) AS out")
        .selectExpr(
            *LAP_KEYS,
            "stop_number",
            f"if({lane_time_expr} > 0, {lane_time_expr}, NULL) AS lane_time",
            "tyre_compound AS old_compound",
            "out.tyre_compound AS new_compound",
        )
    )
    ranked_stops = with_rank_counts(
        stops, SESSION_KEYS, "lane_time", ["driver_number", "lap_number"], large_rounds
    )
    return ranked_stops.selectExpr(
        *stops.columns, "if(lane_time IS NULL, NULL, ahead + 1) AS lane_rank"
    )


def summarise_strategies(laps: DataFrame) -> DataFrame:
    """Aggregate finishing positions and points per race and tyre compound sequence."""
    compound_sequence_expr = (
        "sort_array(collect_list(struct(stint, compound))).compound"
    )
    return (
        laps.filter(IS_RACE)
        .groupBy(*CAR_KEYS, "stint")
        .agg(
            *aliased_exprs(
                compound=f"coalesce({_STINT_COMPOUND}, 'UNKNOWN')", last=LAST_LAP
            )
        )
        .groupBy(*CAR_KEYS)
        .agg(
            *aliased_exprs(
                strategy=f"array_join({compound_sequence_expr}, '>')",
                place="max(last).place",
            )
        )
        .groupBy(*ROUND_KEYS, "strategy")
        .agg(
            *aliased_exprs(
                cars="count(*)",
                classified="count(place)",
                best_place="min(place)",
                mean_place="avg(place)",
                points=f"sum({points_for('place')})",
            )
        )
    )


def fit_degradation(laps: DataFrame, min_distinct_ages: int = 3) -> DataFrame:
    """Estimate seconds lost per lap of tyre age for each race and compound.

    The slope is fitted within runs (one car's clean laps on one tyre set) to control for
    differences between cars. Runs with fewer than `min_distinct_ages` tyre ages are excluded.
    """
    lap_seconds_expr = nanos_to_seconds("lap_time")
    run_stats = (
        laps.filter(f"{IS_RACE} AND is_clean AND tyre_compound IS NOT NULL")
        .groupBy(*CAR_KEYS, "stint", "tyre_compound")
        .agg(
            *aliased_exprs(
                ages="size(collect_set(tyre_life))",
                laps="count(*)",
                xy=f"covar_pop(tyre_life, {lap_seconds_expr}) * count(*)",
                xx="var_pop(tyre_life) * count(*)",
            )
        )
    )
    slope_expr = "try_divide(sum(xy), sum(xx))"
    return (
        run_stats.filter(f"ages >= {min_distinct_ages}")
        .groupBy(*ROUND_KEYS, "tyre_compound")
        .agg(
            *aliased_exprs(
                runs="count(*)", lap_count="sum(laps)", loss_per_lap_s=slope_expr
            )
        )
    )
