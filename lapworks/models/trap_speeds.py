"""Imputation of missing straight-line speeds from the other speed traps on the same lap.

On a given track, the ratio of straight-line speed to any other trap speed is nearly constant.
Ratios are estimated per car and shrunk towards the session mean when a car has few laps.
"""

from pyspark.sql import DataFrame

from lapworks.functions.clauses import aliased_exprs
from lapworks.keys import CAR_KEYS, LAP_KEYS, SESSION_KEYS
from lapworks.operators.joins import null_safe_join
from lapworks.workspace import checkpoint

# Mask 10% of the known speeds so that the imputation error can be measured.
MASK_CONDITION = "pmod(pmod(lap_number, 10) + pmod(driver_number, 10), 10) = 0"

_OTHER_TRAPS = ("speed_i1", "speed_i2", "speed_fl")
# The mean ratio to the constant 1 is the mean speed, the fallback for laps with no readings.
_BASES = (*_OTHER_TRAPS, "one")
# Weight of the session-level prior, as an equivalent number of the car's own laps.
_SESSION_WEIGHT = 4


def _null_if_implausible(speed: str) -> str:
    return f"if({speed} BETWEEN 1 AND 600, {speed}, NULL)"


def estimate_straight_speeds(
    laps: DataFrame, mask_condition: str = MASK_CONDITION
) -> DataFrame:
    """Estimate `speed_st` for each lap that has no value or matches `mask_condition`."""
    readings = checkpoint(
        laps.selectExpr(
            *LAP_KEYS,
            *(f"{_null_if_implausible(trap)} AS {trap}" for trap in _OTHER_TRAPS),
            "1 AS one",
            "speed_st",
            f"speed_st IS NULL OR {mask_condition} AS is_wanted",
        )
    )
    ratios = readings.filter("NOT is_wanted").selectExpr(
        *CAR_KEYS,
        *(f"{_null_if_implausible('speed_st')} / {base} AS {base}" for base in _BASES),
    )
    means_expr = (
        "struct(" + ", ".join(f"avg({base}) AS {base}" for base in _BASES) + ")"
    )
    counts_expr = (
        "struct(" + ", ".join(f"count({base}) AS {base}" for base in _BASES) + ")"
    )
    car_stats = ratios.groupBy(*CAR_KEYS).agg(
        *aliased_exprs(car=means_expr, laps=counts_expr)
    )
    session_stats = ratios.groupBy(*SESSION_KEYS).agg(
        *aliased_exprs(session=means_expr)
    )
    laps_to_impute = null_safe_join(
        readings.filter("is_wanted").join(car_stats, CAR_KEYS, "left"),
        session_stats,
        SESSION_KEYS,
        "left",
    )

    def build_estimate_expr(base: str) -> str:
        prior = f"coalesce(session.{base}, overall.{base})"
        weighted_sum = (
            f"coalesce(car.{base} * laps.{base}, 0) + {_SESSION_WEIGHT} * {prior}"
        )
        return f"{base} * ({weighted_sum}) / (coalesce(laps.{base}, 0) + {_SESSION_WEIGHT})"

    mean_estimate_expr = (
        "try_divide(aggregate(guesses, 0D, (total, one) -> total + one), size(guesses))"
    )
    return (
        laps_to_impute.withColumn(
            "overall", ratios.agg(*aliased_exprs(overall=means_expr)).scalar()
        )
        .selectExpr(
            *LAP_KEYS,
            "speed_st AS actual_speed",
            f"array_compact(array({', '.join(map(build_estimate_expr, _OTHER_TRAPS))})) AS guesses",
            f"{build_estimate_expr('one')} AS usual_speed",
        )
        .selectExpr(
            *LAP_KEYS,
            "actual_speed",
            f"round(coalesce({mean_estimate_expr}, usual_speed, 0), 4) AS estimated_speed",
        )
    )
