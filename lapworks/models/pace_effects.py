"""Estimate each driver's pace, controlling for the races they took part in.

Log best lap time is modelled as a race effect plus a driver effect, fitted by alternating least
squares. A normal-sized series is fitted in a single task, and a larger one with iterative joins.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lapworks.functions.clauses import aliased_exprs
from lapworks.functions.numbers import nanos_to_seconds
from lapworks.functions.racing import IS_RACE
from lapworks.keys import DRIVER_KEYS, ROUND_KEYS
from lapworks.operators.groups import transform_by_group_size
from lapworks.operators.joins import null_safe_join, with_group_aggregates
from lapworks.schemas import to_ddl
from lapworks.session import ship_module_by_value
from lapworks.workspace import checkpoint

ship_module_by_value(__name__)

NUM_ITERATIONS = 10
# Pseudo-count of average-pace races added per driver, which stabilises estimates for new drivers.
SHRINKAGE = 1

_EFFECTS_SCHEMA = {
    "series_id": "bigint",
    "driver": "string",
    "races": "bigint",
    "pace_factor": "double",
}


def fit_pace_factors(laps: DataFrame) -> DataFrame:
    """Estimate each driver's lap time as a multiple of the race baseline; below 1 is faster."""
    observations = (
        laps.filter(f"{IS_RACE} AND is_clean AND driver IS NOT NULL")
        .groupBy(*ROUND_KEYS, "driver")
        .agg(*aliased_exprs(log_time=f"ln({nanos_to_seconds('min(lap_time)')})"))
    )
    return transform_by_group_size(
        observations,
        ["series_id"],
        ordinary=lambda df: df.groupBy("series_id").applyInArrow(
            _fit_series, to_ddl(_EFFECTS_SCHEMA)
        ),
        large=_fit_distributed,
    )


def _fit_series(observations: pa.Table) -> pa.Table:
    log_time = observations["log_time"].to_numpy()
    drivers, driver_idx = np.unique(
        observations["driver"].to_numpy(), return_inverse=True
    )
    rounds = np.column_stack([observations[name].to_numpy() for name in ROUND_KEYS])
    _, race_idx = np.unique(rounds, axis=0, return_inverse=True)

    race_counts = np.bincount(driver_idx)
    driver_effects = np.zeros(len(drivers))
    for _ in range(NUM_ITERATIONS):
        race_effects = np.bincount(
            race_idx, log_time - driver_effects[driver_idx]
        ) / np.bincount(race_idx)
        driver_effects = np.bincount(driver_idx, log_time - race_effects[race_idx]) / (
            race_counts + SHRINKAGE
        )
    series_ids = pa.repeat(observations["series_id"][0], len(drivers))
    return pa.table(
        [series_ids, drivers, race_counts, np.exp(driver_effects)],
        names=list(_EFFECTS_SCHEMA),
    )


def _fit_distributed(observations: DataFrame) -> DataFrame:
    observations = checkpoint(observations)
    with_effects = observations.selectExpr("*", "0D AS effect")
    driver_effect_expr = f"sum(log_time - race_effect) / (count(*) + {SHRINKAGE})"
    for _ in range(NUM_ITERATIONS):
        driver_effects = (
            with_group_aggregates(
                with_effects, ROUND_KEYS, race_effect="avg(log_time - effect)"
            )
            .groupBy(*DRIVER_KEYS)
            .agg(*aliased_exprs(races="count(*)", effect=driver_effect_expr))
        )
        with_effects = null_safe_join(
            observations, driver_effects.drop("races"), DRIVER_KEYS
        )
    return driver_effects.selectExpr(
        *DRIVER_KEYS, "races", "exp(effect) AS pace_factor"
    )
