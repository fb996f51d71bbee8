"""Elo-style driver ratings, updated race by race against the strength of the field.

Races within a series must be processed in order, but series are independent. A small series is
rated in a single task. A large series is rated iteratively, with one distributed step per race.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lapworks import files
from lapworks.analysis.careers import RACE_ORDER, deduplicate_race_results
from lapworks.functions.clauses import over
from lapworks.keys import DRIVER_KEYS, ROUND_KEYS
from lapworks.operators.groups import LargeGroups, transform_by_group_size
from lapworks.operators.joins import null_safe_join, with_group_aggregates
from lapworks.operators.ordering import with_rank_counts
from lapworks.schemas import to_ddl
from lapworks.session import ship_module_by_value
from lapworks.sources.inputs import empty_dataframe
from lapworks.workspace import checkpoint, create_scratch_folder, materialize_as_parquet

ship_module_by_value(__name__)

START_RATING = 1500.0
# Maximum rating change per race.
K_FACTOR = 32.0
# Rating difference that corresponds to 10:1 odds.
RATING_SCALE = 400.0

_RATINGS_SCHEMA = {
    "series_id": "bigint",
    "driver": "string",
    "races": "bigint",
    "rating": "double",
    "peak_rating": "double",
}


def rate_drivers(results: DataFrame) -> DataFrame:
    """Compute each driver's number of rated races, latest rating and peak rating."""
    race_starts = checkpoint(
        deduplicate_race_results(results).selectExpr(*ROUND_KEYS, "driver", "place")
    )
    large_series = LargeGroups.among(race_starts, ["series_id"])
    scores = (
        with_rank_counts(race_starts, ROUND_KEYS, "place", ["driver"], large_series)
        .filter("ahead + level + behind > 0")
        .selectExpr(
            *ROUND_KEYS,
            "driver",
            "(behind + level / 2) / (ahead + level + behind) AS score",
        )
    )
    return transform_by_group_size(
        scores,
        ["series_id"],
        ordinary=lambda df: df.groupBy("series_id").applyInArrow(
            _rate_series, to_ddl(_RATINGS_SCHEMA)
        ),
        large=_rate_distributed,
        known=large_series,
    )


def _rate_series(scores: pa.Table) -> pa.Table:
    scores = scores.sort_by([(name, "ascending") for name in [*RACE_ORDER, "driver"]])
    drivers, driver_indices = np.unique(
        scores["driver"].to_numpy(), return_inverse=True
    )
    race_keys = np.column_stack([scores[name].to_numpy() for name in RACE_ORDER])
    race_boundaries = 1 + np.flatnonzero((race_keys[1:] != race_keys[:-1]).any(axis=1))

    ratings = np.full(len(drivers), START_RATING)
    peak_ratings = np.full(len(drivers), -np.inf)
    for starters, race_scores in zip(
        np.split(driver_indices, race_boundaries),
        np.split(scores["score"].to_numpy(), race_boundaries),
    ):
        prior_ratings = ratings[starters]
        opponent_avg = (prior_ratings.sum() - prior_ratings) / (len(starters) - 1)
        ratings[starters] += K_FACTOR * (
            race_scores
            - 1 / (1 + 10 ** ((opponent_avg - prior_ratings) / RATING_SCALE))
        )
        peak_ratings[starters] = np.maximum(peak_ratings[starters], ratings[starters])
    series_ids = pa.repeat(scores["series_id"][0], len(drivers))
    return pa.table(
        [series_ids, drivers, np.bincount(driver_indices), ratings, peak_ratings],
        names=list(_RATINGS_SCHEMA),
    )


def _rate_distributed(scores: DataFrame) -> DataFrame:
    """Compute ratings iteratively, partitioning them by each driver's next race step (0 if none).

    Each step therefore reads and writes only the ratings of the drivers in that race.
    """
    spark = scores.sparkSession
    races = checkpoint(
        scores.selectExpr(*ROUND_KEYS)
        .distinct()
        .selectExpr("*", f"row_number() {over(['series_id'], RACE_ORDER)} AS step")
    )
    num_steps = races.selectExpr("coalesce(max(step), 0)").first()[0]
    next_step_expr = f"lead(step, 1, 0) {over(DRIVER_KEYS, ['step'])} AS next_step"
    scores = materialize_as_parquet(
        null_safe_join(scores, races, ROUND_KEYS).selectExpr("*", next_step_expr),
        ["step"],
    )
    opponent_avg_expr = "(total - own) / (size - 1)"
    rating_expr = f"own + {K_FACTOR} * (score - 1 / (1 + pow(10, ({opponent_avg_expr} - own) / {RATING_SCALE})))"
    scratch_dir = create_scratch_folder(spark)

    def read_ratings_partition(step: int) -> DataFrame:
        if paths := files.glob(spark, f"{scratch_dir}/*/next_step={step}"):
            return spark.read.schema(to_ddl(_RATINGS_SCHEMA)).parquet(*paths)
        return empty_dataframe(spark, _RATINGS_SCHEMA)

    for step in range(1, num_steps + 1):
        starters = (
            scores.filter(f"step = {step}")
            .join(read_ratings_partition(step), DRIVER_KEYS, "left")
            .selectExpr("*", f"coalesce(rating, {START_RATING}) AS own")
        )
        with_group_aggregates(
            starters, ["series_id"], total="sum(own)", size="count(*)"
        ).selectExpr(
            *DRIVER_KEYS,
            "coalesce(races, 0) + 1 AS races",
            f"{rating_expr} AS rating",
            f"greatest(peak_rating, {rating_expr}) AS peak_rating",
            "next_step",
        ).write.partitionBy(
            "next_step"
        ).parquet(
            f"{scratch_dir}/after-{step}"
        )
    return read_ratings_partition(0)
