"""Live timing jobs for cleaned laps, the leaderboard and the standings, using the corrected rules.

Each job takes a stream of raw laps and keeps the version of each lap with the lowest `lap_seq`,
regardless of arrival order, so the final tables match those of a batch run.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lapworks import schemas
from lapworks.analysis.championship import compute_driver_standings
from lapworks.gold.classification import (
    compute_car_results,
    aggregate_car_laps,
    with_fastest_lap_flag,
)
from lapworks.keys import CAR_KEYS, CHAMPIONSHIP_KEYS, LAP_KEYS, SESSION_KEYS
from lapworks.operators.joins import null_safe_join
from lapworks.silver.cleaning import (
    keep_first_versions,
    clean_lap_versions,
    session_laps,
    find_invalid_laps,
)
from lapworks.sources.lake import Lake
from lapworks.streaming.streams import append_and_read_history, for_each_batch
from lapworks.workspace import run_concurrently


def keep_laps_clean(
    lake: Lake, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert one cleaned row per car and lap into `lake.live_laps` and quarantine invalid rows."""

    def upsert_laps(batch: DataFrame, run_id: str) -> None:
        existing_laps = lake.live_laps.read_near(batch).selectExpr(
            *LAP_KEYS, "lap_seq AS stored_seq"
        )
        updates = null_safe_join(
            session_laps(batch),
            existing_laps,
            LAP_KEYS,
            "left_anti",
            "stored_seq <= lap_seq",
        )
        run_concurrently(
            lake.spark,
            lambda: lake.live_laps.upsert(updates, run_id),
            lambda: lake.live_quarantine.append(find_invalid_laps(batch), run_id),
        )

    return for_each_batch(
        lake, "laps", raw, upsert_laps, [lake.live_laps, lake.live_quarantine], every
    )


def keep_leaderboard(
    lake: Lake, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each car's latest lap, position and best time in `lake.live_board`.

    Only cars in the micro-batch are recomputed from their laps. Other cars in the same sessions
    are read from the leaderboard, since they may gain or lose the fastest-lap flag.
    """

    def upsert_leaderboard(batch: DataFrame, run_id: str) -> None:
        updated_cars = aggregate_car_laps(
            keep_first_versions(
                append_and_read_history(lake.live_board_laps, batch, run_id, CAR_KEYS)
            )
        )
        leaderboard = lake.live_board.read_matching(batch, SESSION_KEYS).drop(
            "is_fastest_lap"
        )
        unchanged_cars = leaderboard.join(
            batch.selectExpr(*CAR_KEYS).distinct(), CAR_KEYS, "left_anti"
        )
        cars = unchanged_cars.unionByName(updated_cars.selectExpr(*leaderboard.columns))
        lake.live_board.upsert(with_fastest_lap_flag(cars), run_id)

    tables = [lake.live_board_laps, lake.live_board]
    return for_each_batch(
        lake, "board", _to_lap_versions(raw), upsert_leaderboard, tables, every
    )


def keep_standings(
    lake: Lake, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain driver standings in `lake.live_standings` from the laps received so far.

    Each micro-batch recomputes results for its cars and re-aggregates the affected championships.
    """

    def upsert_standings(batch: DataFrame, run_id: str) -> None:
        laps = keep_first_versions(
            append_and_read_history(lake.live_standings_laps, batch, run_id, CAR_KEYS)
        )
        results = lake.live_results
        updated_results = results.rows_of(
            results.upsert(compute_car_results(laps), run_id)
        )
        lake.live_standings.upsert(
            compute_driver_standings(
                results.read_matching(updated_results, CHAMPIONSHIP_KEYS)
            ),
            run_id,
        )

    tables = [lake.live_standings_laps, lake.live_results, lake.live_standings]
    return for_each_batch(
        lake, "standings", _to_lap_versions(raw), upsert_standings, tables, every
    )


def _to_lap_versions(raw_laps: DataFrame) -> DataFrame:
    return clean_lap_versions(raw_laps).selectExpr(*schemas.LAP_VERSIONS)
