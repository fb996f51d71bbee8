"""Incremental refresh of the championships whose bronze data has changed since the last run."""

from datetime import datetime

from pyspark.sql import DataFrame

from lapworks import schemas
from lapworks.functions.clauses import aliased_exprs
from lapworks.functions.times import is_at_or_after
from lapworks.gold.jobs import store_reports, store_standings
from lapworks.keys import CHAMPIONSHIP_KEYS
from lapworks.operators.joins import MAX_BROADCAST_KEYS
from lapworks.silver.cleaning import build_validation_summary
from lapworks.silver.jobs import load_bronze, store_silver
from lapworks.sources.inputs import Seasons
from lapworks.sources.lake import Lake
from lapworks.workspace import materialize_as_parquet


def refresh_changed(
    lake: Lake,
    seasons: Seasons = None,
    ingested_before: datetime | None = None,
    sprints_last: bool = True,
) -> DataFrame:
    """Rebuild silver, reports and standings for changed championships, and return their keys.

    `lake.progress` stores a fingerprint of each championship's bronze rows as last processed.
    Unlike a high-water mark, it also detects late-arriving sessions with older timestamps. It is
    upserted last, so an interrupted run can simply be retried. `ingested_before` defers later rows
    to another run; rows with an unparseable timestamp are always included.
    """
    bronze = load_bronze(lake, seasons)
    if ingested_before is not None:
        bronze = bronze.filter(
            f"NOT {is_at_or_after('ingested_at_utc', ingested_before)}"
        )

    row_hash_expr = "xxhash64(round_number, session_type, lap_seq, ingested_at_utc)"
    # A single scan both detects changes and identifies the laps to check for quarantine.
    validation_summary = build_validation_summary(
        bronze, lineage_hash=f"bit_xor({row_hash_expr})"
    )
    fingerprints = validation_summary.groupBy(*CHAMPIONSHIP_KEYS).agg(
        *aliased_exprs(row_count="sum(row_count)", lineage_hash="bit_xor(lineage_hash)")
    )
    processed = lake.progress.read(seasons)
    changed = materialize_as_parquet(
        fingerprints.join(processed, list(schemas.PROGRESS), "left_anti")
    )
    if changed_count := changed.count():
        # Without a broadcast, every pass over these laps would first shuffle all of bronze.
        changed_keys = (
            changed.hint("broadcast")
            if changed_count <= MAX_BROADCAST_KEYS
            else changed
        )
        changed_bronze = bronze.join(changed_keys, CHAMPIONSHIP_KEYS, "left_semi")
        changed_summary = validation_summary.join(
            changed_keys, CHAMPIONSHIP_KEYS, "left_semi"
        )
        silver = store_silver(
            lake, changed_bronze, sprints_last, changed, changed_summary
        )
        store_standings(lake, store_reports(lake, silver, changed), changed)
        lake.progress.upsert(changed)
    return changed.selectExpr(*CHAMPIONSHIP_KEYS)
