"""Jobs that read bronze laps from the lake and write the cleaned and quarantine tables."""

from pyspark.sql import DataFrame

from lapworks import schemas
from lapworks.functions.clauses import aliased_exprs
from lapworks.keys import CHAMPIONSHIP_KEYS
from lapworks.silver import cleaning
from lapworks.silver.corrections import detect_lap_changes
from lapworks.sources.documents import read_csv, write_csv
from lapworks.sources.inputs import Seasons, require_columns, require_rows
from lapworks.sources.lake import Lake
from lapworks.sources.tables import get_championships_to_replace
from lapworks.workspace import run_concurrently, materialize_as_parquet


def load_bronze(lake: Lake, seasons: Seasons = None) -> DataFrame:
    """Read bronze for the given seasons. Fails if it is empty or lacks a column silver requires."""
    if history_path := lake.history_path():
        require_columns(lake.spark, history_path, [*schemas.TYPED_LAP, "is_deleted"])
    return require_rows(lake.bronze.read(seasons), "bronze laps")


def store_silver(
    lake: Lake,
    bronze: DataFrame,
    sprints_last: bool = True,
    championships: DataFrame | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Overwrite silver and its quarantine for the championships in `bronze`; return the new laps.

    Pass precomputed `championships` to avoid one scan, and the validation summary of `bronze` as
    `census` to avoid another.
    """
    if championships is None:
        championships = get_championships_to_replace(
            [lake.silver, lake.silver_quarantine], bronze
        )
    laps = cleaning.build_classic_laps(bronze, sprints_last)
    load, _ = run_concurrently(
        lake.spark,
        lambda: lake.silver.replace(laps, championships),
        lambda: lake.silver_quarantine.replace(
            cleaning.build_classic_quarantine(bronze, sprints_last, census),
            championships,
        ),
    )
    return lake.silver.rows_of(load)


def build_silver(
    lake: Lake, seasons: Seasons = None, sprints_last: bool = True
) -> DataFrame:
    """Rebuild silver for the given seasons using the classic rules and return the written laps."""
    return store_silver(lake, load_bronze(lake, seasons), sprints_last)


def build_silver_strictly(
    lake: Lake, seasons: Seasons = None, sprints_last: bool = True
) -> DataFrame:
    """Like `build_silver`, but fail championships with an invalid lap. Returns validation results.

    All championships are validated before any is written. Failed ones keep their existing silver.
    """
    bronze = load_bronze(lake, seasons)
    flagged_laps = bronze.selectExpr(
        "*", f"if({cleaning.is_invalid()}, lap_seq, NULL) AS bad_seq"
    )
    validation_stats = (
        cleaning.deduplicate_raw_laps(flagged_laps, sprints_last)
        .groupBy(*CHAMPIONSHIP_KEYS)
        .agg(
            *aliased_exprs(
                kept_rows="count(*)",
                bad_rows="count(bad_seq)",
                first_bad_seq="min(bad_seq)",
            )
        )
    )
    validation_results = materialize_as_parquet(
        count_rows_per_championship(bronze, "bronze_rows")
        .join(validation_stats, CHAMPIONSHIP_KEYS)
        .selectExpr("*", "if(bad_rows > 0, 'failed', 'written') AS outcome")
    )
    valid_championships = validation_results.filter("bad_rows = 0")
    laps = cleaning.build_classic_laps(
        bronze.join(valid_championships, CHAMPIONSHIP_KEYS, "left_semi"), sprints_last
    )
    lake.silver.replace(laps, valid_championships)
    silver_counts = count_rows_per_championship(
        lake.silver.read(seasons), "silver_rows"
    )
    return validation_results.join(silver_counts, CHAMPIONSHIP_KEYS, "left").fillna(
        0, "silver_rows"
    )


def build_session_laps(lake: Lake, seasons: Seasons = None) -> DataFrame:
    """Rebuild laps for the given seasons using the corrected rules and return the written laps."""
    bronze = load_bronze(lake, seasons)
    laps = cleaning.session_laps(bronze).selectExpr("*", "'unchanged' AS merge_action")
    championships = get_championships_to_replace(
        [lake.session_laps, lake.session_quarantine], bronze
    )
    load, _ = run_concurrently(
        lake.spark,
        lambda: lake.session_laps.replace(laps, championships),
        lambda: lake.session_quarantine.replace(
            cleaning.find_invalid_laps(bronze), championships
        ),
    )
    return lake.session_laps.rows_of(load).drop("merge_action")


def merge_corrections(lake: Lake, feed: DataFrame) -> None:
    """Upsert the feed's new and corrected laps into `lake.session_laps`.

    Only changed laps are written, in a single load. The merge is idempotent.
    """
    changes = detect_lap_changes(lake.session_laps.read_near(feed), feed)
    run_concurrently(
        lake.spark,
        lambda: lake.session_laps.upsert(changes),
        lambda: lake.merge_quarantine.upsert(
            cleaning.find_invalid_laps(cleaning.as_raw_laps(feed))
        ),
    )


def export_for_inspection(
    lake: Lake, seasons: Seasons = None
) -> tuple[DataFrame, DataFrame]:
    """Export raw and cleaned laps to CSV for manual inspection, then read back and return both.

    Duplicates and laps with an invalid `driver_number` are retained so they can be inspected.
    """
    bronze = load_bronze(lake, seasons).selectExpr(*schemas.BRONZE_LAPS)
    required_columns = [
        name for name in cleaning.REQUIRED_COLUMNS if name != "driver_number"
    ]
    raw_path, cleaned_path, quarantine_path = (
        lake.path(f"exports/{name}")
        for name in ("raw_laps", "cleaned_laps", "quarantined_laps")
    )
    run_concurrently(
        lake.spark,
        lambda: write_csv(bronze, raw_path),
        lambda: write_csv(
            cleaning.clean_and_flag_laps(bronze, required_columns), cleaned_path
        ),
        lambda: write_csv(
            cleaning.find_invalid_laps(bronze, required_columns), quarantine_path
        ),
    )
    return (
        read_csv(lake.spark, raw_path, schemas.BRONZE_LAPS),
        read_csv(lake.spark, cleaned_path, schemas.SILVER_LAPS),
    )


def count_rows_per_championship(df: DataFrame, count_column: str) -> DataFrame:
    """Count a table's rows per championship."""
    return df.groupBy(*CHAMPIONSHIP_KEYS).agg(
        *aliased_exprs(**{count_column: "count(*)"})
    )
