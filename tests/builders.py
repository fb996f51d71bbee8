"""Builders for small test tables. All names and values are synthetic."""

from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lapworks import schemas
from lapworks.schemas import Schema
from lapworks.sources.lake import Lake

SECOND = 10**9
NOON = datetime(2026, 3, 1, 12, tzinfo=UTC)
NO_BREAK_SPACE, EM_SPACE = chr(0xA0), chr(0x2003)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_FIRST_RACE = {"series_id": 1, "season": 2026, "round_number": 1, "session_type": "R"}


def arrow_table(schema: Schema, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table. Missing values are null, but a missing id is the 1-based row number."""
    first_column = next(iter(schema))
    is_id = first_column != "series_id" and first_column.endswith(("_id", "_seq"))
    rows = [
        {first_column: row_id, **row} if is_id else row
        for row_id, row in enumerate(rows, 1)
    ]
    fields = [(name, _ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def frame(spark: SparkSession, schema: Schema, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from the rows."""
    return spark.createDataFrame(arrow_table(schema, rows))


def write_file(path: Path, schema: Schema, rows: Iterable[dict]) -> str:
    """Write the rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)
    return str(path)


def write_inputs(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are empty."""
    for name, schema in schemas.INPUTS.items():
        write_file(folder / f"{name}.parquet", schema, tables.get(name, ()))
    return str(folder)


def lap(**values: object) -> dict:
    """Build a valid raw lap of the first race, for bronze or the feed."""
    return {
        **_FIRST_RACE,
        "driver": "AAA",
        "driver_number": "1",
        "team": "Red",
        "event_name": "Opener",
        "lap_number": 1.0,
        "session_time": 90 * SECOND,
        "lap_time": 90 * SECOND,
        "stint": 1.0,
        "tyre_life": 1.0,
        "tyre_compound": "SOFT",
        "track_status": "1",
        "track_position": 1.0,
        "is_personal_best": True,
        "lap_start_date": NOON,
        "ingested_at_utc": "2026-03-02T00:00:00+00:00",
        "landed_at": NOON,
        **values,
    }


def event(round_number: int | None, **values: object) -> dict:
    """Build a schedule row for a past event of the first championship."""
    return {
        **_FIRST_RACE,
        "round_number": round_number,
        "event_name": f"Event {round_number}",
        "event_location": "Hometown",
        "event_date": "2026-03-01",
        "is_testing": False,
        **values,
    }


def sample(elapsed_s: float, speed: float | None, **values: object) -> dict:
    """Build a telemetry sample for car 1, `elapsed_s` seconds into the first race."""
    return {
        **_FIRST_RACE,
        "driver_number": 1,
        "session_time": round(elapsed_s * SECOND),
        "speed": speed,
        "sampled_at": datetime.fromtimestamp(NOON.timestamp() + elapsed_s, UTC),
        **values,
    }


def values(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several, sorted with nulls last."""
    rows = [tuple(row) for row in df.selectExpr(*columns).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def store_bronze(lake: Lake, laps: Iterable[dict]) -> None:
    """Upsert raw laps of session type R or S into the bronze table, replacing their sessions."""
    rows = [{**row, "stored_as": row["session_type"]} for row in laps]
    lake.bronze.upsert(frame(lake.spark, schemas.STORED_BRONZE, rows))
