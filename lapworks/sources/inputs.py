"""Readers for the input tables, stored in one directory as `<name>.parquet`."""

from collections.abc import Iterable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapworks import schemas
from lapworks.errors import MissingInputError
from lapworks.schemas import Schema, to_ddl

Seasons = Sequence[int] | None


class InputSelection(str):
    """An input directory with an optional season filter and bronze override for `read_input`."""

    seasons: Seasons
    bronze: DataFrame | None

    def __new__(
        cls, folder: str, seasons: Seasons = None, bronze: DataFrame | None = None
    ) -> Self:
        selection = super().__new__(cls, folder)
        selection.seasons, selection.bronze = seasons, bronze
        return selection


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, either a Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet file or directory, matching columns by name. Missing columns are null."""
    return spark.read.schema(to_ddl(schema)).parquet(path)


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in `schemas.INPUTS` with its declared schema."""
    schema = schemas.INPUTS[table_name]
    selection = (
        data_dir if isinstance(data_dir, InputSelection) else InputSelection(data_dir)
    )
    if table_name == "bronze_laps" and selection.bronze is not None:
        df = selection.bronze.selectExpr(*schema)
    else:
        df = read_parquet(spark, input_path(data_dir, table_name), schema)
    return filter_seasons(df, selection.seasons if "season" in schema else None)


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = (f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items())
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def filter_seasons(df: DataFrame, seasons: Seasons) -> DataFrame:
    """Filter to the given seasons, or return all rows if `seasons` is None."""
    return df if seasons is None else df.filter(F.col("season").isin(list(seasons)))


def has_rows(df: DataFrame) -> bool:
    """Check for rows, stopping at the first one (`isEmpty` launches a task per split)."""
    return bool(df.selectExpr("1").take(1))


def require_rows(df: DataFrame, description: str) -> DataFrame:
    """Return `df`, or raise if it is empty so the job fails before publishing anything."""
    if not has_rows(df):
        raise MissingInputError(f"found no {description}")
    return df


def require_columns(
    spark: SparkSession, path: str, required_columns: Iterable[str]
) -> None:
    """Raise if the files lack a required column, which a declared schema would fill with nulls."""
    actual_columns = spark.read.parquet(path).columns
    missing = [name for name in required_columns if name not in actual_columns]
    if missing:
        raise MissingInputError(f"{path} lacks the columns {', '.join(missing)}")
