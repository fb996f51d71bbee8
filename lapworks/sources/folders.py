"""Readers for directory trees of Parquet files written by external systems."""

from pyspark.sql import DataFrame, SparkSession

from lapworks import files
from lapworks.errors import MissingInputError
from lapworks.functions.clauses import aliased_exprs
from lapworks.functions.paths import file_name
from lapworks.keys import CHAMPIONSHIP_KEYS
from lapworks.schemas import BRONZE_LAPS, Schema, to_ddl
from lapworks.sources.inputs import has_rows


def scan_files(
    spark: SparkSession,
    path: str,
    schema: Schema = BRONZE_LAPS,
    suffix: str = "laps.parquet",
) -> DataFrame:
    """Recursively read all files under `path` whose names end in `suffix`.

    `path` can be a root directory, a subdirectory or a single file. Columns are matched by name,
    and missing columns are null. `source_file` and `source_row` record each row's origin.
    """
    if files.exists(spark, path):
        df = (
            spark.read.schema(to_ddl(schema))
            .options(recursiveFileLookup=True, pathGlobFilter=f"*{suffix}")
            .parquet(path)
        )
        if has_rows(df) or df.inputFiles():
            return df.selectExpr(
                "*",
                "_metadata.file_path AS source_file",
                "_metadata.row_index AS source_row",
            )
    raise MissingInputError(f"no file under {path} ends in {suffix}")


def count_laps_by_file_name(laps_df: DataFrame) -> DataFrame:
    """Count scanned laps per championship and file name, to validate the input before use."""
    return (
        laps_df.selectExpr("*", f"{file_name('source_file')} AS file_name")
        .groupBy(*CHAMPIONSHIP_KEYS, "file_name")
        .agg(
            *aliased_exprs(
                row_count="count(*)",
                sourced_rows="count(data_source)",
                timed_rows="count(lap_time)",
                first_seq="min(lap_seq)",
                last_seq="max(lap_seq)",
            )
        )
    )
