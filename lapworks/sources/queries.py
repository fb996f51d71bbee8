"""Queries that parse landed text from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lapworks.sources.inputs import read_input
from lapworks.sources.lake import Lake
from lapworks.sources.landed import parse_csv_lines, parse_json_lines, store_landed


def read_landed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed JSON Lines files, rejecting malformed lines rather than whole files."""
    lines_df = read_input(spark, data_dir, "landed_lines")
    return store_landed(Lake.scratch(spark, data_dir), parse_json_lines(lines_df))


def read_landed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed CSV files using each file's header, keeping malformed lines for inspection."""
    lines_df = read_input(spark, data_dir, "landed_lines")
    return store_landed(Lake.scratch(spark, data_dir), parse_csv_lines(lines_df))
