"""JSON and CSV I/O for consumers outside Spark, such as websites and spreadsheets."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapworks import files
from lapworks.operators.ordering import with_row_number
from lapworks.schemas import Schema, to_ddl
from lapworks.sources import mounted
from lapworks.sources.inputs import empty_dataframe

# Use RFC 4180 quoting and preserve surrounding whitespace, line breaks and microsecond precision.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Multiline CSV files are not splittable on read, so limit the number of rows per file.
_CSV_ROWS_PER_FILE = 1_000_000
_FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_TASKS_PER_CORE = 2


def json_object(fields: Iterable[str]) -> str:
    """Return a SQL expression that serializes `fields` as a JSON object, including nulls."""
    return f"to_json(struct({', '.join(fields)}), map('ignoreNullFields', 'false'))"


def write_documents(lines: DataFrame, path: str, key: Sequence[str]) -> None:
    """Write or overwrite one text file per key, containing `value` lines sorted by `line_order`.

    The sort can spill to disk and lines are streamed to the file, so a document never has to fit in
    memory. Tasks write directly to mounted directories; other storage uses Spark's writer.
    """
    spark = lines.sparkSession
    # Use a fixed task count because the cost depends on the number of files, not their size.
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(
        shuffle_partitions, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    sorted_lines = lines.repartition(num_tasks, *key).sortWithinPartitions(
        *key, "line_order"
    )
    if local_path := files.get_local_path(spark, path):
        mounted.write_files(
            sorted_lines.select(_partition_path(key).alias("folder"), "value"),
            local_path,
        )
        return
    # With nothing to overwrite, Spark can commit whole directory trees instead of each partition.
    mode = "overwrite" if files.exists(spark, path) else "errorifexists"
    (
        sorted_lines.selectExpr(*key, "value")
        .write.partitionBy(*key)
        .options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
        .mode(mode)
        .text(path)
    )


def read_documents(
    spark: SparkSession, path: str, key: Schema, numbered: bool = False
) -> DataFrame:
    """Read documents under `path` as one row per line, with `value`, key columns and `file_path`.

    If `numbered` is true, include each line's 1-based `line_number` within its document.
    """
    if local_path := files.get_local_path(spark, path):
        lines = mounted.read_files(spark, local_path)
        return _with_key_and_path(
            lines if numbered else lines.drop("line_number"), path, key
        )
    lines = spark.read.schema(to_ddl({"value": "string", **key})).text(path)
    lines = lines.withColumn("file_path", _file_path(path, key))
    return with_line_number(lines, list(key)) if numbered else lines


def list_documents(spark: SparkSession, path: str, key: Schema) -> DataFrame:
    """Return the key and `file_path` of each document under `path` without opening any files."""
    if not files.exists(spark, path):
        return empty_dataframe(spark, {**key, "file_path": "string"})
    if local_path := files.get_local_path(spark, path):
        return _with_key_and_path(mounted.list_files(spark, local_path), path, key)
    file_listing = spark.read.schema(f"{_FILE_COLUMNS}, {to_ddl(key)}").load(
        path, "binaryFile"
    )
    return file_listing.select(*key, _file_path(path, key).alias("file_path"))


def _partition_path(key: Iterable[str]) -> Column:
    """Build the Hive-style partition path from a row's key columns."""
    segments = []
    for name in key:
        encoded_value = f"replace(url_encode(nullif(string({name}), '')), '+', '%20')"
        segments.append(
            F.expr(f"concat('{name}=', coalesce({encoded_value}, '{_NULL_PARTITION}'))")
        )
    return F.concat_ws("/", *segments)


def _file_path(path: str, key: Schema) -> Column:
    return F.concat_ws("/", F.lit(path), _partition_path(key), "_metadata.file_name")


def _with_key_and_path(df: DataFrame, path: str, key: Schema) -> DataFrame:
    """Replace the relative `file` path with its parsed partition columns and full `file_path`."""
    columns = {}
    for name, dtype in key.items():
        encoded_value = f"nullif(regexp_extract(file, '(?:^|/){name}=([^/]*)/', 1), '{_NULL_PARTITION}')"
        columns[name] = F.expr(
            f"CAST(url_decode(replace({encoded_value}, '+', '%2B')) AS {dtype})"
        )
    columns["file_path"] = F.concat_ws("/", F.lit(path), "file")
    return df.withColumns(columns).drop("file")


def write_json_arrays(df: DataFrame, document_keys: DataFrame, path: str) -> None:
    """Write one JSON array per row of `document_keys`, whose columns form the partition key.

    Each array contains the matching rows of `df`, one per line, sorted by the 1-based `row_order`
    column, which is omitted from the output. Keys with no matching rows produce an empty array.
    """
    key = document_keys.columns
    fields = [name for name in df.columns if name != "row_order"]
    elements = df.selectExpr(
        *key,
        "row_order AS line_order",
        f"concat(if(row_order = 1, ' ', ','), {json_object(fields)}) AS value",
    )
    brackets = document_keys.selectExpr(
        *key, f"stack(2, 0L, '[', {2**63 - 1}L, ']') AS (line_order, value)"
    )
    write_documents(elements.unionByName(brackets), path, key)


def read_json_arrays(
    spark: SparkSession, path: str, key: Schema, element_schema: Schema
) -> DataFrame:
    """Parse `write_json_arrays` output into one row per element, with a 0-based `array_index`."""
    return (
        read_documents(spark, path, key, numbered=True)
        .filter("value NOT IN ('[', ']')")
        .selectExpr(
            "line_number",
            f"from_json(substr(value, 2), '{to_ddl(element_schema)}') AS element",
        )
        .selectExpr("line_number - 2 AS array_index", "element.*")
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers, overwriting any existing export."""
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE)
    writer.mode("overwrite").csv(path)


def write_ordered_csv(df: DataFrame, path: str, group_keys: Sequence[str]) -> None:
    """Like `write_csv`, but keep each group's rows together in one file, sorted by `row_order`."""
    sorted_rows = (
        df.repartition(*group_keys)
        .sortWithinPartitions(*group_keys, "row_order")
        .drop("row_order")
    )
    sorted_rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=0).mode(
        "overwrite"
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a CSV export, failing on an invalid header or value. Empty strings are read as null."""
    reader = spark.read.schema(to_ddl(schema))
    return reader.options(**_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False).csv(
        path
    )


def with_line_number(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add a 1-based `line_number` per group in file order. `df` must come directly from a scan."""
    position_expr = "struct(_metadata.file_name, _metadata.file_block_start, monotonically_increasing_id())"
    rows_with_position = df.selectExpr("*", f"{position_expr} AS _place")
    return with_row_number(
        rows_with_position, group_keys, ["_place"], "line_number"
    ).drop("_place")
