"""Helpers for creating streaming sources and running streaming queries against a lake."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapworks import files, schemas
from lapworks.errors import JobError
from lapworks.schemas import Schema, to_ddl
from lapworks.sources.inputs import input_path, read_input
from lapworks.sources.lake import Lake
from lapworks.sources.tables import LOADS_PER_MERGE, Table
from lapworks.workspace import run_concurrently, create_scratch_folder

REPLAY_BATCHES = 3


def watch_folder(
    spark: SparkSession,
    source_dir: str,
    schema: Schema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and new Parquet files in a directory as a stream."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    # By default, Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.options(maxFileAge="36500d", **options)
    return reader.schema(to_ddl(schema)).parquet(source_dir)


def replay(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay an input table as a stream of several micro-batches.

    A table with at least `num_batches` files is streamed in place. Otherwise, its rows are first
    copied unchanged into smaller files in a scratch directory.
    """
    df = read_input(spark, data_dir, table_name)
    source_dir = input_path(data_dir, table_name)
    file_count = len(df.inputFiles())
    if file_count < num_batches:
        rows_per_file = math.ceil(
            df.count() / (num_batches * max(df.rdd.getNumPartitions(), 1))
        )
        source_dir = f"{create_scratch_folder(spark)}/{table_name}"
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(source_dir)
        file_count = len(files.glob(spark, f"{source_dir}/part-*"))
    return watch_folder(
        spark,
        source_dir,
        schemas.INPUTS[table_name],
        math.ceil(file_count / num_batches),
    )


def for_each_batch(
    lake: Lake,
    stream_name: str,
    stream: DataFrame,
    handler: Callable[[DataFrame, str], object],
    tables: Sequence[Table],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch's new or updated rows and a run ID.

    A batch retried after a restart has the same run ID, so appends that use it are idempotent.
    The small loads written to `tables` are compacted periodically. `every` is the trigger
    interval, such as '1 minute'; if None, the query processes all available data and stops.
    """
    checkpoint = lake.path(f"checkpoints/{stream_name}")
    last_batch_id = _last_batch(lake, stream_name)
    if last_batch_id and not files.exists(
        lake.spark, f"{checkpoint}/offsets/{last_batch_id}"
    ):
        # Batch IDs would restart at 0, so new batches would be treated as already written.
        raise JobError(
            f"the lake holds batch {last_batch_id} of stream {stream_name}, which {checkpoint} lacks"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        files.write_marker(
            lake.spark, lake.path(f"live/last_batch/{stream_name}"), str(batch_id)
        )
        handler(batch, f"{stream_name}-{batch_id}")
        if (batch_id + 1) % LOADS_PER_MERGE == 0:
            run_concurrently(lake.spark, *(table.merge_recent for table in tables))

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(**trigger)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def has_incomplete_batch(lake: Lake, stream_name: str) -> bool:
    """Return whether the stream has an uncommitted micro-batch that it will retry on restart."""
    checkpoint = lake.path(f"checkpoints/{stream_name}")
    last_batch_id = _last_batch(lake, stream_name)
    return bool(last_batch_id) and not files.exists(
        lake.spark, f"{checkpoint}/commits/{last_batch_id}"
    )


def _last_batch(lake: Lake, stream_name: str) -> str | None:
    return files.read_marker(lake.spark, lake.path(f"live/last_batch/{stream_name}"))


def append_and_read_history(
    log_table: Table, batch: DataFrame, run_id: str, keys: Sequence[str]
) -> DataFrame:
    """Append a batch to a log table and return the full history for the keys in that batch."""
    return log_table.read_matching(
        log_table.rows_of(log_table.append(batch, run_id)), keys
    )
