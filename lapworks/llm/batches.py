"""Rebatch Arrow data so that task memory usage does not depend on Spark's batch boundaries."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapworks.session import ship_module_by_value

ship_module_by_value(__name__)

Batches = Iterator[pa.RecordBatch]
Record = dict[str, Any]

MEGABYTE = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Spark's default suits narrow rows. Several copies of each batch are held outside the JVM heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(4 * MEGABYTE))


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a text column into slices of at most `max_bytes`. A longer text gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        limit = max_bytes + (end_offsets[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, side="right")))
        yield slice(start, stop)
        start = stop


def batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Group consecutive items into lists, yielding each once its total size reaches `target_size`."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def align_batches_to_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by a numeric `key` so that rows with the same key share a batch."""
    last_group = None
    for batch in filter(len, batches):
        if last_group is not None:
            batch = pa.concat_batches([last_group, batch])
        keys = batch[key].to_numpy()
        split_idx = int(np.searchsorted(keys, keys[-1]))
        last_group = batch[split_idx:]
        if split_idx:
            yield batch[:split_idx]
    if last_group is not None:
        yield last_group


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batches(records: Iterable[Record], schema: pa.Schema) -> Batches:
    """Convert records to Arrow batches of a few megabytes, dropping fields not in the schema."""

    def estimate_size(record: Record) -> int:
        return 1024 + sum(
            len(value) for value in record.values() if isinstance(value, bytes)
        )

    for batch in batch_by_size(records, estimate_size, 4 * MEGABYTE):
        yield pa.RecordBatch.from_pylist(batch, schema)


def flat_map(
    df: DataFrame, func: Callable[[Record], Iterable[Record]], ddl: str
) -> DataFrame:
    """Apply `func` to each row and flatten the results, streaming them in bounded batches."""
    set_default_batch_size(df.sparkSession)
    schema = ddl_to_arrow_schema(ddl)

    def map_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        return to_record_batches(
            (record for row in rows for record in func(row)), schema
        )

    return df.mapInArrow(map_partition, ddl)
