"""Distributed I/O for many small text files on a file system mounted on every executor.

Spark commits and lists every file on the driver, and without its native library Hadoop spawns a
process for each local file and directory it creates. To avoid that overhead, tasks write, list
and read the files directly. Directory and file paths are relative to `root`.
"""

import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from lapworks.session import ship_module_by_value

ship_module_by_value(__name__)

Batches = Iterator[pa.RecordBatch]
FileSplit = tuple[str, str | None, int, int, int]

_FILE_PREFIX = "part-"
_FIRST_FILE_NAME = f"{_FILE_PREFIX}00000.txt"
_BATCH_BYTES = 1 << 20
_PIECE_BYTES = 1 << 18
_SPLIT_COLUMNS = (
    "file string, version string, start bigint, length bigint, first_line bigint"
)


def write_files(lines_df: DataFrame, root: str) -> None:
    """Write the `value` column to one text file per `folder`, overwriting the existing file.

    Each folder's lines must be contiguous and ordered within a single partition.
    """

    def write_partition(batches: Batches) -> Batches:
        chunks = (chunk for batch in batches for chunk in _join_lines_by_folder(batch))
        for folder, folder_chunks in groupby(chunks, itemgetter(0)):
            _replace_file(f"{root}/{folder}", map(itemgetter(1), folder_chunks))
        yield from ()

    os.makedirs(root, exist_ok=True)
    encoded_df = lines_df.selectExpr(
        "folder", r"binary(concat(coalesce(value, ''), '\n')) AS line"
    )
    encoded_df.mapInArrow(write_partition, "folder string").collect()


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Lazily list every `file` in the subdirectories of `root`, as of evaluation time."""
    files_rdd = _list_files_rdd(spark, root).map(lambda file: (file,))
    return spark.createDataFrame(files_rdd, "file string", verifySchema=False)


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the lines of each `file` under `root` as `value`, with a 1-based `line_number`.

    File splits are distributed across tasks to avoid skew from large files or directories.
    The read fails if a large file is replaced concurrently, as its splits would be inconsistent.
    """

    def read_partition(batches: Batches) -> Batches:
        names = []
        line_numbers = []
        values = []
        batch_bytes = 0
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for file, version, start, length, first_line in rows:
            chunk = _read_split(f"{root}/{file}", version, start, length)
            lines = chunk.splitlines()
            names += [file] * len(lines)
            line_numbers += range(first_line, first_line + len(lines))
            values += lines
            batch_bytes += len(chunk) + len(file) * len(lines)
            if batch_bytes >= _BATCH_BYTES:
                yield _as_batch(names, line_numbers, values)
                names = []
                line_numbers = []
                values = []
                batch_bytes = 0
        if values:
            yield _as_batch(names, line_numbers, values)

    # Unlike `repartition`, partitioning by key stays deterministic if an executor is lost.
    def get_keyed_splits(file: str) -> Iterator[tuple[int, FileSplit]]:
        return enumerate(_split_file(root, file), zlib.crc32(os.fsencode(file)))

    splits_rdd = _list_files_rdd(spark, root).flatMap(get_keyed_splits)
    partitioned_rdd = splits_rdd.partitionBy(
        spark.sparkContext.defaultParallelism
    ).values()
    splits_df = spark.createDataFrame(
        partitioned_rdd, _SPLIT_COLUMNS, verifySchema=False
    )
    return splits_df.mapInArrow(
        read_partition, "file string, line_number bigint, value string"
    )


def _split_file(root: str, file: str) -> Iterator[FileSplit]:
    """Split a file at line boundaries. A small file is one unversioned split, read to EOF."""
    if os.path.getsize(path := f"{root}/{file}") <= _PIECE_BYTES:
        yield file, None, 0, -1, 1
        return
    with open(path, "rb") as stream:
        version, start, first_line = _file_version(stream.fileno()), 0, 1
        while chunk := stream.read(_PIECE_BYTES) + stream.readline():
            yield file, version, start, len(chunk), first_line
            start += len(chunk)
            first_line += len(chunk.splitlines())


def _read_split(path: str, version: str | None, start: int, length: int) -> bytes:
    with open(path, "rb") as stream:
        if version and version != _file_version(stream.fileno()):
            raise OSError(f"{path} was replaced while it was being read")
        stream.seek(start)
        return stream.read(length)


def _file_version(fd: int) -> str:
    file_stat = os.fstat(fd)
    return f"{file_stat.st_size}-{file_stat.st_mtime_ns}"


def _as_batch(
    names: list[str], line_numbers: list[int], values: list[bytes]
) -> pa.RecordBatch:
    columns = [pa.array(names), pa.array(line_numbers), pa.array(values, pa.string())]
    return pa.record_batch(columns, names=["file", "line_number", "value"])


def _join_lines_by_folder(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Concatenate a batch's lines per folder in Arrow to avoid per-line Python overhead."""
    folders = pc.run_end_encode(batch["folder"])
    lines = pa.ListArray.from_arrays([0, *folders.run_ends.to_pylist()], batch["line"])
    joined = pc.binary_join(lines, pa.scalar(b"", batch["line"].type))
    return zip(folders.values.to_pylist(), joined.to_pylist(), strict=True)


def _replace_file(folder: str, lines: Iterable[bytes]) -> None:
    """Write atomically via a hidden temp file, so readers and retries never see a partial file."""
    try:
        os.makedirs(folder)
        existing_names = []
    except FileExistsError:
        existing_names = os.listdir(folder)
    name = min(
        (name for name in existing_names if name.startswith(_FILE_PREFIX)),
        default=_FIRST_FILE_NAME,
    )
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    try:
        with open(temp_path, "xb") as stream:
            stream.writelines(lines)
        os.replace(temp_path, f"{folder}/{name}")
    except BaseException:
        if os.path.exists(temp_path):
            os.remove(temp_path)
        raise
    # Hadoop would verify the new content against the stale checksum from its earlier write.
    # It ignores an empty checksum file, so truncate it.
    if (checksum_file := f".{name}.crc") in existing_names:
        os.truncate(f"{folder}/{checksum_file}", 0)


def _list_files_rdd(spark: SparkSession, root: str) -> RDD:
    def list_subfolders(parent: str) -> Iterator[str]:
        with os.scandir(parent) as entries:
            yield from (entry.name for entry in entries if _is_visible_folder(entry))

    num_partitions = spark.sparkContext.defaultParallelism
    folders_rdd = (
        spark.sparkContext.parallelize([root], 1)
        .flatMap(list_subfolders)
        .repartition(num_partitions)
    )
    return folders_rdd.flatMap(lambda folder: _walk_files(root, folder))


def _walk_files(root: str, folder: str) -> Iterator[str]:
    with os.scandir(f"{root}/{folder}") as entries:
        for entry in entries:
            if _is_visible_folder(entry):
                yield from _walk_files(root, f"{folder}/{entry.name}")
            elif entry.name.startswith(_FILE_PREFIX):
                yield f"{folder}/{entry.name}"


def _is_visible_folder(entry: os.DirEntry) -> bool:
    return entry.is_dir() and not entry.name.startswith((".", "_"))
