"""Intermediate results, stored in the cluster's shared folder to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lapworks import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="lapworks-")
        _create_temp_folder(spark, folder)
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    folder = f"{shared_folder(spark).rstrip('/')}/lapworks-{uuid.uuid4().hex}"
    _create_temp_folder(spark, folder)
    return folder


def _create_temp_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = files.resolve_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame once for several consumers and truncate its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize like `checkpoint`, but as Parquet, so Spark plans joins with the actual size.

    A result below the broadcast threshold then avoids shuffling the other side of the join.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    If one fails, the others finish before the error is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
