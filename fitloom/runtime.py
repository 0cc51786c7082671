"""Shared operator utilities for scratch storage, parallelism and small local DataFrames."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import cache
from pathlib import Path
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path for `location`, on any storage that Spark can access."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualified(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified path, including its scheme."""
    file_system, path = resolve_hadoop_path(spark, str(location))
    return file_system.makeQualified(path).toString()


def get_directory_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under `directory`."""
    file_system, path = resolve_hadoop_path(spark, directory)
    return file_system.getContentSummary(path).getLength()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def create_scratch_dir(spark: SparkSession) -> str:
    """Make a new folder under `spark.checkpoint.dir`, to be removed when the application ends."""
    directory = f"{_get_scratch_root(spark).rstrip('/')}/fitloom-{uuid.uuid4().hex}"
    file_system, path = resolve_hadoop_path(spark, directory)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return directory


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()


def stage(df: DataFrame) -> DataFrame:
    """Write `df` to shared scratch storage and read it back. The copy is kept until the application exits.

    Unlike a cache, the copy is never recomputed, so its content and row order stay fixed even
    when executors are lost.
    """
    return ScratchSpace(df.sparkSession).stage(df)


class ScratchSpace:
    """Context manager that stages intermediate DataFrames in shared scratch storage and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = create_scratch_dir(spark)

    def stage(
        self, df: DataFrame, options: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Write `df` and read it back to truncate its lineage. `options` are passed to the Parquet writer."""
        staging_dir = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.options(**options or {}).parquet(staging_dir)
        return self.spark.read.schema(df.schema).parquet(staging_dir)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        file_system, path = resolve_hadoop_path(self.spark, self._folder)
        file_system.cancelDeleteOnExit(path)
        file_system.delete(path, True)


def reuse_shuffle(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same rows and partitions whose actions all reuse the same shuffle output."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: Column) -> DataFrame:
    """Repartition `df` across all cores if it has too few partitions. Use before expensive per-row work.

    A large table already has enough partitions and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, *keys)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows. Spark scans it without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, actions: Sequence[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_once[Result](action: Callable[[], Result]) -> Callable[[], Result]:
    """Cache an action's result across threads: the first caller runs it, and the others block until it finishes."""
    lock, cached_action = Lock(), cache(action)

    def get_result() -> Result:
        with lock:
            return cached_action()

    return get_result
