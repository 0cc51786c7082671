"""Binary file I/O on shared storage, with a manifest that makes writes safe under task retries.

Each task attempt writes uniquely named files and returns one row per file. Spark commits those
rows as the Parquet table `manifest`, so files from failed or duplicate attempts are never read.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from fitloom.runtime import resolve_hadoop_path


def new_file_name() -> str:
    """Generate a file name that is unique across all task attempts."""
    return f"shard-{uuid.uuid4().hex}"


def create_file(directory: str, name: str) -> pa.NativeFile:
    """Open a new file for writing raw bytes, without compression."""
    file_system, path = _resolve(directory)
    file_system.create_dir(path)
    return file_system.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=2**20
    )


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file for sequential reads of raw bytes, without decompression."""
    file_system, path = _resolve(uri)
    return file_system.open_input_stream(path, compression=None, buffer_size=2**20)


def open_seekable(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve(uri)
    return file_system.open_input_file(path)


def commit_manifest(files: DataFrame, directory: str) -> DataFrame:
    """Run the write tasks and commit their rows as the manifest. Fails if a manifest already exists."""
    files.write.parquet(f"{directory}/manifest")
    return read_manifest(files.sparkSession, directory)


def has_manifest(spark: SparkSession, directory: str) -> bool:
    """Return True if the directory contains a manifest."""
    file_system, path = resolve_hadoop_path(spark, f"{directory}/manifest")
    return file_system.exists(path)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read the manifest, which has one row per committed file."""
    return spark.read.parquet(f"{directory}/manifest")


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a file list for parallel reads. Its small rows would otherwise all go to one task."""
    return files.repartition(max(1, files.count()))


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
