"""Read a source table as a stream of files."""

from __future__ import annotations

import math
import zlib
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from fitloom.runtime import resolve_hadoop_path
from fitloom.session import new_session
from fitloom.sources.tables import CATALOG_PREFIX, load, resolve_table_source
from fitloom.sources.warehouse import Warehouse

# Target number of micro-batches for a backlog. More are used if the per-batch file limit is reached.
NUM_BATCHES = 3
MAX_FILES_PER_BATCH = 2_000

# SQL equivalent of `_file_identity`, evaluated on each row's source file.
_FILE_IDENTITY = "concat_ws('_', crc32(_metadata.file_name), _metadata.file_size, unix_millis(_metadata.file_modification_time))"


def arrivals(
    warehouse: Warehouse, data_dir: str, name: str, state_partitions: int | None = None
) -> DataFrame:
    """Validate table `name` against its declared schema and stream it in bounded micro-batches.

    A directory is read in place, and a restarted query picks up newly added files. Spark never splits
    a file across batches, so a table that starts as one file is first split into smaller files staged
    in the warehouse. A source that is a standalone file, not a directory, must not change afterwards.

    Every state partition commits in each batch, so low-cardinality aggregations perform best with few
    `state_partitions`. The setting is applied to a separate session for the stream.
    """
    df = load(warehouse.spark, data_dir, name)
    source = resolve_table_source(data_dir, name)
    spark = (
        _session_with_partitions(warehouse.spark, state_partitions)
        if state_partitions
        else warehouse.spark
    )
    files = df.inputFiles()
    staging_table = f"{name}_arrivals"
    if source.startswith(CATALOG_PREFIX):
        return _create_stream_reader(spark, len(files)).table(
            source.removeprefix(CATALOG_PREFIX)
        )
    reader = _create_stream_reader(spark, len(files)).schema(df.schema)

    if not warehouse.exists(staging_table):
        if len(files) > 1:
            return reader.parquet(source)
        staging_warehouse = Warehouse(
            warehouse.spark,
            warehouse.root,
            _file_identity(spark, files[0]) if files else "",
        )
        staging_warehouse.replace(
            staging_table,
            df,
            options={"maxRecordsPerFile": math.ceil(df.count() / NUM_BATCHES)},
        )
    staged_df = (
        _create_stream_reader(spark, warehouse.num_files(staging_table))
        .schema(df.schema)
        .parquet(*warehouse.locations(staging_table))
    )

    file_system, path = resolve_hadoop_path(spark, source)
    if file_system.getFileStatus(path).isDirectory():
        return staged_df.union(
            reader.parquet(source).filter(
                f"{_FILE_IDENTITY} != '{warehouse.label_of(staging_table)}'"
            )
        )
    if _file_identity(spark, files[0]) != warehouse.label_of(staging_table):
        raise ValueError(
            f"{source} has changed since it was first streamed; deliver new rows as files in a folder"
        )
    return staged_df


def _create_stream_reader(spark: SparkSession, num_files: int) -> DataStreamReader:
    files_per_batch = min(MAX_FILES_PER_BATCH, max(1, (num_files + 1) // NUM_BATCHES))
    # By default, Spark skips files more than a week older than the newest one it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def _file_identity(spark: SparkSession, uri: str) -> str:
    file_system, path = resolve_hadoop_path(spark, unquote(uri))
    status = file_system.getFileStatus(path)
    return f"{zlib.crc32(uri.rpartition('/')[2].encode())}_{status.getLen()}_{status.getModificationTime()}"


def _session_with_partitions(
    spark: SparkSession, shuffle_partitions: int
) -> SparkSession:
    session = new_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    return session
