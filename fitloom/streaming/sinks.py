"""Streaming sinks that process all available data without losing or duplicating rows on restart.

Checkpoints are stored in the warehouse under the stream's name. Calling a sink again with the same
warehouse resumes after the last committed micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fitloom.operators.merging import upsert
from fitloom.runtime import create_local_dataframe
from fitloom.sources.warehouse import Warehouse


def append_stream(stream_df: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    """Append rows to a Parquet directory through Spark's exactly-once file sink, and read it back."""
    output_dir = f"{_stream_folder(warehouse, name)}/rows"
    _start(
        stream_df.writeStream.format("parquet").option("path", output_dir),
        warehouse,
        name,
    ).awaitTermination()
    return warehouse.spark.read.schema(stream_df.schema).parquet(output_dir)


def upsert_stream(
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    keys: Sequence[str],
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert a streaming aggregation into table `name` on `keys`, applying `finish` to each batch.

    Each batch holds the running totals of its updated keys, so writes are idempotent. There is no
    watermark, so late rows are never dropped.
    """
    spark = warehouse.spark

    def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
        result_df = finish(updates_df)
        if warehouse.exists(name):
            result_df = upsert(warehouse.read(name), result_df, keys)
        warehouse.replace(name, result_df)
        warehouse.drop_superseded(name)

    _start(
        aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        warehouse,
        name,
    ).awaitTermination()
    if not warehouse.exists(name):
        upsert_batch(create_local_dataframe(spark, [], aggregated_df.schema.toDDL()), 0)
    return warehouse.read(name)


def for_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call `process_batch(batch_df, batch_id)` per micro-batch. The last batch may be replayed on restart."""
    _start(
        stream_df.writeStream.foreachBatch(process_batch), warehouse, name
    ).awaitTermination()


def _stream_folder(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/streams/{name}"


def _start(writer: DataStreamWriter, warehouse: Warehouse, name: str) -> StreamingQuery:
    checkpoint_dir = f"{_stream_folder(warehouse, name)}/checkpoint"
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
