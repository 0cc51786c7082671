"""Sort, bucket and repartition DataFrames before writing."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, lit, pmod, spark_partition_id

from fitloom.functions.sql_text import quoted
from fitloom.runtime import qualified


def sort_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last, spreading hot keys across tasks to avoid skew.

    Ties are broken by source partition ID. Unlike a random salt, it is deterministic
    across task retries.
    """
    order = [asc_nulls_last(key) for key in keys]
    return (
        rows.withColumn("_origin", spark_partition_id())
        .sort(*order, "_origin")
        .drop("_origin")
    )


def get_bucket_id(key: Column | str, num_buckets: int) -> Column:
    """Return the zero-based bucket ID for a key, matching Spark's own bucketing."""
    return pmod(F.hash(key), lit(num_buckets))


def repartition_by_bucket(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Add a `bucket_no` column by hashing `key`, and range-partition on it for a partitioned write.

    Tasks receive equally sized ranges, so a hot key produces more files in its bucket instead of
    a straggler task. Rows with the same key are contiguous within each file.
    """
    return sort_rows(
        rows.withColumn("bucket_no", get_bucket_id(key, num_buckets)),
        ["bucket_no", key],
    )


def save_bucketed(
    rows: DataFrame,
    table: str,
    location: str,
    key: str,
    num_buckets: int,
    sort_by: Sequence[str] = (),
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write a new bucketed catalog table that Spark can join and group on `key` without a shuffle.

    Rows are distributed across tasks as in `repartition_by_bucket`, and each file is sorted by `key`, then `sort_by`.
    Bucketed queries read each bucket in one task, so skewed keys need `joins.join_bucketed`.
    """
    sorted_df = sort_rows(
        rows.withColumn("_bucket", get_bucket_id(key, num_buckets)), ["_bucket", key]
    ).drop("_bucket")
    writer = (
        sorted_df.write.options(**options or {})
        .bucketBy(num_buckets, key)
        .sortBy(key, *sort_by)
    )
    writer.saveAsTable(table, format="parquet", path=location)
    return rows.sparkSession.table(table)


class Buckets(NamedTuple):
    """A bucket spec that Spark's planner can use: `count` buckets on `key`, with files sorted by `key` and `sort_by`."""

    key: str
    count: int
    sort_by: Sequence[str] = ()

    def number(self) -> Column:
        """Return each row's bucket ID."""
        return get_bucket_id(self.key, self.count)

    def clause(self) -> str:
        """Return the bucketing clause for a CREATE TABLE statement."""
        order = ", ".join(map(quoted, [self.key, *self.sort_by]))
        return f"CLUSTERED BY ({quoted(self.key)}) SORTED BY ({order}) INTO {self.count} BUCKETS"

    def write(
        self,
        rows: DataFrame,
        location: str,
        options: Mapping[str, object] | None = None,
    ) -> None:
        """Write `rows` to a new directory as bucketed Parquet files."""
        with passing_table(rows.sparkSession) as table:
            save_bucketed(
                rows, table, qualified(rows.sparkSession, location), *self, options
            )


@contextmanager
def passing_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table, and drop the table on exit.

    Bucketing requires a catalog table. Dropping it leaves its files and existing query plans intact.
    """
    table = f"fitloom_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def repartition_round_robin(df: DataFrame) -> DataFrame:
    """Repartition round-robin into the current partition count or the default parallelism, whichever is larger."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, df.rdd.getNumPartitions()))
