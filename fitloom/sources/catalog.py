"""Table definitions and their registration in the Spark catalog.

Parquet files carry no bucketing metadata, and a schema cannot be inferred from an empty directory, so
each table's definition is stored alongside its data. Any session can register it as an external catalog
table, which is the only kind of source whose bucketing Spark's planner can use.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fitloom.functions.sql_text import quoted, string_sql
from fitloom.runtime import qualified
from fitloom.sources.integrity import Constraints
from fitloom.sources.layout import Buckets, passing_table

ROWS = "rows"

# Marks catalog tables created by this module. Tables without it are never replaced or dropped.
_OWNER_PROPERTY = "fitloom.stored"


class TableNameConflict(ValueError):
    """Raised when the name belongs to a catalog table that this module did not register."""


class TableDefinition(NamedTuple):
    """The schemas of a table (`ROWS`) and its companion tables, plus its bucketing, partitioning and constraints."""

    schemas: Mapping[str, StructType]
    buckets: Buckets | None = None
    partition_by: Sequence[str] = ()
    constraints: Constraints | None = None

    def to_json(self) -> str:
        """Serialise the definition to JSON."""
        schemas = {part: schema.jsonValue() for part, schema in self.schemas.items()}
        layout = {
            "buckets": self.buckets and self.buckets._asdict(),
            "partition_by": list(self.partition_by),
        }
        constraints = self.constraints and asdict(self.constraints)
        return json.dumps({"schemas": schemas, **layout, "constraints": constraints})

    @classmethod
    def from_json(cls, text: str) -> TableDefinition:
        """Deserialise a definition written by `to_json`."""
        metadata = json.loads(text)
        schemas = {
            part: StructType.fromJson(schema)
            for part, schema in metadata["schemas"].items()
        }
        bucket_spec = metadata["buckets"]
        buckets = bucket_spec and Buckets(
            bucket_spec["key"], bucket_spec["count"], tuple(bucket_spec["sort_by"])
        )
        constraint_spec = metadata.get("constraints")
        return cls(
            schemas,
            buckets,
            tuple(metadata["partition_by"]),
            constraint_spec and Constraints(**constraint_spec),
        )

    def of_part(self, part: str) -> TableDefinition:
        """Return this definition for `ROWS`, or a standalone definition for a companion table."""
        return self if part == ROWS else TableDefinition({ROWS: self.schemas[part]})

    def write(
        self, rows: DataFrame, location: str, options: Mapping[str, object]
    ) -> None:
        """Write `rows` to a new directory using the declared bucketing or partitioning."""
        if self.buckets:
            self.buckets.write(rows, location, options)
        else:
            coalesce_if_local(rows).write.options(**options).parquet(
                location, partitionBy=list(self.partition_by) or None
            )

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read the directories matching the glob pattern `location`, preserving bucketing or partitioning."""
        if not self.buckets:
            df = spark.read.schema(self.schemas[ROWS]).parquet(location)
            return (
                df.select(*map(quoted, self.schemas[ROWS].names))
                if self.partition_by
                else df
            )
        with passing_table(spark) as table:
            self._create(spark, table, location)
            return spark.table(table)

    def register(
        self, spark: SparkSession, name: str, location: str, schemas_dir: str
    ) -> None:
        """Create or replace the catalog entry `schema.table` for the data at `location`, without modifying any files.

        If the schema does not exist, it is created with an empty directory under `schemas_dir`.
        """
        if not unregister(spark, name):
            raise TableNameConflict(
                f"the catalog already has a table {name} that does not belong to a warehouse"
            )
        schema, _ = name.split(".")
        schema_location = string_sql(qualified(spark, f"{schemas_dir}/{schema}"))
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION {schema_location}"
        )
        self._create(spark, _quote_identifier(name), location)
        if self.partition_by:
            spark.catalog.recoverPartitions(_quote_identifier(name))

    def _create(self, spark: SparkSession, table: str, location: str) -> None:
        layout_clause = self.buckets.clause() if self.buckets else ""
        if self.partition_by:
            layout_clause = (
                f"PARTITIONED BY ({', '.join(map(quoted, self.partition_by))})"
            )
        spark.sql(
            f"CREATE TABLE {table} ({self.schemas[ROWS].toDDL()}) USING parquet {layout_clause}"
            f" LOCATION {string_sql(qualified(spark, location))} TBLPROPERTIES ('{_OWNER_PROPERTY}' = 'true')"
        )


def unregister(spark: SparkSession, name: str) -> bool:
    """Drop the catalog entry if `register` created it, keeping its files. Return whether the name is now available."""
    table = _quote_identifier(name)
    if not spark.catalog.tableExists(table):
        return True
    is_owned = _OWNER_PROPERTY in dict(
        spark.sql(f"SHOW TBLPROPERTIES {table}").collect()
    )
    if is_owned:
        spark.sql(f"DROP TABLE {table}")
    return is_owned


def coalesce_if_local(rows: DataFrame) -> DataFrame:
    """Coalesce a local DataFrame, such as cluster centres, to one partition to avoid writing many small files."""
    return rows.coalesce(1) if rows.isLocal() else rows


def _quote_identifier(name: str) -> str:
    return ".".join(map(quoted, name.split(".")))
