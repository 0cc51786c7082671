"""Read tables by path or catalog name, and generate integer series."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fitloom.runtime import run_concurrently
from fitloom.sources.schemas import SCHEMAS

CATALOG_PREFIX = "catalog:"


class SchemaMismatch(ValueError):
    """Raised when a table's columns or types do not match the expected schema."""


def read_table(
    spark: SparkSession, source: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet path, or a catalog table specified as `catalog:[database.]table`.

    If `schema` is given, raise `SchemaMismatch` when the column names, order or types differ. Passing
    the schema to the Parquet reader instead would silently fill missing columns with nulls.
    """
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(source.removeprefix(CATALOG_PREFIX))
    else:
        df = _read_parquet(spark, source, schema)
    if schema is not None:
        expected = StructType.fromDDL(schema).simpleString()
        actual = df.schema.simpleString()
        if actual != expected:
            raise SchemaMismatch(
                f"{source} is declared as {expected} but holds {actual}"
            )
    return df


def resolve_table_source(data_dir: str, name: str) -> str:
    """Return the location of table `name` in a directory of Parquet tables or in `catalog:<database>`."""
    if str(data_dir).startswith(CATALOG_PREFIX):
        return f"{data_dir}.{name}"
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table and validate it against its declared schema."""
    return read_table(spark, resolve_table_source(data_dir, name), SCHEMAS[name])


def load_all(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read several source tables, validating their schemas concurrently."""
    return dict(
        zip(
            names,
            run_concurrently(
                spark, [partial(load, spark, data_dir, name) for name in names]
            ),
        )
    )


def series(spark: SparkSession, first: int, last: int, name: str = "id") -> DataFrame:
    """Return the integers from `first` to `last` inclusive, or no rows if `last < first`."""
    return spark.range(first, max(first, last + 1)).toDF(name)


def _read_parquet(spark: SparkSession, path: str, schema: str | None) -> DataFrame:
    """Read Parquet, treating a directory with no files yet as an empty table with the declared schema."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if schema is None or error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.read.schema(schema).parquet(path)
