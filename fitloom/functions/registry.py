"""Per-session registry of user-defined aggregates and group functions, with their declared types."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class UnknownFunction(LookupError):
    """Raised when no function of the given name and kind is registered in the session."""


class Definition(NamedTuple):
    """A user-defined function with its argument and output schemas."""

    code: Any
    arguments: StructType
    record: StructType

    def bind(self, expressions: Sequence[str]) -> Column:
        """Cast SQL expressions to a struct of the declared types, prefixing fields to avoid key column collisions."""
        if len(expressions) != len(self.arguments):
            raise ValueError(
                f"the function takes {self.arguments.names}, but was given {list(expressions)}"
            )
        pairs = zip(expressions, self.arguments)
        return struct(
            *[
                expr(sql).cast(field.dataType).alias(f"_argument_{field.name}")
                for sql, field in pairs
            ]
        )

    def named(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rename the trailing columns of each batch, produced by `bind`, to their declared argument names."""
        names = self.arguments.names
        return (
            batch.rename_columns([*batch.schema.names[: -len(names)], *names])
            for batch in batches
        )

    def arrow_record(self) -> pa.Schema:
        """Return the Arrow schema of the records that tasks output."""
        return to_arrow_schema(self.record)


class Registry:
    """Function definitions of one `kind`, keyed by session and name. Names are case-insensitive, as in SQL."""

    def __init__(self, kind: str):
        self._kind = kind
        self._by_session: WeakKeyDictionary[SparkSession, dict[str, Definition]] = (
            WeakKeyDictionary()
        )

    def define(
        self, spark: SparkSession, name: str, code: Any, arguments: str, record: str
    ) -> Definition:
        """Register a definition, replacing any existing one with the same name."""
        definition = Definition(
            code, StructType.fromDDL(arguments), StructType.fromDDL(record)
        )
        self._by_session.setdefault(spark, {})[name.lower()] = definition
        return definition

    def find(self, spark: SparkSession, name: str) -> Definition:
        """Look up the session's current definition of `name`."""
        try:
            return self._by_session[spark][name.lower()]
        except KeyError:
            raise UnknownFunction(
                f"this session has no {self._kind} named {name}"
            ) from None
